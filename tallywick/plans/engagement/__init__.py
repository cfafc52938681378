"""Member engagement reports."""
