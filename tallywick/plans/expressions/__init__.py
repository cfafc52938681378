"""Jobs that apply built-in and user-defined functions to full tables."""
