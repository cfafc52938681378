"""Jobs that load, maintain, export and audit stored tables."""
