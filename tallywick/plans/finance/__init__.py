"""Reports on revenue, billing and customers."""
