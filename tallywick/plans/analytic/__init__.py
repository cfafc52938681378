"""Exact and approximate aggregations, window functions and sorting."""
