"""Relational building blocks: selections, joins, subqueries, set operations and SQL queries."""
