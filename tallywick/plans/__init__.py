"""The named jobs. Each is a function of a session and a folder of tables that returns a DataFrame.

A job with an exact result has a `<name>.sql` file beside it, which states that result as plainly
as possible in DuckDB's SQL. The tests compare the two.
"""
