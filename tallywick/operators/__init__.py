"""DataFrame operators that Spark lacks or would run in a single task for very large groups."""
