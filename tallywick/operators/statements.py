"""The SQL entry point."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register `tables` by name as session-scoped temporary views and run a Spark SQL statement.

    `:name` markers take their values from `parameters`. These are bound as typed literals after
    the statement is parsed, which prevents SQL injection.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
