"""Input tables: a folder with one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `name` from `folder` using its stored schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def require_schema(df: DataFrame, name: str, expected: StructType | str) -> None:
    """Raise `SchemaMismatch` unless `df` has every `expected` column with a matching type."""
    fields = StructType.fromDDL(expected) if isinstance(expected, str) else expected
    actual = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in fields
        if actual.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"Table {name}: {'; '.join(mismatches)}")
