"""Lossless readers and writers for CSV and JSON Lines.

With Spark's default options both formats lose data: timestamps are truncated to milliseconds, and
CSV also trims whitespace, rewrites line breaks and conflates null with the empty string.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIME_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
_CSV_OPTIONS = {
    **_TIME_OPTIONS,
    "header": "true",
    "escape": '"',
    # The default here is NUL, which the parser would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header. Null is an empty field and the empty string is `""`."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`, failing on a header mismatch or a malformed record."""
    # The parser turns an unquoted empty field into `nullValue` and then reads all text equal to
    # it as null. A random sentinel ensures that a quoted empty field stays an empty string.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        nullValue=uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write one JSON object per line, omitting null fields."""
    rows.write.options(**_TIME_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_json`, failing on a malformed record."""
    return spark.read.options(**_TIME_OPTIONS).json(path, schema, mode="FAILFAST")
