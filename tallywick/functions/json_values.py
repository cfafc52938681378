"""Typed access to untrusted JSON through Spark's VARIANT type.

Each string is parsed once. The accessors never coerce types: the string `"7"` is not a number and
the number `7` is not a string. A type mismatch in one value does not affect the others.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.session import session_settings

# Spark's JSON parser limits: nesting depth, digits per number and characters per key.
_MAX_DEPTH = 999
_MAX_DIGITS = 1_000
_MAX_NAME_CHARS = 50_000


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that allows duplicate JSON keys, keeping the last value.

    Duplicate keys are valid JSON, but Spark accepts them only with a session setting enabled.
    Parsing must be both planned and executed inside the `with` block.
    """
    return session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def may_exceed_parser_limits(text: Column) -> Column:
    """Check whether unparseable text may be valid JSON that exceeds the depth or length limits."""
    bracket_count = F.regexp_count(text, F.lit(r"[\[{]"))
    has_long_number = text.rlike(f"(?<![0-9.])[0-9][0-9.eE+-]{{{_MAX_DIGITS}}}")
    return (
        (bracket_count > _MAX_DEPTH)
        | has_long_number
        | (F.length(text) > _MAX_NAME_CHARS)
    )


def with_json_object(df: DataFrame, source: str, target: str) -> DataFrame:
    """Parse `source` into the VARIANT column `target`; null unless it is a single JSON object.

    The result is also null if the object exceeds the parser limits (see `may_exceed_parser_limits`)
    or has duplicate keys and is parsed outside `allow_duplicate_json_keys`.
    """
    text = F.col(source)
    # The parser ignores trailing content, so wrap the input as `[<text>,<hash of text>]`. The
    # sentinel hash is parsed as the second element only if the text is exactly one value.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = F.when(text.rlike(r"\A[ \t\r\n]*\{"), F.try_parse_json(wrapped))
    is_single_value = F.try_variant_get(target, "$[1]", "bigint") == sentinel
    first_value = F.when(is_single_value, get_variant_at_path(F.col(target), "$[0]"))
    return df.withColumn(target, parsed).withColumn(target, first_value)


def get_variant_at_path(document: Column, path: str) -> Column:
    """Return the VARIANT at a path such as `$.device.kind`, or null if it is missing."""
    return F.try_variant_get(document, path, "variant")


def is_present(value: Column) -> Column:
    """Check whether a value is neither missing nor JSON `null`."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a 64-bit integer written without a fraction or exponent; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_decimal_between(value: Column, low: int, high: int, data_type: str) -> Column:
    """Range-check a number, then round half up to `data_type`. Bounds may have up to ten digits."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    # Check both types: double covers values too small for a decimal, and decimal is more precise.
    in_range = [
        value.try_cast(dtype).between(low, high)
        for dtype in ("double", "decimal(38,28)")
    ]
    return F.when(is_number & in_range[0] & in_range[1], value.try_cast(data_type))


def array_contains_string(value: Column, target: str) -> Column:
    """Check whether a value is an array containing the string `target`."""
    found = F.exists(
        value.try_cast("array<variant>"), lambda item: as_string(item) == target
    )
    return F.coalesce(found, F.lit(False))
