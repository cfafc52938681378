"""Strict casts for untrusted strings. Each accepts a single format and returns null otherwise.

Spark's built-in casts are too lenient for validation: they parse `2020` as a date, `1e3` as a
decimal and `t` as a boolean, and they ignore tabs and line breaks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywick.functions.text import matches_fully

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` if it fully matches `pattern` and fits `data_type`; otherwise return null."""
    return F.when(matches_fully(text, pattern), text.try_cast(data_type))


def parse_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return cast_if_matches(text, "[+-]?[0-9]+", "int")


def parse_money(text: Column) -> Column:
    """Parse a plain decimal and round to cents; the rounded magnitude must be below ten billion."""
    return cast_if_matches(text, r"[+-]?[0-9]+(?:\.[0-9]+)?", "decimal(12,2)")


def parse_date(text: Column) -> Column:
    """Parse a valid date formatted like `2020-02-29`."""
    return cast_if_matches(text, _DATE, "date")


def parse_timestamp(text: Column) -> Column:
    """A real time written like `2025-10-31T23:59:00`."""
    return cast_if_matches(text, f"{_DATE}T{_TIME_OF_DAY}", "timestamp_ntz")


def parse_boolean(text: Column) -> Column:
    """Parse `true`/`yes`/`y`/`1` as true and `false`/`no`/`n`/`0` as false, ignoring ASCII case."""
    is_true = matches_fully(text, "(?i)true|yes|y|1")
    is_false = matches_fully(text, "(?i)false|no|n|0")
    return F.when(is_true, True).when(is_false, False)


def conversion_failed(text: Column, converted: Column) -> Column:
    return text.isNotNull() & converted.isNull()


def require_conversion(text: Column, converted: Column, name: str) -> Column:
    """Return `converted`, or raise an error quoting `text` if a non-null input became null."""
    message = F.concat(F.lit(f"Cannot convert {name}: '"), text, F.lit("'"))
    return F.when(conversion_failed(text, converted), F.raise_error(message)).otherwise(
        converted
    )
