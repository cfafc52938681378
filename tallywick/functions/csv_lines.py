"""Strict RFC 4180 parsing of single CSV lines.

`from_csv` silently repairs stray and unclosed quotes, so it cannot distinguish malformed lines from
valid ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywick.functions.text import empty_to_null, matches_fully

# Possessive quantifiers keep matching time linear and stack depth constant on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line, preserving quotes; null unless it has exactly `num_fields` valid fields."""
    well_formed = matches_fully(
        line, f"(?:{_FIELD})(?:,(?:{_FIELD})){{{num_fields - 1}}}"
    )
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(well_formed, fields)


def field_value(field: Column) -> Column:
    """Unquote a field from `split_fields`. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))
