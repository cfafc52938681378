"""Text cleaning and matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check for a full match. Unlike `$`, this does not ignore a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of spaces, tabs, line breaks and non-breaking spaces to one space, and trim."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n\xa0]+", " "))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def pad_left(text: Column, width: int, fill: str) -> Column:
    """Left-pad to `width` characters. Unlike `lpad`, this never truncates longer strings."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), fill)
