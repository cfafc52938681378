"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

Several built-ins, such as `date_format` and `timestamp_diff`, first cast a TIMESTAMP_NTZ to the
session time zone, which shifts timestamps in a daylight-saving gap. These functions do not.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def start_of_day(day: date) -> Column:
    """Return the start of `day` as TIMESTAMP_NTZ. Filters on it do not prune Parquet row groups."""
    return F.lit(day).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    return micros_between(F.expr(_EPOCH), ts)


def from_epoch_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("bigint")


def week_start(ts: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(ts), "week")


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def month_number(day: Column | str) -> Column:
    """Return a month index that increases by one per calendar month, across years."""
    return F.year(day) * 12 + F.month(day)


def format_day_first(ts: Column) -> Column:
    """Format a timestamp as `dd.MM.yyyy HH:mm`, e.g. `03.01.2025 17:05`."""
    parts = [F.dayofmonth(ts), F.month(ts), F.year(ts), F.hour(ts), F.minute(ts)]
    return F.when(ts.isNotNull(), F.format_string("%02d.%02d.%04d %02d:%02d", *parts))
