"""Event-time handling for streams with timezone-naive timestamps.

Watermarks require a TIMESTAMP. A plain cast would depend on the session time zone, and Spark's
initial watermark, the Unix epoch, would silently drop events from devices whose clock was reset.
An event's *watermark time* is therefore its timestamp interpreted as UTC and shifted forward 2000
years. Progress reports show the shifted watermarks; results are converted back.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.times import epoch_micros, from_epoch_micros

# Five full 400-year Gregorian cycles, so that month, day and weekday are preserved.
_SHIFT_MICROS = timedelta(days=5 * 146_097) // timedelta(microseconds=1)


def to_watermark_time(event_time: Column) -> Column:
    return F.timestamp_micros(epoch_micros(event_time) + _SHIFT_MICROS)


def from_watermark_time(watermark_time: Column) -> Column:
    return from_epoch_micros(F.unix_micros(watermark_time) - _SHIFT_MICROS)


def with_watermark_time(
    stream: DataFrame, time_col: str, watermark_col: str, delay: timedelta | None
) -> DataFrame:
    """Drop rows with a null `time_col`, add `watermark_col`, and watermark it with `delay`.

    If `delay` is None, no watermark is set: late rows are never dropped and state is never evicted.
    """
    df = stream.where(F.col(time_col).isNotNull()).withColumn(
        watermark_col, to_watermark_time(F.col(time_col))
    )
    if delay is None:
        return df
    return df.withWatermark(
        watermark_col, f"{math.ceil(delay.total_seconds())} seconds"
    )


@dataclass(frozen=True)
class ArrivalTolerance:
    """Bounds on how late or early an event may arrive relative to its event time.

    A job that must count every row keeps only on-time events in streaming state. It stores
    out-of-tolerance events separately and merges them at read time, so clock skew can neither
    stall the watermark nor advance it prematurely.
    """

    late: timedelta = timedelta(days=1)
    early: timedelta = timedelta(hours=1)

    def holds(self, time_col: str, arrival_col: str) -> Column:
        return (F.col(arrival_col) - F.col(time_col)).between(
            F.lit(-self.early), F.lit(self.late)
        )

    @property
    def delay(self) -> timedelta:
        """A watermark delay that drops no on-time events if they are processed in arrival order."""
        return self.late + self.early + timedelta(seconds=1)
