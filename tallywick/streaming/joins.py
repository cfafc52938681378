"""Time-bounded stream-stream joins with event deduplication."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

from tallywick.operators.intervals import interval_join
from tallywick.operators.joins import SALT, HotKeys
from tallywick.streaming.clock import with_watermark_time


@dataclass(frozen=True)
class EventStream:
    """A stream and its event id and time column names. Rows with the same id are duplicates.

    `hot_keys` are the join keys that are skewed on this side and need salting. They are part of the
    state layout, so they must not change across restarts. Set `is_flooded` if individual events
    are heavily duplicated, to add a map-side deduplication step in Python before the shuffle.
    """

    rows: DataFrame
    event_id: str
    time: str
    hot_keys: HotKeys | None = None
    is_flooded: bool = False


def deduplicate_events(
    events: EventStream, watermark_col: str, delay: timedelta
) -> DataFrame:
    """Add `watermark_col` and deduplicate events, keeping state until the watermark passes them."""
    df = events.rows
    if events.is_flooded:
        df = df.mapInArrow(_deduplicate_within_batch, df.schema)
    return with_watermark_time(df, events.time, watermark_col, delay).dropDuplicates(
        [events.event_id, watermark_col]
    )


def join_streams(
    earlier: EventStream,
    later: EventStream,
    on: Sequence[str],
    *,
    within: timedelta,
    delay: timedelta,
) -> DataFrame:
    """Join events with matching keys where `later` follows `earlier` by at most `within`.

    Either side may arrive first, by up to `delay`.
    """
    left = deduplicate_events(earlier, "_earlier_clock", delay)
    right = deduplicate_events(later, "_later_clock", delay)
    salt_cols = []
    if earlier.hot_keys:
        salt_cols.append("_earlier_salt")
        left, right = _salted(earlier, left, right, salt_cols[-1])
    if later.hot_keys:
        salt_cols.append("_later_salt")
        right, left = _salted(later, right, left, salt_cols[-1])
    joined = interval_join(
        left, right, [*on, *salt_cols], "_earlier_clock", "_later_clock", within
    )
    return joined.drop("_earlier_clock", "_later_clock", *salt_cols)


def _salted(
    stream: EventStream, skewed: DataFrame, other: DataFrame, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    salted = stream.hot_keys.scatter(skewed, stream.event_id)
    replicated = stream.hot_keys.replicate(other)
    return salted.withColumnRenamed(SALT, salt_col), replicated.withColumnRenamed(
        SALT, salt_col
    )


def _deduplicate_within_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to reduce skew from heavily duplicated events.

    Streaming `dropDuplicates` has no map-side step of its own.
    """
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
