"""Event-time window aggregations. State is evicted `delay` after a window ends, if at all."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.streaming.clock import from_watermark_time, with_watermark_time


def aggregate_windows(
    stream: DataFrame,
    time_col: str,
    measures: Sequence[Column],
    *,
    size: str,
    delay: timedelta | None,
    slide: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `window_start`, `window_end`, `by` and `measures` for each window and group.

    `size` is a duration such as `"1 hour"`. Windows are tumbling unless a `slide` interval is set.
    """
    aggregated_df = (
        with_watermark_time(stream, time_col, "_clock", delay)
        .groupBy(F.window("_clock", size, slide), *by)
        .agg(*measures)
    )
    return aggregated_df.select(*window_bounds("window", "window"), "*").drop("window")


def aggregate_sessions(
    stream: DataFrame,
    time_col: str,
    measures: Sequence[Column],
    *,
    by: Sequence[str],
    gap: str,
    delay: timedelta,
) -> DataFrame:
    """Return `by`, `session_start`, `session_end` and `measures` for each session window.

    Inactivity longer than `gap` closes a session, which ends one `gap` after its last event.
    A late event may extend a session or merge two sessions.
    """
    aggregated_df = (
        with_watermark_time(stream, time_col, "_clock", delay)
        .groupBy(*by, F.session_window("_clock", gap))
        .agg(*measures)
    )
    measure_cols = aggregated_df.columns[len(by) + 1 :]
    return aggregated_df.select(
        *by, *window_bounds("session_window", "session"), *measure_cols
    )


def window_bounds(window_col: str, prefix: str) -> list[Column]:
    """Return a window's `<prefix>_start` and `<prefix>_end` as timestamps without a time zone."""
    return [
        from_watermark_time(F.col(window_col)[bound]).alias(f"{prefix}_{bound}")
        for bound in ("start", "end")
    ]
