"""Time intervals: interval joins, trailing-window aggregates and merging overlapping periods."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.joins import lookup
from tallywick.operators.measures import (
    next_value,
    previous_value,
    running_min,
    running_sum,
)
from tallywick.operators.windows import order_groups

# Sort order for markers with the same timestamp. It makes both trailing-window bounds inclusive.
_ENTERS, _PROBES, _LEAVES = 0, 1, 2


def interval_join(
    earlier: DataFrame,
    later: DataFrame,
    on: Sequence[str],
    earlier_time: str,
    later_time: str,
    max_delay: timedelta,
) -> DataFrame:
    """Join rows with equal keys where `later_time` is zero to `max_delay` after `earlier_time`.

    Both time columns must be TIMESTAMP, and either side may be streaming. A time bucket is added to
    the join key, so only rows close in time are compared and hot keys are spread across tasks. Each
    `later` row is replicated into two buckets, so that side should be the smaller one.
    """
    bucket_width = F.lit(max(max_delay // timedelta(microseconds=1), 1))

    def to_bucket(time_col: str) -> Column:
        return F.unix_micros(time_col) - F.pmod(F.unix_micros(time_col), bucket_width)

    max_interval = F.expr(
        f"make_interval(0, 0, 0, 0, 0, 0, {max_delay.total_seconds():.6f})"
    )
    candidate_buckets = F.explode(
        F.array(to_bucket(later_time), to_bucket(later_time) - bucket_width)
    )
    left = earlier.withColumn("_bucket", to_bucket(earlier_time))
    key_aliases = {name: f"_later_{name}" for name in (*on, "_bucket")}
    right = later.withColumn("_bucket", candidate_buckets).withColumnsRenamed(
        key_aliases
    )
    condition = [
        *(F.col(name) == F.col(alias) for name, alias in key_aliases.items()),
        F.col(later_time) >= F.col(earlier_time),
        F.col(later_time) <= F.col(earlier_time) + max_interval,
    ]
    return left.join(right, condition).drop("_bucket", *key_aliases.values())


def summarize_trailing(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time: str,
    row_id: str,
    value: str,
    span: timedelta,
) -> DataFrame:
    """For each probe row, aggregate its group's events in the window `[time - span, time]`.

    Both sides must have `by`, `time` and `row_id`, which are used for deduplication. Returns those
    probe columns with `match_count`, `distinct_count` (of the events' non-null `value`) and
    `first_match_at`.

    Uses a sweep line instead of a join, so the work is linear however many events a window holds.
    Each event emits an entry marker and an exit marker, and probes read running sums of these.
    """
    timestamp, phase = F.col(time), F.col("_phase")
    events = events.select(*by, time, row_id, value)
    with_adjacent_times = (
        order_groups(events, [*by, value], [time, row_id], drop_copies=True)
        .with_measures(_previous=previous_value(timestamp), _next=next_value(timestamp))
        .to_frame()
    )

    def build_marker(
        marker_phase: int, marker_time: Column, sign: int, gap_to_same_value: Column
    ) -> Column:
        changes_distinct_count = F.col(value).isNotNull() & F.coalesce(
            gap_to_same_value > span, F.lit(True)
        )
        return F.struct(
            marker_time.alias(time),
            F.lit(marker_phase).alias("_phase"),
            F.lit(sign).alias("_matches"),
            F.when(changes_distinct_count, sign).alias("_values"),
        )

    entry_marker = build_marker(_ENTERS, timestamp, 1, timestamp - F.col("_previous"))
    exit_marker = build_marker(
        _LEAVES, timestamp + span, -1, F.col("_next") - timestamp
    )
    event_markers = with_adjacent_times.select(
        *by, row_id, F.inline(F.array(entry_marker, exit_marker))
    )
    probe_markers = probes.select(*by, time, row_id, F.lit(_PROBES).alias("_phase"))
    running_totals = order_groups(
        event_markers.unionByName(probe_markers, allowMissingColumns=True),
        by,
        [time, "_phase", row_id],
        drop_copies=True,
        distributed_like=probe_markers.unionByName(
            _mark_positions(events, by, time, row_id, span)
        ),
    ).with_measures(
        match_count=running_sum(F.col("_matches")),
        distinct_count=running_sum(F.col("_values")),
        _next_to_leave=running_min(F.when(phase == _LEAVES, timestamp), from_end=True),
    )
    return (
        running_totals.to_frame()
        .where(phase == _PROBES)
        .select(
            *by,
            time,
            row_id,
            F.zeroifnull("match_count").alias("match_count"),
            F.zeroifnull("distinct_count").alias("distinct_count"),
            F.when(F.col("match_count") > 0, F.col("_next_to_leave") - span).alias(
                "first_match_at"
            ),
        )
    )


def with_trailing_sums(
    df: DataFrame,
    by: Sequence[str],
    date_col: str,
    window_days: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add per-group rolling `sums` over the `window_days` days ending on each row's date.

    The range frame runs over daily totals, so each window partition has at most one row per day.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - window_days, 0)
    )
    trailing_sums = (
        df.groupBy(*by, date_col)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .withColumns({name: F.sum(name).over(window) for name in sums})
    )
    return lookup(df, trailing_sums, [*by, date_col], null_safe=True)


def merge_periods(
    periods: DataFrame, by: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each group's overlapping or adjacent date periods into spells (gaps and islands).

    Periods are half-open intervals `[start_col, end_col)`. A null end means open-ended, and empty
    periods are ignored. Returns `by`, `spell_no`, `spell_start`, `spell_end`, `period_count` and
    `gap_days` since the previous spell. Periods with the same start date are pre-aggregated, so
    each window partition has at most one row per day.
    """
    # This struct sorts open-ended periods last, so `max` returns the latest end.
    end_bound = F.struct(F.col("_is_open"), F.col("_end"))
    window = Window.partitionBy(*by).orderBy(start_col)
    previous_max_end = F.max(end_bound).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.when(
        ~previous_max_end["_is_open"], F.datediff(start_col, previous_max_end["_end"])
    )
    return (
        periods.where(F.col(end_col).isNull() | (F.col(end_col) > F.col(start_col)))
        .groupBy(*by, start_col)
        .agg(
            F.bool_or(F.col(end_col).isNull()).alias("_is_open"),
            F.max(end_col).alias("_end"),
            F.count("*").alias("_periods"),
        )
        .withColumn("_gap", gap)
        .withColumn("_gap", F.when(F.col("_gap") > 0, F.col("_gap")))
        .withColumn("spell_no", (F.count("_gap").over(window) + 1).cast("int"))
        .groupBy(*by, "spell_no")
        .agg(
            F.min(start_col).alias("spell_start"),
            F.when(~F.bool_or("_is_open"), F.max("_end")).alias("spell_end"),
            F.sum("_periods").alias("period_count"),
            F.max("_gap").alias("gap_days"),
        )
    )


def _mark_positions(
    events: DataFrame, by: Sequence[str], time: str, row_id: str, span: timedelta
) -> DataFrame:
    """Return the positions of the event markers without the shuffle needed for their values."""
    markers = events.withColumn("_phase", F.explode(F.lit([_ENTERS, _LEAVES])))
    marker_time = F.when(F.col("_phase") == _LEAVES, F.col(time) + span).otherwise(
        F.col(time)
    )
    return markers.select(*by, marker_time.alias(time), row_id, "_phase")
