"""Sessionization and funnel analysis over each key's ordered events."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.operators.joins import lookup
from tallywick.operators.measures import previous_value, running_sum
from tallywick.operators.windows import order_groups
from tallywick.sources.scratch import materialize


def with_session_no(
    events_df: DataFrame, by: Sequence[str], time: str, id_col: str, gap: timedelta
) -> DataFrame:
    """Add a 1-based `session_no` that increments after any inactivity longer than `gap`.

    Duplicate events, which have the same `id_col` value, are kept only once.
    """
    is_session_start = F.coalesce(F.col(time) - F.col("_previous") > gap, F.lit(True))
    return (
        order_groups(events_df, by, [time, id_col], drop_copies=True)
        .with_measures(_previous=previous_value(F.col(time)))
        .with_measures(session_no=running_sum(is_session_start.cast("int")))
        .to_frame()
        .drop("_previous")
    )


def funnel_progress(
    events_df: DataFrame,
    by: Sequence[str],
    time: str,
    kind: str,
    steps: Sequence[str],
    within: timedelta,
) -> DataFrame:
    """Return one row per group and funnel step reached, with a 1-based `step_no`.

    A group enters the funnel at its earliest event whose `kind` is the first of `steps`. Each
    later step is reached at the earliest matching event strictly after the previous step, and at
    most `within` after entry. Each step is a min aggregation, which avoids sorting the events.
    """
    ts = F.col(time)
    entry_df, *later_step_dfs = (
        events_df.where(F.col(kind) == step).select(*by, time).dropna()
        for step in steps
    )
    entered_df = entry_df.groupBy(*by).agg(
        F.min(ts).alias("entered_at"), F.min(ts).alias("reached_at")
    )
    reached_dfs = [materialize(entered_df)]
    for step_df in later_step_dfs:
        converted_df = (
            lookup(step_df, reached_dfs[-1], by, "inner")
            .where((ts > F.col("reached_at")) & (ts - F.col("entered_at") <= within))
            .groupBy(*by, "entered_at")
            .agg(F.min(ts).alias("reached_at"))
        )
        reached_dfs.append(materialize(converted_df))
    result_dfs = (
        df.withColumn("step_no", F.lit(i)) for i, df in enumerate(reached_dfs, start=1)
    )
    return reduce(DataFrame.unionByName, result_dfs)
