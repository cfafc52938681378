"""Calendar time series: gap filling, rolling distinct counts and concurrency."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.measures import running_sum
from tallywick.operators.windows import order_groups


def fill_calendar(
    df: DataFrame,
    by: Sequence[str],
    date_col: str,
    first_date: Column,
    last_date: Column,
    unit: str = "DAY",
) -> DataFrame:
    """Fill gaps so each group has a row per `DAY` or `MONTH` from `first_date` through `last_date`.

    `df` must have at most one row per group and date, and none before `first_date`. Added rows are
    null in all other columns, and rows after `last_date` are dropped. Each row is exploded to cover
    the gap that follows it, which avoids a join to a calendar table.
    """
    step = F.expr(f"INTERVAL 1 {unit}")
    window = Window.partitionBy(*by).orderBy(date_col)
    is_first = F.lag(date_col).over(window).isNull()
    exploded = (
        df.withColumns({"_first": first_date, "_last": last_date})
        .where(F.col(date_col) <= F.col("_last"))
        .withColumn(
            "_from", F.when(is_first, F.col("_first")).otherwise(F.col(date_col))
        )
        .withColumn("_to", F.coalesce(F.lead(date_col).over(window) - step, "_last"))
        .withColumn("_date", F.explode(F.sequence("_from", "_to", step)))
    )
    value_cols = [name for name in df.columns if name not in (*by, date_col)]
    is_original = F.col("_date") == F.col(date_col)
    return exploded.select(
        *by,
        F.col("_date").alias(date_col),
        *(F.when(is_original, F.col(name)).alias(name) for name in value_cols),
    )


def rolling_distinct(
    df: DataFrame, value_col: str, date_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """Compute rolling distinct counts of `value_col` for every day in the input's date range.

    `windows` maps each output column to its window length in days. A value contributes +1 on the
    day it enters a window and -1 on the day it leaves, so the cost does not grow with the window
    length and the final running sum processes one row per day.
    """
    day = F.col(date_col)
    next_seen_date = F.lead(date_col).over(
        Window.partitionBy(value_col).orderBy(date_col)
    )
    value_counts = (
        df.select(value_col, date_col)
        .distinct()
        .withColumn(
            "_days_to_next",
            F.least(F.datediff(next_seen_date, day), F.lit(max(windows.values()))),
        )
        .groupBy(date_col, "_days_to_next")
        .agg(F.count("*").alias("_values"))
    )

    def build_delta(name: str, effective_date: Column, sign: int) -> Column:
        delta = (F.col("_values") * sign).alias("_delta")
        return F.struct(
            F.lit(name).alias("_span"), effective_date.alias(date_col), delta
        )

    deltas = [build_delta(name, day, 1) for name in windows] + [
        build_delta(name, F.date_add(day, F.least("_days_to_next", F.lit(days))), -1)
        for name, days in windows.items()
    ]
    daily_deltas = (
        value_counts.select(F.inline(F.array(*deltas)))
        .groupBy(date_col)
        .agg(
            F.bool_or(F.col("_delta") > 0).alias("_has_rows"),
            *(
                F.sum(F.when(F.col("_span") == name, F.col("_delta"))).alias(name)
                for name in windows
            ),
        )
    )
    global_window = Window.partitionBy()
    first_date = F.min(day).over(global_window)
    last_date = F.max(F.when(F.col("_has_rows"), day)).over(global_window)
    return fill_calendar(daily_deltas, [], date_col, first_date, last_date).select(
        date_col,
        *(F.sum(name).over(Window.orderBy(date_col)).alias(name) for name in windows),
    )


def daily_concurrency(
    periods: DataFrame, by: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count concurrently active periods per group and day.

    Periods are half-open intervals `[start_col, end_col)`. A null end means open-ended, and empty
    periods are ignored. Each group gets a row for every `date` between the earliest and latest
    timestamps across all groups, with `started`, `ended`, `open_at_end` and the daily `peak`.
    """
    periods = periods.where(
        F.col(end_col).isNull() | (F.col(end_col) > F.col(start_col))
    )
    stacked_endpoints = F.stack(
        F.lit(2), start_col, F.lit(1), end_col, F.lit(-1)
    ).alias("_at", "_step")
    deltas = (
        periods.select(*by, stacked_endpoints)
        .where(F.col("_at").isNotNull())
        .withColumn("date", F.to_date("_at"))
    )
    started, ended = F.col("started"), F.col("ended")
    counts_by_time = deltas.groupBy(*by, "date", "_at").agg(
        F.count_if(F.col("_step") > 0).alias("started"),
        F.count_if(F.col("_step") < 0).alias("ended"),
    )
    # Concurrency carried over from the previous day counts towards the peak unless it changes
    # exactly at midnight.
    changes_at_midnight = F.min("_at") == F.col("date").cast("timestamp_ntz")
    daily_counts = (
        order_groups(counts_by_time, [*by, "date"], ["_at"], distributed_like=deltas)
        .with_measures(_rise=running_sum(started - ended))
        .to_frame()
        .groupBy(*by, "date")
        .agg(
            F.sum(started).alias("started"),
            F.sum(ended).alias("ended"),
            F.greatest(F.max("_rise"), F.when(~changes_at_midnight, 0)).alias("_rise"),
        )
    )
    bounds = deltas.agg(
        F.struct(F.min("date").alias("first"), F.max("date").alias("last"))
    ).scalar()
    open_at_end = F.sum(started - ended).over(Window.partitionBy(*by).orderBy("date"))
    return (
        fill_calendar(daily_counts, by, "date", bounds["first"], bounds["last"])
        .fillna(0, ["started", "ended", "_rise"])
        .withColumn("open_at_end", open_at_end)
        .withColumn("peak", F.col("open_at_end") - started + ended + F.col("_rise"))
        .drop("_rise")
    )
