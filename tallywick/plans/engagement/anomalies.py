"""Anomaly detection on daily event counts per account."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywick.plans.shared import account_events
from tallywick.sources.tables import read_table

_BASELINE_DAYS = 28


def detect_activity_anomalies(
    spark: SparkSession, sf_dir: str, *, min_change: int = 10, min_score: float = 5.0
) -> DataFrame:
    """Find days on which an account's event count deviates sharply from its previous four weeks.

    `baseline` is the median count over the preceding 28 days, including days with no events, and
    `spread` is their median absolute deviation (MAD). `score` is the deviation from the baseline
    divided by `max(spread, 1)`. A day is reported if its absolute deviation is at least
    `min_change` and its absolute score is at least `min_score`. Days are evaluated from four weeks
    after an account's first event to the last event of any account.
    """
    if min_change < 1:
        raise ValueError("min_change must be at least one event")
    events = account_events(read_table(spark, sf_dir, "activity_log")).select(
        "event_id", "account_id", F.unix_date(F.to_date("event_time")).alias("day")
    )
    daily_counts = (
        events.distinct().groupBy("account_id", "day").agg(F.count("*").alias("events"))
    )
    day, baseline = F.col("day"), F.col("baseline")
    deviation = F.col("event_count") - baseline
    return (
        _candidate_days(daily_counts, events.agg(F.max(day)).scalar(), min_change)
        .withColumn("event_count", _count_for_day(day))
        .withColumn(
            "before",
            F.transform(F.sequence(day - _BASELINE_DAYS, day - 1), _count_for_day),
        )
        .withColumn("baseline", _median(F.col("before")))
        .withColumn(
            "spread", _median(F.transform("before", lambda x: F.abs(x - baseline)))
        )
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .where((F.abs(deviation) >= min_change) & (F.abs("score") >= min_score))
        .withColumn("activity_date", F.date_from_unix_date(day))
        .select(
            "account_id", "activity_date", "event_count", "baseline", "spread", "score"
        )
    )


def _candidate_days(
    daily_counts: DataFrame, last_day: Column, min_change: int
) -> DataFrame:
    """Return each potentially anomalous `day`, with a map of the account's `recent` counts.

    A deviation of `min_change` requires a count at least that large on the day or in its baseline,
    so the many low-volume accounts are never exploded to one row per day. Window partitions are
    bounded by the number of calendar days.
    """
    day = F.col("day")
    account_window = Window.partitionBy("account_id").orderBy(day)
    trailing_window = account_window.rangeBetween(-_BASELINE_DAYS, 0)
    return (
        daily_counts.select(
            "account_id",
            F.collect_list(F.struct(day, "events"))
            .over(trailing_window)
            .alias("recent"),
            F.max("events").over(trailing_window).alias("peak"),
            F.greatest(day, F.first(day).over(account_window) + _BASELINE_DAYS).alias(
                "first"
            ),
            F.least(F.lead(day).over(account_window) - 1, day + _BASELINE_DAYS).alias(
                "last"
            ),
        )
        .withColumns(
            {"last": F.least("last", last_day), "recent": F.map_from_entries("recent")}
        )
        .where((F.col("peak") >= min_change) & (F.col("first") <= F.col("last")))
        .withColumn("day", F.explode(F.sequence("first", "last")))
    )


def _count_for_day(day: Column) -> Column:
    return F.coalesce(F.try_element_at("recent", day), F.lit(0))


def _median(counts: Column) -> Column:
    """Return the median as a generator, so it is computed once and not inlined into filters."""
    middle_values = F.slice(F.sort_array(counts), _BASELINE_DAYS // 2, 2)
    return F.explode(
        F.array(F.aggregate(middle_values, F.lit(0.0), lambda acc, x: acc + x / 2))
    )
