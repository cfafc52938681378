"""Approximate aggregation, which shuffles small sketches instead of distinct values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.times import month_start, week_start
from tallywick.operators.sketches import (
    distinct_sketch,
    frequent_values,
    coalesce_partitions,
)
from tallywick.plans.shared import member_events
from tallywick.sources.scratch import create_scratch_folder
from tallywick.sources.stored import publish
from tallywick.sources.tables import read_table

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def agg_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct members and latency quantiles per event type.

    Member counts have a standard error of 0.8%; quantile rank error is at most 0.05% of the rows.
    """
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = F.percentile_approx(
        "duration_ms", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        coalesce_partitions(read_table(spark, sf_dir, "activity_log"))
        .groupBy("event_type")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(distinct_sketch("member_id")).alias(
                "member_estimate"
            ),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def approx_distinct_rollup(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate active members per day, week and month from stored daily HLL sketches.

    Writes the `daily_member_sketches` table, which takes at most 16 kB per day.
    """
    output_dir = output_dir or create_scratch_folder(spark, "sketches")
    sketches = (
        coalesce_partitions(member_events(read_table(spark, sf_dir, "activity_log")))
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch("member_id").alias("members"),
        )
    )
    return roll_up_sketches(publish(sketches, f"{output_dir}/daily_member_sketches"))


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches by day, week (starting Monday) and month without rescanning events."""
    day = F.col("event_date")
    periods = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        week_start(day),
        F.lit("month"),
        month_start(day),
    )
    return (
        daily_sketches.select(F.explode(periods).alias("grain", "period_start"), "*")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("member_estimate"),
        )
    )


def approx_frequent_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find URLs with at least 0.5% of all requests, with count error within 0.1% of the total."""
    events = read_table(spark, sf_dir, "activity_log").select("url")
    frequent_urls = frequent_values(events, "url", min_share=0.005, max_error=0.001)
    return frequent_urls.withColumnRenamed("estimate", "hit_estimate")
