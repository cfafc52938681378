"""Data profiling for raw tables: column statistics and arrival delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.times import seconds_between
from tallywick.operators.quality import profile
from tallywick.operators.quantiles import exact_quantiles
from tallywick.sources.scratch import materialize
from tallywick.sources.tables import read_table


def profile_columns(
    spark: SparkSession, sf_dir: str, *, table: str = "activity_log"
) -> DataFrame:
    """Compute each column's null count, approximate distinct count and range in one pass."""
    return profile(read_table(spark, sf_dir, table))


def arrival_lateness(
    spark: SparkSession, sf_dir: str, *, late_minutes: int = 10
) -> DataFrame:
    """Summarize event delays per arrival date, to help choose a watermark.

    Delays are in whole seconds. `late_count` counts delays above `late_minutes`, and `early_count`
    counts negative delays caused by clock skew. Duplicate events are counted once.
    """
    delay = F.col("delay")
    event_count = F.col("count")
    histogram = materialize(
        read_table(spark, sf_dir, "activity_log")
        .where(F.col("event_time").isNotNull())
        .select(
            "event_id",
            F.to_date("received_at").alias("received_date"),
            seconds_between(F.col("event_time"), F.col("received_at")).alias("delay"),
        )
        .distinct()
        .groupBy("received_date", "delay")
        .count()
    )
    counts = histogram.groupBy("received_date").agg(
        F.sum(event_count).alias("event_count"),
        F.sum(F.when(delay < 0, event_count).otherwise(0)).alias("early_count"),
        F.sum(F.when(delay > late_minutes * 60, event_count).otherwise(0)).alias(
            "late_count"
        ),
    )
    probabilities = {"median_seconds": 0.5, "p99_seconds": 0.99, "max_seconds": 1.0}
    quantiles = exact_quantiles(
        histogram, ["received_date"], "delay", "count", probabilities
    )
    return counts.join(quantiles, "received_date")
