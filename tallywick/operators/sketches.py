"""Approximate aggregations using mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.sizing import parallelism

# 2^14 registers: 16 kB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
_MERGE_GROUPS = 256
_PARTITIONS_PER_TASK = 4


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce partitions to a small multiple of the session's parallelism, without a shuffle.

    Each partition sends a sketch to the task that runs a group's final aggregation. Coalescing
    makes the number of sketches scale with the cluster size rather than the table size.
    """
    return df.coalesce(_PARTITIONS_PER_TASK * parallelism(df.sparkSession))


def distinct_sketch(col: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch for `hll_sketch_estimate`."""
    return F.hll_sketch_agg(col, _HLL_PRECISION)


def frequent_values(
    df: DataFrame, value_col: str, min_share: float, max_error: float
) -> DataFrame:
    """Return the values that occur in at least `min_share` of the non-null rows (`total_rows`).

    Each `estimate` is off by at most `max_error * total_rows`, and no value with a share below
    `min_share - max_error` is reported. These bounds are deterministic, not probabilistic. One pass
    builds a Misra-Gries sketch per task, so the distinct values are never shuffled. The sketches
    are merged in two stages so that no single task receives them all.
    """
    if not 0 < max_error < min_share <= 1:
        raise ValueError("Expected 0 < max_error < min_share <= 1")
    # A sketch that tracks n values has an error below 3.5 / n of the row count. Half the error
    # budget covers that; the other half is the margin by which the threshold is lowered.
    margin = max_error / 2
    max_tracked = F.lit(math.ceil(3.5 / margin))
    max_reported = F.lit(math.ceil(1 / (min_share - max_error)))
    sketches_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(value_col), max_tracked
            ).alias("_sketch"),
            F.count("*").alias("_rows"),
        )
    )
    merged = F.call_function("approx_top_k_combine", F.col("_sketch"), max_tracked)
    top_items = F.call_function(
        "approx_top_k_estimate", merged, F.least(max_reported, max_tracked)
    )
    return (
        # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
        sketches_df.groupBy(F.lit(True))
        .agg(top_items.alias("_top"), F.sum("_rows").alias("total_rows"))
        .select(F.inline("_top").alias(value_col, "estimate"), "total_rows")
        .where(F.col("estimate") >= (min_share - margin) * F.col("total_rows"))
    )
