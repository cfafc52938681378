"""Skew detection for groups that are too large for a single task.

A *slice* is the target number of rows per task from one group, and a group is *hot* if it fills at
least two slices. The number of slices depends on the session's parallelism, not on the data, which
bounds the metadata that is collected or broadcast. Hot groups are detected from a sample. Sampling
only affects partitioning: every row is still processed and results do not change.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.sizing import parallelism

MIN_SLICE_ROWS = "spark.tallywick.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 10_000
# Slices are hash-partitioned, so each task needs several to balance the load.
_SLICES_PER_TASK = 4
_SAMPLED_ROWS_PER_SLICE = 32


def find_hot_groups(
    df: DataFrame, by: Sequence[str], summarize: Callable[[DataFrame, int], DataFrame]
) -> DataFrame | None:
    """Return the hot group summary from `summarize(sample_df, stride)`, or `None` if none is hot.

    `stride` sampled rows represent one slice of `df`. `summarize` must eagerly materialize its
    result so that every later use sees the same rows.
    """
    spark = df.sparkSession
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
    stride = min(_SAMPLED_ROWS_PER_SLICE, min_slice_rows)
    # Sample for the minimum slice size and downsample later, so the input is scanned only once.
    sample_df = df.sample(fraction=stride / min_slice_rows, seed=0).persist()
    try:
        sizes_df = sample_df.groupBy(*by).agg(F.count("*").alias("_rows"))
        sample_size, max_group_size = sizes_df.agg(
            F.sum("_rows"), F.max("_rows")
        ).first()
        if not sample_size:
            return None
        downsample_fraction = min(
            1.0, stride * _SLICES_PER_TASK * parallelism(spark) / sample_size
        )
        if max_group_size * downsample_fraction < 2 * stride:
            return None
        summary_df = summarize(
            sample_df.sample(fraction=downsample_fraction, seed=1), stride
        )
    finally:
        sample_df.unpersist()
    return None if summary_df.isEmpty() else summary_df
