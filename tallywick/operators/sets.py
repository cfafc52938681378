"""INTERSECT and EXCEPT computed from each row's occurrence count on both sides.

Spark's `intersectAll` and `exceptAll` replicate all duplicates of a row in one task's memory. Here
replication is distributed across tasks, and the ALL and DISTINCT variants share one aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.sizing import parallelism

COPIES_PER_CHUNK = 10_000


def count_rows_per_side(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return each distinct row with its `left_count` and `right_count`, treating nulls as equal."""
    is_left = F.col("_is_left")
    return (
        left_df.withColumn("_is_left", F.lit(True))
        .unionByName(right_df.withColumn("_is_left", F.lit(False)))
        .groupBy(*left_df.columns)
        .agg(
            F.count_if(is_left).alias("left_count"),
            F.count_if(~is_left).alias("right_count"),
        )
    )


def intersect_copies(keep_all: bool) -> Column:
    """Return the output count of a `count_rows_per_side` row for INTERSECT ALL or INTERSECT."""
    min_count = F.least("left_count", "right_count")
    return min_count if keep_all else F.least(min_count, F.lit(1))


def except_copies(keep_all: bool) -> Column:
    """Return the output count of a `count_rows_per_side` row for EXCEPT ALL or EXCEPT."""
    if keep_all:
        return F.greatest(F.col("left_count") - F.col("right_count"), F.lit(0))
    return (F.col("right_count") == 0).cast("bigint")


def repeat_rows(
    df: DataFrame, count_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row the number of times given in `count_col`, then drop that column.

    Each full chunk of `chunk_size` copies is shuffled as a single row and then exploded; the
    remainder is exploded without a shuffle.
    """
    count = F.col(count_col)
    chunk_numbers = F.sequence(
        F.lit(1), F.call_function("div", count, F.lit(chunk_size))
    )
    chunks_df = (
        df.withColumn("_chunk", F.explode(F.when(count >= chunk_size, chunk_numbers)))
        .repartition(parallelism(df.sparkSession), "_chunk", *df.columns)
        .drop("_chunk")
        .withColumn(count_col, F.lit(chunk_size))
    )
    return (
        df.withColumn(count_col, count % chunk_size)
        .unionByName(chunks_df)
        .withColumn(count_col, F.explode(F.array_repeat(F.lit(0), count.cast("int"))))
        .drop(count_col)
    )
