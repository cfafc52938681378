"""Binary search over a sorted array column."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_leading(
    df: DataFrame,
    array_col: str,
    predicate: Callable[[Column], Column],
    max_len: int,
    out_col: str,
) -> DataFrame:
    """Add `out_col`, the number of leading elements of `array_col` that satisfy `predicate`.

    The predicate must be true for a prefix of the array, and not for later elements or for null.
    The search is unrolled into one projection per iteration so that Spark can use codegen; a
    higher-order function would be interpreted, and would copy the array into every row.
    """
    is_match = predicate(F.col("_probe"))
    df = df.withColumn(out_col, F.lit(0))
    for bit in reversed(range(max_len.bit_length())):
        candidate_count = F.col(out_col) + 2**bit
        df = df.withColumn("_probe", F.get(array_col, candidate_count - 1))
        df = df.withColumn(
            out_col, F.when(is_match, candidate_count).otherwise(F.col(out_col))
        )
    # Use a generator as an optimization barrier. Otherwise the optimizer traces filters and join
    # keys back through the projections, growing the expression with every iteration.
    return df.drop("_probe").withColumn(out_col, F.explode(F.array(out_col)))
