"""Exact quantiles from histograms.

Avoids Spark's `percentile`, which buffers all of a group's values in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.operators.measures import group_sum, running_sum
from tallywick.operators.windows import order_groups


def exact_quantiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with the named `quantiles`, using linear interpolation.

    `histogram` must have one row per group and non-null value, with its frequency in `count_col`.
    """

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("weight_through") > index, F.col(value_col))).cast(
            "double"
        )

    def compute_quantile(probability: float) -> Column:
        index = probability * (F.col("total_weight") - 1)
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index % 1)

    return (
        with_cumulative_weights(histogram, by, value_col, count_col)
        .groupBy(*by)
        .agg(
            *(
                compute_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            )
        )
    )


def with_cumulative_weights(
    histogram: DataFrame, by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add `weight_through` (cumulative weight in value order) and `total_weight` per group."""
    groups = order_groups(histogram, by, [value_col]).with_measures(
        weight_through=running_sum(F.col(weight_col)),
        total_weight=group_sum(F.col(weight_col)),
    )
    return groups.to_frame()
