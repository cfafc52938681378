"""Least-squares linear regression over many time series at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_trends(
    df: DataFrame, by: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Fit a linear trend per group to the sums of `value_col` by the integer `period_col`.

    Each series runs from the group's first period through the last period of any group, and
    missing periods count as 0. Periods are indexed from 0. The result has `by`, `period_count`,
    `slope`, `intercept` and the `forecast` for the next period; a single period gives a null fit.

    With evenly spaced periods the fit needs only two sums, and missing periods contribute to
    neither. It therefore takes one aggregation, exact for decimals up to the final division.
    """
    last_period = df.agg(F.max(period_col)).scalar()
    sums_df = df.groupBy(*by).agg(
        F.min(period_col).alias("_first"),
        F.sum(value_col).alias("_sum"),
        F.sum(F.col(value_col) * F.col(period_col)).alias("_moment"),
    )
    n = F.col("period_count")
    sum_y = F.col("_sum")
    slope = F.col("slope")
    sum_xy = F.col("_moment") - F.col("_first") * sum_y
    n_double = n.cast("double")
    scaled_cov = (2 * sum_xy - (n - 1) * sum_y).cast("double")
    return (
        sums_df.withColumn("period_count", last_period - F.col("_first") + 1)
        .withColumn(
            "slope", F.try_divide(6 * scaled_cov, n_double * (n_double * n_double - 1))
        )
        .withColumn("intercept", sum_y.cast("double") / n - slope * (n - 1) / 2)
        .withColumn("forecast", F.col("intercept") + slope * n)
        .drop("_first", "_sum", "_moment")
    )
