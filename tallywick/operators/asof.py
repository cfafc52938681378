"""As-of joins that match the latest preceding row without a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.operators.measures import latest_value
from tallywick.operators.windows import order_groups


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
    tolerance: timedelta | float | None = None,
) -> DataFrame:
    """Join each left row to the latest right row in its group at or before its timestamp.

    `left_order` and `right_order` list each side's time column followed by its tiebreakers. On a
    tie, the right row that sorts last is used. Rows equal in all these columns are deduplicated
    within each group. Null keys match each other, and null timestamps sort first. The right columns
    are null if there is no match or the match is older than `tolerance`. Only the `by` columns may
    appear on both sides.

    Both sides are unioned and sorted per group, and the right rows are forward-filled.
    """
    left_time, *left_tiebreakers = left_order
    right_time, *right_tiebreakers = right_order
    right_cols = [name for name in right.columns if name not in by]
    if overlapping_cols := set(right_cols) & set(left.columns):
        raise ValueError(
            f"Rename the columns that are on both sides: {sorted(overlapping_cols)}"
        )

    tagged_left = left.withColumnRenamed(left_time, "_time").withColumn(
        "_is_left", F.lit(True)
    )
    tagged_right = right.withColumnRenamed(right_time, "_time").withColumn(
        "_is_left", F.lit(False)
    )
    timeline = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    right_row = F.struct(
        *(
            F.col("_time" if name == right_time else name).alias(name)
            for name in right_cols
        )
    )
    matched = (
        order_groups(
            timeline,
            by,
            ["_time", "_is_left", *left_tiebreakers, *right_tiebreakers],
            drop_copies=True,
        )
        .with_measures(_match=latest_value(F.when(~F.col("_is_left"), right_row)))
        .to_frame()
        .where("_is_left")
        .withColumnRenamed("_time", left_time)
    )
    match = F.col("_match")
    if tolerance is not None:
        match = F.when(F.col(left_time) - match[right_time] <= tolerance, match)
    return matched.select(
        *left.columns, *(match[name].alias(name) for name in right_cols)
    )
