"""Aggregated inequality joins between each row and each group of a second table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.operators.asof import asof_join
from tallywick.operators.joins import lookup
from tallywick.operators.measures import running_max, running_sum
from tallywick.operators.search import count_leading
from tallywick.operators.windows import order_groups
from tallywick.sources.scratch import materialize, materialize_with_count

MAX_BROADCAST_ITEMS = 100_000


def count_at_most(
    df: DataFrame,
    limit_col: str,
    items_df: DataFrame,
    group_col: str,
    value_col: str,
    max_broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Count the items with `value_col <= limit_col` for each row of `df` and each item group.

    Adds `group_col`, `item_count` and `greatest_value`. Duplicate rows are preserved and nulls
    never match. The result equals an aggregated cross join, without joining to individual items.
    Up to `max_broadcast_items` items are broadcast as sorted arrays and binary searched. Above
    that, nothing is broadcast, and each distinct limit is matched to the values by an as-of join.
    """
    item_count = items_df.count()
    if item_count <= max_broadcast_items:
        counts_df = _count_by_binary_search(
            df, limit_col, items_df, group_col, value_col, item_count
        )
    else:
        counts_df = _count_by_step_join(df, limit_col, items_df, group_col, value_col)
    return counts_df.select(
        *df.columns, group_col, F.col("item_count").cast("bigint"), "greatest_value"
    )


def _count_by_binary_search(
    df: DataFrame,
    limit_col: str,
    items_df: DataFrame,
    group_col: str,
    value_col: str,
    item_count: int,
) -> DataFrame:
    arrays_df = items_df.groupBy(group_col).agg(
        F.sort_array(F.collect_list(value_col)).alias("_values")
    )
    expanded_df = df.withColumn(
        "_lists", arrays_df.agg(F.collect_list(F.struct("*"))).scalar()
    ).select(*df.columns, F.inline("_lists"))
    counts_df = count_leading(
        expanded_df,
        "_values",
        lambda item: item <= F.col(limit_col),
        item_count,
        "item_count",
    )
    return counts_df.withColumn(
        "greatest_value", F.get("_values", F.col("item_count") - 1)
    )


def _count_by_step_join(
    df: DataFrame, limit_col: str, items_df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    # Each group gets a cumulative count per distinct value, after a null sentinel with count 0.
    is_sentinel = F.col("greatest_value").isNull()
    values_df = items_df.select(
        group_col, F.explode(F.array(F.lit(None), value_col)).alias("greatest_value")
    )
    counts_df = values_df.groupBy(*values_df.columns).agg(
        F.count("greatest_value").alias("_items")
    )
    cumulative_df, group_count = materialize_with_count(
        order_groups(counts_df, [], values_df.columns, distributed_like=values_df)
        .with_measures(
            _group_no=running_sum(is_sentinel.cast("int")),
            _through=running_sum(F.col("_items")),
        )
        .with_measures(
            _before_group=running_max(F.when(is_sentinel, F.col("_through")))
        )
        .to_frame()
        .withColumn("item_count", F.col("_through") - F.col("_before_group"))
        .select("_group_no", group_col, "greatest_value", "item_count"),
        is_sentinel,
    )
    group_numbers = (
        F.sequence(F.lit(1), F.lit(group_count)) if group_count else F.array()
    )
    limits_df = df.select(limit_col).distinct()
    probe_df = limits_df.withColumn(
        "_group_no", F.explode(group_numbers.cast("array<bigint>"))
    )
    matched_df = asof_join(
        probe_df, cumulative_df, ["_group_no"], [limit_col], ["greatest_value"]
    )
    return lookup(df, materialize(matched_df), [limit_col], "inner", null_safe=True)
