"""Skew-tolerant window functions.

Spark evaluates a window partition in one task, so one huge group stalls the whole job. This module
splits each skewed group into slices that run as separate partitions, and propagates the required
state between them. Results are exact. Without skewed groups the plan is a plain Spark window.

    spend = (
        order_groups(purchases, by=["account_id"], order=["event_time", "event_id"])
        .with_measures(running_spend=running_sum(F.col("amount")))
        .to_frame()
    )
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallywick.operators.joins import join_null_safe
from tallywick.operators.measures import POSITION, Measure
from tallywick.operators.slicing import (
    LAST_SLICE,
    SLICE,
    SliceBoundaries,
    Ordering,
    SortKey,
)


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped and ordered DataFrame whose chained steps share one scan and one shuffle.

    Without skewed groups the steps also share one sort. Otherwise, each step rereads the shuffle
    output to compute per-slice aggregates.
    """

    rows: DataFrame
    ordering: Ordering
    is_sliced: bool

    def with_measures(self, **measures: Measure) -> Self:
        """Add one column per measure (see `tallywick.operators.measures`)."""
        partial_cols = {
            name: measure.within(self.per_task) for name, measure in measures.items()
        }
        df = self.rows.withColumns(partial_cols)
        if self.is_sliced:
            df = self._merge_other_slices(df, measures)
        final_cols = {
            name: measure.finish(F.col(name)) for name, measure in measures.items()
        }
        return replace(self, rows=df.withColumns(final_cols))

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def to_frame(self) -> DataFrame:
        return self.rows.drop(SLICE, LAST_SLICE)

    @property
    def per_task(self) -> Ordering:
        """The ordering of each window partition, which is either a slice or a whole group."""
        return self.ordering.within_slices() if self.is_sliced else self.ordering

    def _merge_other_slices(
        self, df: DataFrame, measures: Mapping[str, Measure]
    ) -> DataFrame:
        slice_key = self.per_task.by
        # Struct comparison orders ascending keys without a sort, allowing map-side aggregation.
        if any(key.descending for key in self.ordering.keys):
            position = F.row_number().over(self.per_task.forward)
        else:
            position = F.struct(*self.ordering.names)
        carry_cols, merged_cols = [], {}
        for name, measure in measures.items():
            cross_slice_value = measure.across(
                F.col(name), self.ordering.across_slices()
            )
            carry_cols.append(cross_slice_value.alias(name))
            merged_value = measure.merge(F.col(name), F.col("_carried")[name])
            merged_cols[name] = merged_value.cast(df.schema[name].dataType)
        slice_aggregates = (
            self.rows.where(F.col(LAST_SLICE).isNotNull())
            .withColumn(POSITION, position)
            .groupBy(*slice_key)
            .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
            .select(*slice_key, F.struct(*carry_cols).alias("_carried"))
        )
        joined_df = join_null_safe(df, F.broadcast(slice_aggregates), slice_key, "left")
        return joined_df.withColumns(merged_cols).drop("_carried")

    def _without_copies(self) -> Self:
        window = self.per_task.forward
        is_duplicate = F.row_number().over(window) > F.rank().over(window)
        flagged_df = self.rows.withColumn("_is_copy", is_duplicate)
        return replace(self, rows=flagged_df.where(~F.col("_is_copy")).drop("_is_copy"))


def order_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | SortKey],
    *,
    drop_copies: bool = False,
    distributed_like: DataFrame | None = None,
) -> OrderedGroups:
    """Group `df` by the columns in `by`, which may be empty, and sort each group by `order`.

    Rows that tie on `order` stay in one slice, so add an id as the last key if ties are common.
    With `drop_copies`, tied rows are treated as duplicates and only one is kept.

    This counts and samples `df`. If it is expensive to compute, set `distributed_like` to a
    cheaper DataFrame with a similar distribution of `by` and `order` values.
    """
    sample_source = df if distributed_like is None else distributed_like
    groups = _slice_groups(
        df, SliceBoundaries.find(sample_source, Ordering.of(by, order)), drop_copies
    )
    return groups._without_copies() if drop_copies else groups


def frame_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | SortKey],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    reach: int,
) -> OrderedGroups:
    """Group, sort and deduplicate like `order_groups`, then add bounded window expressions.

    `build_columns` takes the ordered window and returns the columns to add. They may read up to
    `reach` rows before and after the current row, and the first and last `reach` rows of the group:
    `lag`, `lead`, `first_value`, `nth_value`, `last_value` and any aggregate over a short row
    frame. Those rows are temporarily replicated across slices while the columns are computed.
    """
    groups = _slice_groups(
        df,
        SliceBoundaries.find(df, Ordering.of(by, order), 2 * reach),
        drop_copies=True,
    )
    padded_df = groups.rows.withColumn("_is_borrowed", F.lit(False))
    if groups.is_sliced:
        boundary_df = _replicate_boundary_rows(groups._without_copies(), reach)
        padded_df = padded_df.unionByName(
            boundary_df.withColumn("_is_borrowed", F.lit(True))
        )
        padded_df = _repartition_for_exchange_reuse(padded_df, groups.ordering)
    windowed_df = (
        replace(groups, rows=padded_df)
        ._without_copies()
        .rows.withColumns(dict(build_columns(groups.per_task.forward)))
    )
    return replace(
        groups, rows=windowed_df.where(~F.col("_is_borrowed")).drop("_is_borrowed")
    )


def _slice_groups(
    df: DataFrame, boundaries: SliceBoundaries, drop_copies: bool
) -> OrderedGroups:
    # Duplicates are normally dropped after the window's own shuffle. Heavily duplicated rows must
    # be deduplicated map-side instead, at the cost of an extra shuffle.
    if drop_copies and boundaries.has_hot_copies:
        df = df.distinct()
    if boundaries.table is None:
        return OrderedGroups(df, boundaries.ordering, is_sliced=False)
    sliced_df = _repartition_for_exchange_reuse(
        boundaries.assign(df), boundaries.ordering
    )
    return OrderedGroups(sliced_df, boundaries.ordering, is_sliced=True)


def _repartition_for_exchange_reuse(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Repartition by slice so that all branches of a plan can reuse the same shuffle.

    Spark reuses a shuffle only if its input is the same in every branch. The generator blocks
    branch-specific predicate pushdown and column pruning below it.
    """
    slice_key = ordering.within_slices().by
    payload = F.struct(*(name for name in df.columns if name not in slice_key))
    return (
        df.repartition(*slice_key)
        .select(*slice_key, F.inline(F.array(payload)))
        .select(df.columns)
    )


def _replicate_boundary_rows(groups: OrderedGroups, reach: int) -> DataFrame:
    """Replicate the first and last `reach` rows of each slice to the slices that need them."""
    ordering = groups.ordering.within_slices()
    current_slice = F.col(SLICE)
    last_slice = F.col(LAST_SLICE)
    row_number = F.row_number().over(ordering.forward)
    is_head = F.col("_is_head")
    is_tail = F.col("_is_tail")
    target_slices = (
        F.when(
            is_head & (current_slice == 0), F.sequence(current_slice + 1, last_slice)
        )
        .when(is_head, F.array(current_slice - 1))
        .when(current_slice == last_slice, F.sequence(F.lit(0), current_slice - 1))
        .otherwise(F.array(current_slice + 1))
    )
    return (
        groups.rows.where(last_slice.isNotNull())
        .withColumn("_is_head", row_number <= reach)
        .withColumn("_is_tail", row_number > F.count("*").over(ordering.whole) - reach)
        .where(is_head | is_tail)
        .withColumn(SLICE, F.explode(target_slices))
        .drop("_is_head", "_is_tail")
    )
