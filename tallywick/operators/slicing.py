"""Range partitioning of hot groups into contiguous slices by sort order.

Boundaries are sampled once and materialized, so a row's slice depends only on its own values.
Slice assignment is therefore deterministic across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywick.operators.joins import join_null_safe
from tallywick.operators.search import count_leading
from tallywick.operators.skew import find_hot_groups

SLICE = "_slice"
LAST_SLICE = "_last_slice"


class SortKey(NamedTuple):
    """A column to sort by. Nulls sort first when ascending and last when descending."""

    name: str
    descending: bool = False


def descending(name: str) -> SortKey:
    return SortKey(name, descending=True)


@dataclass(frozen=True)
class Ordering:
    """The grouping columns and the sort order within each group."""

    by: tuple[str, ...]
    keys: tuple[SortKey, ...]

    @classmethod
    def of(cls, by: Sequence[str], order: Sequence[str | SortKey]) -> Self:
        return cls(
            tuple(by),
            tuple(SortKey(key) if isinstance(key, str) else key for key in order),
        )

    @property
    def names(self) -> list[str]:
        return [key.name for key in self.keys]

    @property
    def forward(self) -> WindowSpec:
        return self._window(reverse=False)

    @property
    def backward(self) -> WindowSpec:
        return self._window(reverse=True)

    @property
    def whole(self) -> WindowSpec:
        return self.forward.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def within_slices(self) -> "Ordering":
        """Return the ordering of rows within each slice."""
        return Ordering((*self.by, SLICE), self.keys)

    def across_slices(self) -> "Ordering":
        """Return the ordering of slices within each group."""
        return Ordering.of(self.by, [SLICE])

    def reaches(self, boundary: Column) -> Column:
        """Return whether the row sorts at or after `boundary`, a struct of the sort columns."""
        is_at_or_after = F.lit(True)
        for key in reversed(self.keys):
            value, bound = F.col(key.name), boundary[key.name]
            low, high = (value, bound) if key.descending else (bound, value)
            is_after = F.coalesce(low < high, low.isNull())
            is_at_or_after = F.when(value.eqNullSafe(bound), is_at_or_after).otherwise(
                is_after
            )
        return boundary.isNotNull() & is_at_or_after

    def sort_columns(self, reverse: bool = False) -> list[Column]:
        return [
            (F.asc if key.descending == reverse else F.desc)(key.name)
            for key in self.keys
        ]

    def _window(self, reverse: bool) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(*self.sort_columns(reverse))


@dataclass(frozen=True)
class SliceBoundaries:
    """The range boundaries that split hot groups into slices.

    `table` has one row per hot group with its sorted boundaries, or is `None` if no group needs
    splitting. It holds fewer boundaries than there are slices, so it can be broadcast at any scale.
    `longest` is the maximum number of boundaries in any group. `has_hot_copies` is true if the
    duplicates of a single row fill a slice; no boundary can separate them.
    """

    ordering: Ordering
    table: DataFrame | None = None
    longest: int = 0
    has_hot_copies: bool = False

    @classmethod
    def find(cls, df: DataFrame, ordering: Ordering, min_rows: int = 1) -> Self:
        """Choose boundaries that leave at least `min_rows` distinct sort key values per slice."""
        keys_df = df.select(*ordering.by, *ordering.names)
        hot_df = find_hot_groups(
            keys_df, ordering.by, partial(_choose_boundaries, ordering, min_rows)
        )
        if hot_df is None:
            return cls(ordering)
        boundary_counts, duplicate_flags = zip(
            *hot_df.select(LAST_SLICE, "_hot_copies").collect()
        )
        boundaries_df = hot_df.drop("_hot_copies") if any(boundary_counts) else None
        return cls(ordering, boundaries_df, max(boundary_counts), any(duplicate_flags))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the 0-based `SLICE` and the group's `LAST_SLICE` (null for groups not in `table`)."""
        if self.ordering.by:
            df = join_null_safe(df, F.broadcast(self.table), self.ordering.by, "left")
        else:
            boundaries = self.table.select("_cuts").scalar()
            df = df.withColumns({"_cuts": boundaries, LAST_SLICE: F.lit(self.longest)})
        sliced_df = count_leading(
            df, "_cuts", self.ordering.reaches, self.longest, SLICE
        )
        return sliced_df.drop("_cuts")


def _choose_boundaries(
    ordering: Ordering, min_rows: int, sample: DataFrame, stride: int
) -> DataFrame:
    """Choose evenly spaced boundaries from each group's sample, avoiding a small last slice."""
    spacing = max(stride, min_rows)
    offset = F.col("_before")
    remaining = F.col("_remaining")
    is_boundary = (offset > 0) & (offset % spacing == 0) & (remaining >= spacing)
    boundary = F.when(
        is_boundary, F.struct(offset, F.struct(*ordering.names).alias("position"))
    )
    boundaries_df = (
        sample.groupBy(*ordering.by, *ordering.names)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_before", F.row_number().over(ordering.forward) - 1)
        .withColumn("_remaining", F.count("*").over(ordering.whole) - offset)
        .groupBy(*ordering.by)
        .agg(
            F.sort_array(F.collect_list(boundary))["position"].alias("_cuts"),
            F.count(boundary).cast("int").alias(LAST_SLICE),
            (F.max("_copies") > stride).alias("_hot_copies"),
        )
        .where((F.col(LAST_SLICE) > 0) | F.col("_hot_copies"))
    )
    return sample.sparkSession.createDataFrame(
        boundaries_df.toArrow(), boundaries_df.schema
    )
