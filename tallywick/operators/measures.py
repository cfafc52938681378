"""Window measures that can be computed per slice and merged, for `OrderedGroups.with_measures`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tallywick.operators.slicing import Ordering

POSITION = "_position"


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into four steps.

    `within` evaluates the function over the rows of one slice. `summary` aggregates a slice to one
    value and may use `POSITION`, which increases within the slice. `across` reduces the summaries
    to the contribution of the other slices. `merge` combines that with the result of `within`.
    An optional `finish` unwraps the result.
    """

    within: Callable[[Ordering], Column]
    summary: Column
    across: Callable[[Column, Ordering], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda value: value


def running_sum(value: Column, *, from_end: bool = False) -> Measure:
    """Return the cumulative sum through the current row, in reverse order if `from_end` is set."""
    return _running_measure(F.sum, _null_safe_add, value, from_end)


def running_min(value: Column, *, from_end: bool = False) -> Measure:
    return _running_measure(F.min, F.least, value, from_end)


def running_max(value: Column, *, from_end: bool = False) -> Measure:
    return _running_measure(F.max, F.greatest, value, from_end)


def row_number() -> Measure:
    """Return the 1-based row number within the group, as a BIGINT."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> Measure:
    """Return the sum over the whole group."""
    return Measure(
        within=lambda row_order: F.sum(value).over(row_order.whole),
        summary=F.sum(value),
        across=lambda summary, slice_order: F.sum(summary).over(slice_order.whole),
        merge=lambda own, carried: F.coalesce(carried, own),
    )


def latest_value(value: Column) -> Measure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return Measure(
        within=lambda row_order: F.last(value, True).over(
            _frame_up_to(row_order.forward, 0)
        ),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(POSITION))),
        across=lambda summary, slice_order: F.last(summary, True).over(
            _frame_up_to(slice_order.forward, -1)
        ),
        merge=F.coalesce,
    )


def previous_value(value: Column) -> Measure:
    """Return the previous row's value (lag), or null for the first row in the group."""
    return _offset_measure(F.lag, F.max_by, value)


def next_value(value: Column) -> Measure:
    """Return the next row's value (lead), or null for the last row in the group."""
    return _offset_measure(F.lead, F.min_by, value)


def _running_measure(
    agg_fn: Callable, merge_fn: Callable, value: Column, from_end: bool
) -> Measure:
    def build_frame(ordering: Ordering, end: int) -> WindowSpec:
        return _frame_up_to(ordering.backward if from_end else ordering.forward, end)

    return Measure(
        within=lambda row_order: agg_fn(value).over(build_frame(row_order, 0)),
        summary=agg_fn(value),
        across=lambda summary, slice_order: agg_fn(summary).over(
            build_frame(slice_order, -1)
        ),
        merge=merge_fn,
    )


def _offset_measure(
    offset_fn: Callable, boundary_fn: Callable, value: Column
) -> Measure:
    # Wrap in a struct to distinguish an adjacent row with a null value from one in another slice.
    wrapped = F.struct(value.alias("value"))
    return Measure(
        within=lambda row_order: offset_fn(wrapped).over(row_order.forward),
        summary=boundary_fn(wrapped, POSITION),
        across=lambda summary, slice_order: offset_fn(summary).over(
            slice_order.forward
        ),
        merge=F.coalesce,
        finish=lambda result: result["value"],
    )


def _frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)
