"""Ranking, distribution functions, pagination and top-k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.joins import HotKeys, join_null_safe
from tallywick.operators.measures import row_number
from tallywick.operators.slicing import LAST_SLICE, Ordering, SortKey
from tallywick.operators.windows import order_groups

_MAX_ROWS_MERGED_IN_ONE_TASK = 10_000


def with_ranks(
    df: DataFrame, by: Sequence[str], sort_key: str | SortKey, tiebreak: str
) -> DataFrame:
    """Add `row_no`, `rank` and `dense_rank` by `sort_key`; `tiebreak` only affects `row_no`."""
    return _with_rank_columns(df, by, [sort_key], [tiebreak]).drop(
        "_last_peer", "_size"
    )


def with_distribution(
    df: DataFrame,
    by: Sequence[str],
    sort_key: str | SortKey,
    tiebreak: str,
    buckets: int,
) -> DataFrame:
    """Add SQL's `ntile`, `percent_rank` and `cume_dist`; `tiebreak` only affects `ntile`."""
    group_size = F.col("_size")
    return _with_rank_columns(df, by, [sort_key], [tiebreak]).select(
        *df.columns,
        _ntile_bucket(F.col("row_no"), group_size, buckets).alias("ntile"),
        ((F.col("rank") - 1) / F.greatest(group_size - 1, F.lit(1))).alias(
            "percent_rank"
        ),
        (F.col("_last_peer") / group_size).alias("cume_dist"),
    )


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[str | SortKey], k: int
) -> DataFrame:
    """Return each group's distinct rows with a dense rank of at most `k`, added as `place`.

    Distinct rows that tie on `order` are all kept, so end `order` with an ID to break ties.
    """
    ordering = Ordering.of(by, order)
    # Up to this threshold, Spark pushes the limit into each map task, which already handles skew.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_df = _with_rank_columns(df.distinct(), by, order, []).where(
            F.col("dense_rank") <= k
        )
        return top_df.select(
            *df.columns, F.col("dense_rank").cast("int").alias("place")
        )
    # Duplicates share a rank and all pass that limit, so deduplicate first if there may be many.
    if HotKeys.find(df, ordering.names[-1:]):
        df = df.distinct()
    ranked_df = df.withColumn("place", F.dense_rank().over(ordering.forward))
    return ranked_df.where(F.col("place") <= k).distinct()


def get_page(
    df: DataFrame, order: Sequence[str | SortKey], offset: int, limit: int
) -> DataFrame:
    """Return one page of the sorted rows, in order, with a 1-based `sort_position`.

    For early pages, each task keeps its first `offset + limit` rows, which avoids a global sort.
    Deeper pages would merge too many rows in one task, so all rows are numbered instead.
    """
    ordering = Ordering.of([], order)
    if offset + limit > _MAX_ROWS_MERGED_IN_ONE_TASK:
        numbered_df = (
            order_groups(df, [], order).with_measures(_place=row_number()).to_frame()
        )
    else:
        top_df = df.orderBy(*ordering.sort_columns()).limit(offset + limit)
        numbered_df = top_df.withColumn("_place", F.row_number().over(ordering.forward))
    return (
        numbered_df.where(F.col("_place").between(offset + 1, offset + limit))
        .select(F.col("_place").cast("int").alias("sort_position"), *df.columns)
        .orderBy("sort_position")
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`. Each map task shuffles at most one row per key."""
    latest_first = Window.partitionBy(*key_cols).orderBy(
        *(F.desc(name) for name in order)
    )
    ranked_df = df.withColumn("_recency", F.row_number().over(latest_first))
    return ranked_df.where(F.col("_recency") == 1).drop("_recency")


def _with_rank_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | SortKey],
    tiebreaks: Sequence[str],
) -> DataFrame:
    """Add `row_no`, `rank`, `dense_rank`, `_last_peer` and the group's `_size`.

    Peers are rows that tie on `order`, and `_last_peer` is their highest row number. Each slice is
    ranked independently, then offset using per-slice statistics.
    """
    groups = order_groups(df, by, [*order, *tiebreaks])
    row_order = groups.per_task
    rank_order = Ordering.of(groups.per_task.by, order)
    local_cols = {
        "row_no": F.row_number().over(row_order.forward),
        "_size": F.count("*").over(row_order.whole),
        "rank": F.rank().over(rank_order.forward),
        "dense_rank": F.dense_rank().over(rank_order.forward),
        "_last_peer": F.count("*").over(rank_order.forward),
    }
    ranked_df = groups.rows.withColumns(
        {name: c.cast("bigint") for name, c in local_cols.items()}
    )
    if not groups.is_sliced:
        return ranked_df
    stats_df = _slice_boundary_stats(
        ranked_df, rank_order, groups.ordering.across_slices()
    )
    stats = F.col("_around")
    rank = F.col("rank")
    last_peer = F.col("_last_peer")
    offset = F.zeroifnull(stats["_rows_before"])
    ties_last_row = last_peer == F.col("_size")
    global_cols = {
        "row_no": F.col("row_no") + offset,
        "_size": F.coalesce(stats["group_rows"], "_size"),
        "rank": F.coalesce(F.when(rank == 1, stats["tie_start"]), rank + offset),
        "dense_rank": F.col("dense_rank") + F.zeroifnull(stats["values_before"]),
        "_last_peer": F.coalesce(
            F.when(ties_last_row, stats["tie_end"]), last_peer + offset
        ),
    }
    joined_df = join_null_safe(ranked_df, F.broadcast(stats_df), rank_order.by, "left")
    return joined_df.withColumns(global_cols).select(*df.columns, *local_cols)


def _slice_boundary_stats(
    ranked_df: DataFrame, rank_order: Ordering, slices: Ordering
) -> DataFrame:
    """Compute each slice's rank offsets and the extent of any ties that cross its boundaries."""
    value = F.struct(*rank_order.names)
    size = F.col("_size")
    n_distinct = F.col("_values")
    offset = F.col("_rows_before")
    ties_prev = F.col("_ties_back")
    ties_next = F.col("_ties_on")
    last_tie_start = F.when(~ties_prev | (n_distinct > 1), offset + F.col("_last_rank"))
    first_tie_end = F.when(~ties_next | (n_distinct > 1), offset + F.col("_first_end"))
    preceding, following = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (slices.forward, slices.backward)
    )
    cumulative_distinct = F.sum(n_distinct - ties_prev.cast("int")).over(slices.forward)
    stats = F.struct(
        offset,
        F.sum(size).over(slices.whole).alias("group_rows"),
        (cumulative_distinct - n_distinct).alias("values_before"),
        F.when(ties_prev, F.max(last_tie_start).over(preceding)).alias("tie_start"),
        F.when(ties_next, F.min(first_tie_end).over(following)).alias("tie_end"),
    )
    return (
        ranked_df.where(F.col(LAST_SLICE).isNotNull())
        .groupBy(*rank_order.by)
        .agg(
            F.max("row_no").alias("_size"),
            F.max("dense_rank").alias("_values"),
            F.max("rank").alias("_last_rank"),
            F.min("_last_peer").alias("_first_end"),
            F.min_by(value, "row_no").alias("_first"),
            F.max_by(value, "row_no").alias("_last"),
        )
        .withColumn("_rows_before", F.sum(size).over(slices.forward) - size)
        .withColumn(
            "_ties_back",
            F.col("_first").eqNullSafe(F.lag("_last").over(slices.forward)),
        )
        .withColumn(
            "_ties_on", F.col("_last").eqNullSafe(F.lead("_first").over(slices.forward))
        )
        .select(*rank_order.by, stats.alias("_around"))
    )


def _ntile_bucket(row_no: Column, size: Column, buckets: int) -> Column:
    """Return the row's NTILE bucket. Sizes differ by at most one, with larger buckets first."""
    base_size = F.call_function("div", size, F.lit(buckets))
    n_large = size % buckets
    large_index = F.call_function("div", row_no - 1, base_size + 1)
    small_index = F.call_function("div", row_no - 1 - n_large, base_size)
    bucket = F.when(row_no <= n_large * (base_size + 1), large_index).otherwise(
        small_index
    )
    return (bucket + 1).cast("int")
