"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The vector dimensions are split into m slices. Each slice produces a list of partial scores per
query, and a candidate's score is the sum across slices. Lists are computed in tiles of bounded
size and are never shuffled in full (Cao and Wang, "Efficient top-K query calculation in
distributed networks", 2004):

1. Each tile emits its top entries. Scoring those candidates exactly gives a lower bound, the
   *floor*, that at least k candidates reach.
2. A candidate that reaches the floor must score at least 1/m of it in some slice. This cutoff is
   sent to all tiles, which emit every entry that meets it.
3. Any partial score not emitted is below the cutoff, which gives each candidate an upper bound.
   The few candidates whose upper bound reaches the floor are scored exactly.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.llm.documents import deduplicate_by_id
from tallywick.operators.joins import lookup
from tallywick.sources.scratch import materialize, temporary_folder

_ENTRY_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "partial": pa.int64()}
)
_SCORES_PER_BATCH = 2**21
_RESCORED_CANDIDATES_PER_RESULT = 20
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SQUARED_NORM = 2.0**61

# A selector takes a score matrix, its queries and its vector ids, and returns (row, column) indices.
_Selection = tuple[np.ndarray, np.ndarray]
_Selector = Callable[[np.ndarray, pa.Table, np.ndarray], _Selection]


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down; null if any is null, infinite or NaN."""
    components = vector.cast("array<double>")
    is_finite = F.forall(
        components, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    slices: int = 2,
    tile_rows: int = 8192
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, breaking ties by smaller id.

    Both inputs need a `vec_id` and an integer array `vector`; other columns are ignored. Returns
    `query_id`, a one-based `rank`, `vec_id` and `score`. A query has fewer than `k` rows only if
    there are fewer than `k` candidates. The vector with the same id as the query is excluded.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded. Raises `ValueError` if a vector's norm is
    large enough that a score could overflow 64 bits.
    """
    if min(k, slices, tile_rows) < 1:
        raise ValueError("k, slices and tile_rows must be positive")
    with temporary_folder(vectors.sparkSession, "search") as temp_dir:
        # Identical vectors tie on every query, so only their smallest ids can reach the top k.
        candidates_df = _first(
            _clean_vectors(vectors), "vector", [F.col("vec_id")], k + 1
        ).drop("rank")
        candidates_df = materialize(candidates_df, temp_dir)
        queries = materialize(
            _clean_vectors(queries).withColumnRenamed("vec_id", "query_id"), temp_dir
        )
        grid = _TileGrid.plan(candidates_df, queries, slices, tile_rows)

        def compute_top_k(pairs_df: DataFrame) -> DataFrame:
            scored_df = _compute_exact_scores(
                materialize(pairs_df, temp_dir), candidates_df, queries
            )
            return _first(scored_df, "query_id", [F.desc("score"), F.col("vec_id")], k)

        top_entries_df = grid.entries(queries, partial(_select_top_entries, k + 1))
        lower_bounds_df = materialize(
            compute_top_k(
                _select_top_candidates(
                    top_entries_df, _RESCORED_CANDIDATES_PER_RESULT * k
                )
            )
            .groupBy("query_id")
            .agg(
                F.min("score").alias("floor"),
                F.max_by("vec_id", "rank").alias("floor_id"),
            ),
            temp_dir,
        )
        above_cutoff_df = grid.entries(
            queries.join(lower_bounds_df, "query_id"),
            partial(_select_above_cutoff, slices),
        )
        top_k_df = compute_top_k(
            _prune_by_upper_bound(above_cutoff_df, lower_bounds_df, slices)
        )
        return materialize(top_k_df.select("query_id", "rank", "vec_id", "score"))


@dataclass(frozen=True)
class _TileGrid:
    """Partitioning of the search into one tile per (slice, vector block, query block)."""

    vectors: DataFrame
    slices: int
    width: int
    vector_blocks: int
    query_blocks: int

    @classmethod
    def plan(
        cls, vectors: DataFrame, queries: DataFrame, slices: int, tile_rows: int
    ) -> Self:
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        aggregates = [F.count("*"), F.max(F.size("vector")), F.max(squared_norm)]
        counts, lengths, squared_norms = zip(
            *(
                df.agg(*map(F.zeroifnull, aggregates)).first()
                for df in (vectors, queries)
            )
        )
        if max(squared_norms) > _MAX_SQUARED_NORM:
            raise ValueError(
                "Scores of these vectors may overflow; quantize with a smaller scale"
            )
        block_counts = (max(1, ceil(count / tile_rows)) for count in counts)
        return cls(vectors, slices, max(1, ceil(max(lengths) / slices)), *block_counts)

    def entries(self, queries: DataFrame, selector: _Selector) -> DataFrame:
        """Return the partial scores chosen by `selector` in each tile, excluding self-matches."""
        tile_keys = ["slice", "vector_block", "query_block"]
        tiled_vectors_df = self._sliced(self.vectors).withColumns(
            {
                "vector_block": _assign_block("vec_id", self.vector_blocks),
                "query_block": _explode_blocks(self.query_blocks),
            }
        )
        tiled_queries_df = self._sliced(queries).withColumns(
            {
                "vector_block": _explode_blocks(self.vector_blocks),
                "query_block": _assign_block("query_id", self.query_blocks),
            }
        )
        width = self.width

        def process_tile(tile_vectors: pa.Table, tile_queries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _score_tile(tile_vectors, tile_queries, width, selector), _ENTRY_SCHEMA
            )

        return (
            tiled_vectors_df.groupBy(*tile_keys)
            .cogroup(tiled_queries_df.groupBy(*tile_keys))
            .applyInArrow(
                process_tile, "query_id bigint, vec_id bigint, partial bigint"
            )
            .where(F.col("query_id") != F.col("vec_id"))
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        padding = F.array_repeat(
            F.lit(0).cast("bigint"), self.slices * self.width - F.size("vector")
        )
        subvector = F.slice(
            F.concat("vector", padding), F.col("slice") * self.width + 1, self.width
        )
        return df.withColumn("slice", _explode_blocks(self.slices)).withColumn(
            "vector", subvector
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return deduplicate_by_id(
        typed_df.where(F.forall("vector", F.isnotnull)), "vec_id", "vector"
    )


def _first(
    df: DataFrame, partition_by: str, order_by: list[Column], count: int
) -> DataFrame:
    """Return the first `count` rows per group with their `rank`. The limit also applies map-side."""
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    )
    return ranked_df.where(F.col("rank") <= count)


def _assign_block(id_column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _score_tile(
    vectors: pa.Table, queries: pa.Table, width: int, selector: _Selector
) -> Iterator[pa.RecordBatch]:
    if not vectors.num_rows or not queries.num_rows:
        return
    vec_ids = vectors["vec_id"].to_numpy()
    vector_matrix, query_matrix = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        for table in (vectors, queries)
    )
    # Matrix multiplication is much faster in float64, and exact while every sum stays below 2**53.
    if (
        int(np.abs(query_matrix).max()) * int(np.abs(vector_matrix).max()) * width
        < _MAX_EXACT_DOUBLE_INT
    ):
        query_matrix = query_matrix.astype(np.float64)
        vector_matrix = vector_matrix.astype(np.float64)
    batch_size = max(1, _SCORES_PER_BATCH // len(vector_matrix))
    for start in range(0, len(query_matrix), batch_size):
        query_batch = queries.slice(start, batch_size)
        scores = (query_matrix[start : start + batch_size] @ vector_matrix.T).astype(
            np.int64
        )
        rows, columns = selector(scores, query_batch, vec_ids)
        entry_arrays = [
            query_batch["query_id"].to_numpy()[rows],
            vec_ids[columns],
            scores[rows, columns],
        ]
        yield pa.record_batch(entry_arrays, _ENTRY_SCHEMA)


def _select_top_entries(
    count: int, scores: np.ndarray, _: pa.Table, vec_ids: np.ndarray
) -> _Selection:
    """Select the top `count` entries per query, breaking ties by smaller id."""
    id_order = np.argsort(vec_ids)
    scores = scores[:, id_order]
    count = min(count, len(vec_ids))
    kth_scores = np.partition(scores, -count, axis=1)[:, [-count]]
    is_higher = scores > kth_scores
    is_tied = scores == kth_scores
    remaining_slots = count - is_higher.sum(axis=1, keepdims=True)
    rows, columns = np.nonzero(
        is_higher | is_tied & (is_tied.cumsum(axis=1) <= remaining_slots)
    )
    return rows, id_order[columns]


def _select_above_cutoff(
    slices: int, scores: np.ndarray, queries: pa.Table, vec_ids: np.ndarray
) -> _Selection:
    """Select entries that meet the cutoff. Ids above `floor_id` lose ties, so must exceed it."""
    lower_bounds, floor_ids = (
        queries[name].to_numpy()[:, None] for name in ("floor", "floor_id")
    )
    tie_cutoff = -(-lower_bounds // slices)
    strict_cutoff = lower_bounds // slices + 1
    return np.nonzero(
        scores >= np.where(vec_ids > floor_ids, strict_cutoff, tie_cutoff)
    )


def _select_top_candidates(top_entries_df: DataFrame, count: int) -> DataFrame:
    """Select pairs to rescore for the floor. Any choice is correct, but better ones prune more."""
    partial_sums_df = top_entries_df.groupBy("query_id", "vec_id").agg(
        F.sum("partial").alias("known")
    )
    order_by = [F.desc("known"), F.col("vec_id")]
    return _first(partial_sums_df, "query_id", order_by, count).select(
        "query_id", "vec_id"
    )


def _prune_by_upper_bound(
    entries_df: DataFrame, lower_bounds_df: DataFrame, slices: int
) -> DataFrame:
    """Keep pairs that would reach the floor if every missing partial score were at its maximum."""
    lower_bound = F.col("floor")
    n_slices = F.lit(slices)
    max_missing_score = F.call_function(
        "div", lower_bound - F.pmod(lower_bound, n_slices), n_slices
    )
    return (
        entries_df.groupBy("query_id", "vec_id")
        .agg(F.sum("partial").alias("known"), (n_slices - F.count("*")).alias("silent"))
        .join(lower_bounds_df, "query_id")
        .where(F.col("known") + F.col("silent") * max_missing_score >= lower_bound)
        .select("query_id", "vec_id")
    )


def _compute_exact_scores(
    pairs_df: DataFrame, vectors: DataFrame, queries: DataFrame
) -> DataFrame:
    query_vectors_df = queries.withColumnRenamed("vector", "query")
    with_vectors_df = lookup(pairs_df, vectors, ["vec_id"], "inner")
    joined_df = lookup(
        with_vectors_df,
        query_vectors_df,
        ["query_id"],
        "inner",
        distributed_like=pairs_df,
    )
    products = F.zip_with("query", "vector", lambda x, y: F.coalesce(x * y, F.lit(0)))
    score = F.aggregate(products, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return joined_df.select("query_id", "vec_id", score.alias("score"))
