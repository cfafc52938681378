"""Train a probabilistic suffix tree on a corpus and use it to score documents.

Training counts every word, then runs one pass per context length to count the n-grams whose
sub-grams are frequent. Words, n-grams and states grow with the corpus, so they stay in DataFrames
and context selection also runs in Spark. Only the hot part of the tree is bounded in size and
shipped with each task. N-grams that would be hot join keys are therefore scored map-side, and the
rest go through a sharded join. That join salts any shard skewed by a word or n-gram that was rare
in training but is very common in the scored texts.

Materialized n-grams are several times the size of the corpus, so a large corpus is counted and
scored in splits. Each split's scratch files are deleted before the next one starts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log10
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.llm.arrays import CHUNK_BYTES, Texts, segment_sums, text_chunks
from tallywick.llm.documents import document_texts, materialize_in_small_batches
from tallywick.llm.gram_table import REQUEST_SCHEMA, GramTable, build_shard_requests
from tallywick.llm.grams import (
    GramFilter,
    TokenWindows,
    frequent_grams,
    hashes_to_shards,
)
from tallywick.llm.suffix_tree import SuffixTree, EncodedTokens, TreeSettings
from tallywick.operators.joins import HotKeys, lookup
from tallywick.sources.scratch import materialize, temporary_folder

# Larger chunks pre-aggregate more words and n-grams, so they return fewer rows to Spark. However,
# a worker needs about 20x the chunk size in memory, and batches larger than a chunk only add to it.
_COUNT_CHUNK_BYTES = 2 * 2**20
_TEXT_BYTES_PER_TASK = 16 * 2**20
_TEXT_BYTES_PER_PART = 48 * 2**20
# Each split scans all texts and the whole model, so the split count must not grow with the corpus.
# The cap rises from the first value to the second as the Bloom filter fills and allows more lookups.
_MAX_PARTS = (4, 12)
_PARTIAL_SCORE_SCHEMA = (
    "text struct<doc_id bigint, n_tokens bigint, n_rare bigint, hot double, gain double>, "
    f"request struct<{REQUEST_SCHEMA}>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A probabilistic suffix tree language model.

    `vocabulary` holds the `count` of each training `token`. `tree` is the hot part of the context
    tree. `cold` holds the remaining lifts and backoffs, each as a `weight` added to the score for
    every occurrence of a `gram`. `frequent` holds one Bloom filter of frequent n-grams per context
    length.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Null
    texts are treated as empty. Documents are deduplicated with `deduplicate_by_id`, and columns
    other than `doc_id` and `text` are ignored.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    tree: SuffixTree
    cold: DataFrame
    frequent: tuple[GramFilter, ...]

    @classmethod
    def train(
        cls, documents: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> Self:
        """Train on all `documents`. With empty input, every token is unknown and scores 0."""
        texts = document_texts(documents)
        vocabulary = _store(
            texts.mapInArrow(_count_tokens, "token binary, count bigint")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )
        n_tokens, vocab_size = vocabulary.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        is_hot = F.col("count") >= max(
            settings.min_count, ceil(settings.min_share * n_tokens)
        )
        hot_tokens = vocabulary.where(is_hot).toArrow().sort_by("token")
        symbols = hot_tokens["token"].combine_chunks().cast(pa.binary())
        tree = SuffixTree.root(
            symbols, (hot_tokens["count"].to_numpy() + 1) / (n_tokens + vocab_size + 1)
        )
        level = vocabulary.where(F.col("count") >= settings.min_count).select(
            F.col("token").alias("gram"),
            "count",
            ((F.col("count") + 1) / (n_tokens + vocab_size + 1)).alias("probability"),
        )
        cold_parts = [level.select("gram", F.lit(0.0).alias("weight")).limit(0)]
        frequent_filters = []
        for length in range(2, settings.max_depth + 2):
            subgram_filter = GramFilter.of(level)
            (subgram_occurrences,) = level.agg(F.zeroifnull(F.sum("count"))).first()
            with temporary_folder(texts.sparkSession, "grams") as scratch_dir:
                splits = frequent_grams(
                    texts,
                    subgram_filter,
                    subgram_occurrences,
                    length,
                    settings.min_count,
                    n_tokens,
                    _COUNT_CHUNK_BYTES,
                )
                grams = reduce(
                    DataFrame.union, (_store(split, scratch_dir) for split in splits)
                )
                if grams.isEmpty():
                    break
                level, states = _test_contexts(grams, level, settings, scratch_dir)
            frequent_filters.append(subgram_filter)
            hot_parts = (
                df.where(is_hot).select("gram", "weight") for df in (level, states)
            )
            tree = tree.deeper(*(df.toArrow() for df in hot_parts))
            needs_lookup = ~is_hot & (F.col("weight") != 0)
            cold_parts += [
                df.where(needs_lookup).select("gram", "weight")
                for df in (level, states)
            ]
        cold_weights = reduce(DataFrame.union, cold_parts)
        return cls(
            vocabulary,
            n_tokens,
            vocab_size,
            tree,
            cold_weights,
            tuple(frequent_filters),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `n_tokens`, `n_known`, `base_score` and `score` for each `doc_id`.

        `n_known` counts the tokens seen in training. `score` is the text's log10 probability under
        the full tree. `base_score` uses only the root: a unigram model with add-one smoothing and
        one extra count shared by all unknown tokens.
        """
        cold_filter = GramFilter.of(self.cold)
        (*earlier_splits, last_split), split_bytes = _split_for_scoring(
            document_texts(documents), cold_filter
        )
        unigrams = self.vocabulary.withColumnRenamed("token", "gram")
        gram_table = GramTable.of(
            unigrams.unionByName(self.cold, allowMissingColumns=True), split_bytes
        )
        # Broadcast the filters: workers cache a broadcast but deserialize a closure for every task.
        spark = documents.sparkSession
        filters = spark.sparkContext.broadcast(
            [bloom.cells for bloom in (*self.frequent, cold_filter)]
        )
        scored_splits = []
        for texts in earlier_splits:
            with temporary_folder(spark, "scores") as scratch_dir:
                scored_splits.append(
                    materialize(
                        self._score_part(texts, gram_table, filters, scratch_dir)
                    )
                )
        return reduce(
            DataFrame.union,
            [*scored_splits, self._score_part(last_split, gram_table, filters)],
        )

    def _score_part(
        self,
        texts: DataFrame,
        gram_table: GramTable,
        filters: Broadcast,
        scratch_dir: str | None = None,
    ) -> DataFrame:
        tree, n_shards = self.tree, gram_table.shards

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            *frequent_filters, cold_filter = map(GramFilter, filters.value)
            for chunk in text_chunks(batches):
                yield _score_chunk(chunk, tree, frequent_filters, cold_filter, n_shards)

        hot_scores = texts.mapInArrow(score_batches, _PARTIAL_SCORE_SCHEMA)
        partial_scores = materialize_in_small_batches(
            hot_scores, CHUNK_BYTES, scratch_dir
        )
        requests = partial_scores.select("request.*").where(F.col("shard").isNotNull())
        unknown_score = -log10(self.train_tokens + self.distinct_tokens + 1)
        base_score = (
            F.col("hot") + F.col("n_rare") * unknown_score + F.zeroifnull("counted")
        )
        return (
            partial_scores.select("text.*")
            .where(F.col("doc_id").isNotNull())
            .join(gram_table.answer(requests), "doc_id", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - F.col("n_rare") + F.zeroifnull("known")).alias(
                    "n_known"
                ),
                base_score.alias("base_score"),
                (base_score + F.col("gain") + F.zeroifnull("weight")).alias("score"),
            )
        )


def _store(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    return materialize_in_small_batches(df, _COUNT_CHUNK_BYTES, scratch_dir)


def _split_for_scoring(
    texts: DataFrame, cold_filter: GramFilter
) -> tuple[list[DataFrame], int]:
    """Split `texts` by `doc_id` hash. Return the splits and the approximate text bytes in each."""
    (total_bytes,) = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    max_splits = round(np.interp(cold_filter.false_share, (0, 1), _MAX_PARTS))
    n_splits = min(ceil(total_bytes / _TEXT_BYTES_PER_PART), max_splits)
    if n_splits <= 1:
        return [texts], total_bytes
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * ceil(total_bytes / (n_splits * n_cores * _TEXT_BYTES_PER_TASK))
    split_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_splits))
    return [
        texts.where(split_id == i).coalesce(n_tasks) for i in range(n_splits)
    ], total_bytes // n_splits


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _COUNT_CHUNK_BYTES):
        tokens = EncodedTokens.of(Texts.of(chunk["text"]))
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _test_contexts(
    grams: DataFrame,
    previous_level: DataFrame,
    settings: TreeSettings,
    scratch_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Return `grams` with their smoothed `probability`, and the contexts selected as tree states.

    Both DataFrames have `gram`, `count` and `weight` (an n-gram's lift or a state's backoff).
    Neither depends on files in `scratch_dir`, so it can be deleted afterwards.
    """
    suffixes = previous_level.selectExpr("gram AS suffix", "probability AS inherited")
    contexts = previous_level.selectExpr("gram AS context", "count AS seen")
    rows, parts = lookup(grams, suffixes, ["suffix"]).drop("suffix"), []
    if hot_keys := HotKeys.find(grams, ["context"]):
        rows, broadcast_keys = materialize(rows, scratch_dir), F.broadcast(
            hot_keys.table
        )
        hot_rows, hot_contexts = (
            df.join(broadcast_keys, "context", "left_semi") for df in (rows, contexts)
        )
        hot_rows = hot_rows.join(F.broadcast(hot_contexts), "context", "left")
        parts.append(_smooth(hot_rows, settings, _broadcast_per_context))
        rows = rows.join(broadcast_keys, "context", "left_anti")
    parts.append(
        _smooth(rows.join(contexts, "context", "left"), settings, _window_per_context)
    )
    smoothed = materialize(reduce(DataFrame.union, parts), scratch_dir)
    states = smoothed.where(F.col("state").isNotNull()).select("state.*")
    return materialize(smoothed.drop("state")), materialize(states)


def _smooth(
    grams: DataFrame,
    settings: TreeSettings,
    add_context_totals: Callable[..., DataFrame],
) -> DataFrame:
    """Compute each n-gram's `probability` and `weight`, and set `state` on one row per state."""
    count = F.col("count")
    context_count = F.col("seen")
    n_successors = F.col("successors")
    smoothed_prob = F.col("own")
    suffix_prob = F.col("inherited")
    backoff = F.col("backoff")
    prior = settings.smoothing * (n_successors + 1)
    with_successors = add_context_totals(grams, successors=F.count("*"))
    with_totals = add_context_totals(
        with_successors.withColumn(
            "own", (count + prior * suffix_prob) / (context_count + prior)
        ),
        count_sum=F.sum(count),
        inherited_sum=F.sum(suffix_prob),
        divergence_sum=F.sum(smoothed_prob * F.log(smoothed_prob / suffix_prob)),
        first_gram=F.min("gram"),
    )
    suffix_residual = 1 - F.col("inherited_sum")
    smoothed_residual = (
        context_count - F.col("count_sum") + prior * suffix_residual
    ) / (context_count + prior)
    residual_ratio = F.try_divide(smoothed_residual, suffix_residual)
    kl_divergence = F.col("divergence_sum") + smoothed_residual * F.log(residual_ratio)
    is_state = (kl_divergence >= settings.min_divergence) & (
        kl_divergence * context_count >= n_successors
    )
    state = F.struct(
        F.col("context").alias("gram"),
        context_count.alias("count"),
        backoff.alias("weight"),
    )
    return with_totals.withColumn(
        "backoff", F.when(is_state, F.log10(residual_ratio))
    ).select(
        "gram",
        "count",
        F.when(backoff.isNull(), suffix_prob)
        .otherwise(smoothed_prob)
        .alias("probability"),
        F.zeroifnull(F.log10(smoothed_prob / suffix_prob) - backoff).alias("weight"),
        F.when(
            backoff.isNotNull() & (F.col("gram") == F.col("first_gram")), state
        ).alias("state"),
    )


def _window_per_context(grams: DataFrame, **totals: Column) -> DataFrame:
    """Add per-context `totals` using a window, which needs no shuffle after a join on `context`."""
    context_window = Window.partitionBy("context")
    return grams.withColumns(
        {name: expr.over(context_window) for name, expr in totals.items()}
    )


def _broadcast_per_context(grams: DataFrame, **totals: Column) -> DataFrame:
    """Add per-context `totals` using a broadcast join, for a few contexts too large for one task."""
    context_totals = grams.groupBy("context").agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    return grams.join(F.broadcast(context_totals), "context")


def _score_chunk(
    chunk: pa.RecordBatch,
    tree: SuffixTree,
    frequent_filters: list[GramFilter],
    cold_filter: GramFilter,
    n_shards: int,
) -> pa.RecordBatch:
    """Score a chunk against the hot tree and build lookup requests for the remaining n-grams.

    Returns one `text` row per document, with the unigram score of its hot tokens and its gain from
    the hot tree, and one `request` row per shard.
    """
    tokens = EncodedTokens.of(Texts.of(chunk["text"]))
    symbols = tree.symbols_of(tokens)
    gains, hot_lengths = tree.walk(symbols, tokens.offsets)
    is_rare = symbols < 0
    unigram_scores = np.zeros(len(symbols))
    unigram_scores[~is_rare] = np.log10(tree.probabilities)[symbols[~is_rare]]
    windows = TokenWindows.of(tokens)
    rare_positions = np.flatnonzero(is_rare)
    grams = [tokens.distinct.take(tokens.codes[rare_positions])]
    ends = [rare_positions]
    window_hashes = windows.hashes(1)
    request_hashes = [window_hashes[rare_positions + 1]]
    candidates = np.arange(len(window_hashes))
    # Every sub-gram of a frequent n-gram is frequent. Checking sub-grams too prunes most other
    # n-grams, even when the model is so large that each filter has a high false positive rate.
    for length, subgram_filter in enumerate(frequent_filters, 2):
        subgram_mask = np.zeros(len(window_hashes), bool)
        subgram_mask[candidates] = subgram_filter.passes(window_hashes[candidates])
        candidates = windows.starts_within(length, subgram_mask)
        window_hashes = windows.hashes(length)
        starts = candidates[hot_lengths[candidates + length - 2] < length]
        starts = starts[cold_filter.passes(window_hashes[starts])]
        grams.append(windows.grams(starts, length))
        ends.append(starts + length - 2)
        request_hashes.append(window_hashes[starts])
    n_tokens = np.diff(tokens.offsets)
    doc_indices = np.repeat(np.arange(len(chunk)), n_tokens)[np.concatenate(ends)]
    shard_ids = hashes_to_shards(np.concatenate(request_hashes), n_shards)
    requests = build_shard_requests(
        pa.concat_arrays(grams), shard_ids, doc_indices, chunk["doc_id"]
    )
    doc_scores = pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_tokens,
            "n_rare": segment_sums(is_rare, tokens.offsets),
            "hot": np.add.reduceat(unigram_scores, tokens.offsets[:-1]),
            "gain": np.add.reduceat(gains, tokens.offsets[:-1]),
        }
    ).to_struct_array()
    return pa.record_batch(
        {
            "text": pa.concat_arrays(
                [doc_scores, pa.nulls(len(requests), doc_scores.type)]
            ),
            "request": pa.concat_arrays(
                [pa.nulls(len(doc_scores), requests.type), requests]
            ),
        }
    )
