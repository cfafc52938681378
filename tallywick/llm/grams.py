"""Extract and count token n-grams. An n-gram is represented as its tokens joined by spaces.

N-grams are always compared by their bytes. Hashes are used only for partitioning and for pruning
n-grams that do not need to be counted or looked up.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.arrays import (
    Texts,
    Words,
    ranges,
    run_offsets,
    sequence_hashes,
    text_chunks,
    window_hashes,
)
from tallywick.llm.suffix_tree import SEPARATOR, EncodedTokens
from tallywick.sizing import parallelism

_TOKENS_PER_SHARD = 2**19
_MIN_TOKENS_PER_PASS = 2**25
_GRAMS_PER_CELL = 4
_MAX_CELLS = 2**21
_GRAM_DELIMITER = b"\n"


@dataclass(frozen=True)
class TokenWindows:
    """Sliding windows over `tokens`, with `END` prepended so that every text also starts with it."""

    tokens: EncodedTokens
    codes: np.ndarray
    token_hashes: np.ndarray

    @classmethod
    def of(cls, tokens: EncodedTokens) -> Self:
        codes = np.concatenate([tokens.codes[-1:], tokens.codes])
        return cls(tokens, codes, _token_hashes(tokens.distinct)[codes])

    def starts(self, length: int) -> np.ndarray:
        """Return the start positions of all n-grams of `length` tokens. Requires `length` >= 2."""
        offsets = self.tokens.offsets
        return ranges(offsets[:-1], np.maximum(np.diff(offsets) + 2 - length, 0))

    def starts_within(self, length: int, mask: np.ndarray) -> np.ndarray:
        """Return the `starts` of n-grams whose prefix and suffix (n-1)-grams are set in `mask`."""
        starts = self.starts(length)
        return starts[(mask[:-1] & mask[1:])[starts]]

    def hashes(self, length: int) -> np.ndarray:
        """Hash the window of `length` tokens at each position, consistently with `gram_hashes`."""
        return window_hashes(self.token_hashes, length)

    def grams(self, starts: np.ndarray, length: int) -> pa.Array:
        token_columns = (
            self.tokens.distinct.take(self.codes[starts + i]) for i in range(length)
        )
        return pc.binary_join_element_wise(*token_columns, SEPARATOR)


@dataclass(frozen=True)
class GramFilter:
    """A size-capped Bloom filter. It has no false negatives; false positives rise as it fills."""

    cells: np.ndarray

    @classmethod
    def of(cls, grams: DataFrame) -> Self:
        """Build a Bloom filter from the `gram` column."""
        n_cells = min(grams.count() // _GRAMS_PER_CELL + 1, _MAX_CELLS)

        def build_partial_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_cells = np.zeros(n_cells, np.int64)
            for batch in batches:
                np.bitwise_or.at(
                    local_cells,
                    *_bloom_cells_and_masks(gram_hashes(batch["gram"]), n_cells)
                )
            yield pa.record_batch(
                {
                    "cell": np.flatnonzero(local_cells),
                    "bits": local_cells[local_cells != 0],
                }
            )

        partial_filters = grams.select("gram").mapInArrow(
            build_partial_filter, "cell bigint, bits bigint"
        )
        merged = (
            partial_filters.groupBy("cell")
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
        return cls(cells)

    @property
    def false_share(self) -> float:
        """The estimated false positive rate."""
        return float(np.mean((np.bitwise_count(self.cells.view(np.uint64)) / 64) ** 3))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        cell_indices, masks = _bloom_cells_and_masks(hashes, len(self.cells))
        return self.cells[cell_indices] & masks == masks


def frequent_grams(
    texts: DataFrame,
    subgram_filter: GramFilter,
    subgram_occurrences: int,
    length: int,
    min_count: int,
    n_tokens: int,
    chunk_bytes: int,
) -> list[DataFrame]:
    """Find n-grams of `length` tokens occurring at least `min_count` times in `n_tokens` of text.

    Each row has a `gram`, its `count`, its `context` (all but the last token) and its `suffix` (all
    but the first). The context and suffix are at least as frequent as the n-gram, so it is counted
    only if both pass `subgram_filter`. This is the Bloom filter of frequent (n-1)-grams, which
    occur `subgram_occurrences` times in total.

    A token appears in up to `length` n-grams, so the result is split into DataFrames that should be
    computed sequentially. Each is expected to shuffle at most twice as many tokens as the input has.
    """
    pass_rate = 1 - (1 - subgram_occurrences / max(n_tokens, 1)) * (
        1 - subgram_filter.false_share
    )
    shuffle_tokens = n_tokens * length * pass_rate**2
    n_passes = max(1, ceil(shuffle_tokens / max(2 * n_tokens, _MIN_TOKENS_PER_PASS)))
    n_shards = max(
        n_passes * parallelism(texts.sparkSession), n_tokens // _TOKENS_PER_SHARD
    )

    def count_grams(
        pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, chunk_bytes):
            windows = TokenWindows.of(EncodedTokens.of(Texts.of(chunk["text"])))
            starts = windows.starts_within(
                length, subgram_filter.passes(windows.hashes(length - 1))
            )
            hashes = windows.hashes(length)[starts]
            selected = np.flatnonzero(
                hashes_to_shards(hashes, n_shards) * n_passes // n_shards == pass_index
            )
            selected = selected[np.argsort(hashes[selected])]
            if len(selected):
                shard_ids = hashes_to_shards(hashes[selected], n_shards)
                yield _counts_by_shard(windows, starts[selected], length, shard_ids)

    def aggregate_counts(shard: pa.Table) -> pa.Table:
        grams = unpack_grams(shard["grams"])
        counts = pa.table({"gram": grams, "count": pc.list_flatten(shard["counts"])})
        sums = counts.group_by("gram", use_threads=False).aggregate([("count", "sum")])
        frequent = sums.filter(pc.greater_equal(sums["count_sum"], min_count))
        split_at_last = pc.split_pattern(
            frequent["gram"], SEPARATOR, max_splits=1, reverse=True
        )
        split_at_first = pc.split_pattern(frequent["gram"], SEPARATOR, max_splits=1)
        return pa.table(
            {
                "gram": frequent["gram"],
                "context": pc.list_element(split_at_last, 0),
                "suffix": pc.list_element(split_at_first, 1),
                "count": frequent["count_sum"],
            }
        )

    return [
        texts.mapInArrow(
            partial(count_grams, pass_index),
            "shard bigint, grams binary, counts array<int>",
        )
        .groupBy("shard")
        .applyInArrow(
            aggregate_counts, "gram binary, context binary, suffix binary, count bigint"
        )
        for pass_index in range(n_passes)
    ]


def gram_hashes(grams: pa.Array) -> np.ndarray:
    tokens = pc.split_pattern(grams, SEPARATOR)
    offsets = tokens.offsets.to_numpy()
    return sequence_hashes(_token_hashes(tokens.values), offsets[:-1], offsets[1:])


def hashes_to_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that sorting by hash also sorts by shard."""
    return ((hashes >> 32) * n_shards >> 32).view(np.int64)


def pack_grams(grams: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the n-grams between each pair of consecutive offsets into one delimited byte string."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), grams), _GRAM_DELIMITER
    )


def unpack_grams(packed: pa.ChunkedArray) -> pa.ChunkedArray:
    return pc.list_flatten(pc.split_pattern(packed, _GRAM_DELIMITER))


def pack_by_shard(
    grams: pa.Array, shard_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack `grams` and `columns` into one row per run of equal `shard_ids`.

    This is far cheaper than one row per n-gram.
    """
    offsets = run_offsets(shard_ids).astype(np.int32)
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "grams": pack_grams(grams, offsets),
            **{
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in columns.items()
            },
        }
    )


def _counts_by_shard(
    windows: TokenWindows, starts: np.ndarray, length: int, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Pre-aggregate counts. `starts` must be sorted by hash so that equal n-grams are adjacent."""
    runs = run_offsets(*(windows.codes[starts + i] for i in range(length)))
    grams = windows.grams(starts[runs[:-1]], length)
    return pack_by_shard(
        grams, shard_ids[runs[:-1]], counts=np.diff(runs).astype(np.int32)
    )


def _token_hashes(tokens: pa.Array) -> np.ndarray:
    texts = Texts.of(tokens)
    words = Words(
        texts.data, texts.offsets[:-1], texts.lengths, np.arange(len(tokens) + 1)
    )
    # Add 1 because `END` hashes to zero, so a trailing `END` would not affect the sequence hash.
    return words.hashes() + 1


def _bloom_cells_and_masks(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
    return ((hashes >> 18) % n_cells).view(np.int64), masks.view(np.int64)
