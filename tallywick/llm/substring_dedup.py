"""Remove repeated word sequences from a corpus, using a count-min sketch as a prefilter.

Most windows in a corpus are unique, and grouping them all by a collision-resistant key would
shuffle several times the corpus size. The first pass therefore only estimates their counts. Each
block emits a sparse sketch, with a 32-bit hash identifying each window's counters, and the sketches
are merged per shard. The merged sketch grows with the corpus and stays distributed. It never
underestimates, so no duplicate is missed. The second pass groups only the candidate duplicates,
keyed by a 128-bit fingerprint of their words.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.arrays import (
    CHUNK_BYTES,
    Texts,
    Words,
    window_coverage_mask,
    odd_constants,
    lengths_to_offsets,
    sequence_hashes,
    segment_sums,
    window_starts,
)
from tallywick.llm.blocks import Block, Corpus, ExactCounter, KeyCounts

_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text binary"
_REPEAT_THRESHOLDS = [2]


def remove_repeated_windows(
    documents: DataFrame,
    *,
    window: int = 35,
    sketch_depth: int = 3,
    counters_per_byte: float = 1.0,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including the first and repeats within a document. Each sketch row has
    `counters_per_byte` counters per corpus byte; the sketch size only affects how many candidates
    the second pass groups.

    Returns `doc_id`, `n_words`, `n_removed` and `text`, the remaining words joined by single
    spaces. Null text is treated as empty, and texts with fewer than `window` words keep them all.
    Documents are deduplicated as in `deduplicate_by_id`, so duplicate rows do not count as repeated
    text. Other columns are ignored.
    """
    if min(window, sketch_depth) < 1:
        raise ValueError(
            "A window needs at least one word, and a sketch at least one row"
        )
    corpus = Corpus.pack(documents, block_bytes)
    width = max(1, round(counters_per_byte * corpus.text_bytes / corpus.shards))
    candidates_df = corpus.tally(
        lambda block: _BlockWindows(block, window).sketch,
        partial(CountMinSketch, sketch_depth, width),
        _REPEAT_THRESHOLDS,
    )
    duplicates_df = corpus.tally(
        lambda block: _BlockWindows(block, window).fingerprints,
        ExactCounter,
        _REPEAT_THRESHOLDS,
        suspected=candidates_df,
    )
    cleaned_df = corpus.visit(
        lambda block: _BlockWindows(block, window).without_repeats(),
        _RESULT_SCHEMA,
        suspected=candidates_df,
        repeated=duplicates_df,
    )
    return cleaned_df.withColumn("text", F.col("text").cast("string"))


class CountMinSketch:
    """Approximate counter that hashes each key to one counter per row and reports the minimum."""

    def __init__(self, depth: int, width: int) -> None:
        self._counters = np.zeros((depth, width), np.uint32)
        self._multipliers = odd_constants(depth)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        # Only "at least twice" matters, so cap the increments to avoid counter overflow.
        increments = np.minimum(counts, _REPEAT_THRESHOLDS[0]).astype(np.uint32)
        for row, multiplier in zip(self._counters, self._multipliers):
            np.add.at(row, self._columns(keys, multiplier), increments)

    def totals(self, keys: np.ndarray) -> np.ndarray:
        rows = zip(self._counters, self._multipliers)
        return np.min(
            [row[self._columns(keys, multiplier)] for row, multiplier in rows], axis=0
        )

    def _columns(self, keys: np.ndarray, multiplier: np.uint64) -> np.ndarray:
        hashes = keys.view(np.uint32)[:, 0] * multiplier >> 32
        return (hashes * self._counters.shape[1] >> 32).view(np.int64)


@dataclass
class _BlockWindows:
    """Per-pass views of a block's word windows, each identified by the index of its first word."""

    block: Block
    length: int

    @cached_property
    def words(self) -> Words:
        return self.block.texts.words()

    @cached_property
    def starts(self) -> np.ndarray:
        return window_starts(self.words.offsets, self.length)

    @cached_property
    def hashes(self) -> np.ndarray:
        return sequence_hashes(
            self.words.hashes(), self.starts, self.starts + self.length
        )

    @cached_property
    def sketch(self) -> KeyCounts:
        return KeyCounts.of(self.hashes, [self.hashes.astype(np.uint32)])

    @cached_property
    def is_suspected(self) -> np.ndarray:
        return self.block.answers["suspected"][self.sketch.entries] > 0

    @cached_property
    def fingerprints(self) -> KeyCounts:
        starts = self.starts[self.is_suspected]
        first_half = self.hashes[self.is_suspected]
        second_half = sequence_hashes(
            self.words.hashes(seed=1), starts, starts + self.length
        )
        return KeyCounts.of(first_half, [first_half, second_half])

    def without_repeats(self) -> pa.Table:
        words = self.words
        is_duplicate = self.block.answers["repeated"][self.fingerprints.entries] > 0
        starts = self.starts[self.is_suspected][is_duplicate]
        is_removed = window_coverage_mask(starts, self.length, len(words.starts))
        return pa.table(
            {
                "doc_id": self.block.doc_ids,
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.offsets),
                "text": _join_words(words, ~is_removed).to_arrow(),
            }
        )


def _join_words(words: Words, keep_mask: np.ndarray) -> Texts:
    """Join the words selected by `keep_mask` with single spaces, separately for each text."""
    starts = words.starts[keep_mask]
    lengths = words.lengths[keep_mask]
    word_offsets = lengths_to_offsets(segment_sums(keep_mask, words.offsets))
    has_space = np.ones(len(starts) + 1, bool)
    has_space[word_offsets] = False
    has_space = has_space[:-1]
    # Whitespace precedes every word but a text's first. Copy that byte and replace it with a space.
    tokens = Texts.cut(words.data, starts - has_space, lengths + has_space)
    tokens.data[tokens.offsets[:-1][has_space]] = ord(" ")
    return Texts(tokens.data, tokens.offsets[word_offsets])
