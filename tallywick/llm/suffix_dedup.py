"""Deduplicate byte substrings across documents with a depth-limited radix sort.

Suffixes are sorted most significant digit first, but only on their first `length` bytes, called
the *window*. Groups that are still equal at that depth are exactly the duplicate windows. Bytes
are compared directly, so a hash collision cannot cause a removal.

Shuffling every suffix with its window would move `length` times the corpus size. Instead, the
leading digit, which is the partition key, is the window's minimizer, or *anchor*: the minimum hash
of its shorter substrings. Equal windows have equal anchors, as do most adjacent windows, which are
shuffled together as one *run* of bytes. As in any radix sort, a counting pass precedes the
distribution. It finds unique anchors, whose suffixes skip the shuffle, and skewed (*overfull*)
anchors, whose suffixes are first sorted within their block and then shuffled as single windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywick.llm.arrays import (
    CHUNK_BYTES,
    Texts,
    sliding_uint64,
    mix64,
    odd_constants,
    lengths_to_offsets,
    ranges,
    run_offsets,
    segment_sums,
    window_starts,
)
from tallywick.llm.blocks import (
    RESPONSE_SCHEMA,
    Block,
    Corpus,
    ExactCounter,
    KeyCounts,
    pack_binary_slices,
)
from tallywick.llm.documents import materialize_in_small_batches

_RUN_SCHEMA = "digit int, block_id bigint, doc_id bigint, start int, bytes binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_SHARED, _OVERFULL = 1, 2
# Periodic text produces arbitrarily long runs, so a run is counted once per this many windows.
_WINDOWS_PER_RUN = 64
_BATCHES_PER_RESPONSE = 64
# Hashing makes about a dozen passes over its input, which is much faster if it fits in CPU cache.
_BYTES_IN_CACHE = 2**15


def remove_earlier_strings(
    documents: DataFrame,
    *,
    length: int = 50,
    sweeps: int = 2,
    overfull_runs: int = 8192,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Matches never span
    document boundaries, and repeats confined to one document are kept. Anchors are split across
    `sweeps` sequential sorts to reduce the shuffle data held at once. An anchor with at least
    `overfull_runs` runs is treated as skewed. Neither setting changes the result.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans (zero-based `start`, exclusive `end`)
    and the `kept` bytes, which may be cut mid-character. Null text is treated as empty. Documents
    are deduplicated as in `deduplicate_by_id`, and other columns are ignored.
    """
    if min(length, sweeps) < 1 or not 2 <= overfull_runs < 2**16:
        raise ValueError(
            "length and sweeps must be positive, and overfull_runs from 2 to 65535"
        )
    corpus = Corpus.pack(documents, block_bytes)
    anchor_categories_df = corpus.tally(
        lambda block: _BlockSuffixes(block, length).anchor_counts,
        ExactCounter,
        [2, overfull_runs],
    )

    def run_sweep(sweep: int) -> DataFrame:
        runs_df = corpus.visit(
            lambda block: _BlockSuffixes(block, length).runs_to_sort(sweep, sweeps),
            _RUN_SCHEMA,
            counted=anchor_categories_df,
        )
        sorted_df = runs_df.repartition("digit").sortWithinPartitions("digit", "doc_id")
        duplicates_df = sorted_df.mapInArrow(
            lambda batches: _mark_duplicate_runs(batches, length), RESPONSE_SCHEMA
        )
        return materialize_in_small_batches(duplicates_df, CHUNK_BYTES)

    return corpus.visit(
        lambda block: _BlockSuffixes(block, length).without_marked(),
        _RESULT_SCHEMA,
        counted=anchor_categories_df,
        marked=reduce(DataFrame.union, map(run_sweep, range(sweeps))),
    )


def first_occurrences(
    data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray
) -> np.ndarray:
    """Return, for each suffix in `starts`, the index of the first with the same `length` bytes.

    `groups` holds the offsets of the groups formed by the leading digit. A suffix's rank is the
    start offset of its group. Each pass sorts only the groups that differ in the current digit,
    using a 64-bit key that packs rank and digit. The bits left by the rank set the digit width.
    """
    uint64_view = sliding_uint64(data)
    digit_bytes = min(7, (64 - len(starts).bit_length()) // 8)
    order = np.arange(len(starts))
    starts = starts.copy()
    ranks = np.repeat(groups[:-1], np.diff(groups))
    for depth in range(0, length, digit_bytes):
        bits = 8 * min(digit_bytes, length - depth)
        digits = uint64_view[depth:][starts] << 64 - bits
        needs_sort = np.zeros(len(ranks), bool)
        needs_sort[
            ranks[1:][(digits[1:] != digits[:-1]) & (ranks[1:] == ranks[:-1])]
        ] = True
        positions = np.flatnonzero(needs_sort[ranks])
        keys = ranks[positions].view(np.uint64) << bits | digits[positions].byteswap()
        key_order = np.argsort(keys)
        sources = positions[key_order]
        offsets = run_offsets(keys[key_order])
        order[positions], starts[positions] = order[sources], starts[sources]
        ranks[positions] = np.repeat(positions[offsets[:-1]], np.diff(offsets))
    group_offsets = run_offsets(ranks)
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, group_offsets[:-1]), np.diff(group_offsets)
    )
    return first_indices


@dataclass
class _BlockSuffixes:
    """Per-pass views of a block's suffixes that are at least one window long."""

    block: Block
    length: int

    @cached_property
    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start offset, window count and anchor of each run."""
        texts = self.block.texts
        anchors = _minimizer_hashes(texts.data, self.length)
        window_ends = np.maximum(
            texts.offsets[1:] - self.length + 1, texts.offsets[:-1]
        )
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[texts.offsets] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices, end_indices = np.searchsorted(
            boundaries, [texts.offsets[:-1], window_ends]
        )
        run_indices = ranges(start_indices, end_indices - start_indices)
        return (
            boundaries[run_indices],
            np.diff(boundaries)[run_indices],
            mix64(anchors[boundaries[run_indices]]),
        )

    @cached_property
    def anchor_counts(self) -> KeyCounts:
        _, window_counts, anchors = self.runs
        return KeyCounts.of(
            anchors, [anchors.astype(np.uint32)], -(-window_counts // _WINDOWS_PER_RUN)
        )

    def runs_to_sort(self, sweep: int, sweeps: int) -> pa.Table:
        """Return this sweep's runs with a shared anchor and distinct windows with a skewed one."""
        data = self.block.texts.data
        starts, window_counts, digits = self._runs_counted_as(_SHARED)
        skewed_starts, first_starts = self._overfull_windows()
        distinct_starts = skewed_starts[skewed_starts == first_starts]
        window_hashes = _string_hashes(
            sliding_uint64(data), distinct_starts, self.length
        )
        starts = np.concatenate([starts, distinct_starts])
        sizes = (
            np.concatenate([window_counts, np.ones_like(distinct_starts)])
            + self.length
            - 1
        )
        digits = np.concatenate([digits, mix64(window_hashes)])
        in_sweep = (digits >> 32) % sweeps == sweep
        return pa.table(
            {
                "digit": digits[in_sweep].astype(np.int32),
                "block_id": np.full(in_sweep.sum(), self.block.id),
                "doc_id": self.block.doc_ids[self._document_at(starts[in_sweep])],
                "start": starts[in_sweep].astype(np.int32),
                "bytes": Texts.cut(data, starts[in_sweep], sizes[in_sweep]).to_arrow(),
            }
        )

    def without_marked(self) -> pa.Table:
        texts = self.block.texts
        is_marked = np.zeros(len(texts.data), bool)
        is_marked[
            ranges(*self.block.answers["marked"].view(np.int32).reshape(-1, 2).T)
        ] = True
        starts, first_starts = self._overfull_windows()
        is_duplicate = self._document_at(starts) > self._document_at(first_starts)
        is_marked[starts] = is_duplicate | is_marked[first_starts]
        starts, ends = _covered_spans(is_marked, self.length, texts.offsets)
        span_offsets = np.searchsorted(starts, texts.offsets)
        text_starts = np.repeat(texts.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        segment_sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(is_marked)
        )
        kept_bytes = texts.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        kept_sizes = texts.lengths - segment_sums(ends - starts, span_offsets)
        return pa.table(
            {
                "doc_id": self.block.doc_ids,
                "n_bytes": texts.lengths,
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": Texts(kept_bytes, lengths_to_offsets(kept_sizes)).to_arrow(),
            }
        )

    def _runs_counted_as(self, category: int) -> list[np.ndarray]:
        in_category = (
            self.block.answers["counted"][self.anchor_counts.entries] == category
        )
        return [column[in_category] for column in self.runs]

    def _overfull_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each skewed-anchor window and its first occurrence in the block."""
        if _OVERFULL not in self.block.answers["counted"]:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        run_starts, window_counts, anchors = self._runs_counted_as(_OVERFULL)
        anchor_order = np.argsort(anchors, stable=True)
        starts = ranges(run_starts[anchor_order], window_counts[anchor_order])
        groups = lengths_to_offsets(window_counts[anchor_order])[
            run_offsets(anchors[anchor_order])
        ]
        return (
            starts,
            starts[
                first_occurrences(self.block.texts.data, starts, self.length, groups)
            ],
        )

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.block.texts.offsets, positions, "right") - 1


def _string_hashes(
    uint64_view: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the `length` bytes at each of `starts`, given the `sliding_uint64` view of the data."""
    hashes = np.uint64(0)
    for depth, multiplier in zip(range(0, length, 8), odd_constants(length)):
        hashes = hashes + (
            uint64_view[depth:][starts] << 8 * max(0, depth + 8 - length)
        )
        hashes *= multiplier
        hashes ^= hashes >> 32
    return hashes


def _minimizer_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    if len(data) >= _BYTES_IN_CACHE + length:
        chunk_starts = range(0, len(data), _BYTES_IN_CACHE)
        chunks = (
            data[start : start + _BYTES_IN_CACHE + length - 1] for start in chunk_starts
        )
        return np.concatenate([_minimizer_hashes(chunk, length) for chunk in chunks])
    shingle_size = length // 16 * 8 or length
    min_hashes = _string_hashes(
        sliding_uint64(data), slice(max(0, len(data) - shingle_size + 1)), shingle_size
    )
    n_covered = 1
    n_shingles = length - shingle_size + 1
    while n_covered < n_shingles:
        step = min(n_covered, n_shingles - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes


def _mark_duplicate_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-block responses with the start and length of each span of duplicate windows."""
    for span_batches in batched(
        _find_duplicate_spans(batches, length), _BATCHES_PER_RESPONSE
    ):
        spans = np.concatenate(span_batches)
        spans = spans[np.argsort(spans[:, 0])]
        block_offsets = run_offsets(spans[:, 0])
        yield pa.record_batch(
            {
                "block_id": spans[block_offsets[:-1], 0],
                "shard": np.zeros(len(block_offsets) - 1, np.int64),
                "data": pack_binary_slices(
                    spans[:, 1:].astype(np.int32), block_offsets
                ),
            }
        )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[np.ndarray]:
    """Sort the suffixes of the runs and yield spans of windows seen in an earlier document.

    Runs must be ordered by digit and document. A digit may continue into the next batch, so its
    runs that contain a first occurrence are carried over.
    """
    carryover = []
    for batch in batches:
        runs = pa.concat_batches([*carryover, batch])
        texts = Texts.of(runs["bytes"])
        window_counts = texts.lengths - length + 1
        doc_ids = np.repeat(runs["doc_id"].to_numpy(), window_counts)
        digits = runs["digit"].to_numpy()
        groups = lengths_to_offsets(window_counts)[run_offsets(digits)]
        first_indices = first_occurrences(
            texts.data, window_starts(texts.offsets, length), length, groups
        )
        is_duplicate = doc_ids > doc_ids[first_indices]
        yield _marked_window_spans(runs, window_counts, is_duplicate)
        has_first_occurrence = (
            segment_sums(is_duplicate, lengths_to_offsets(window_counts))
            < window_counts
        )
        carryover = [runs.filter(has_first_occurrence & (digits == digits[-1]))]


def _marked_window_spans(
    runs: pa.RecordBatch, window_counts: np.ndarray, is_marked: np.ndarray
) -> np.ndarray:
    """Return a (block id, start, length) row for each span of marked windows within a run."""
    run_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    offsets = run_offsets(run_ids, is_marked)
    is_marked_span = is_marked[offsets[:-1]]
    first_windows = offsets[:-1][is_marked_span]
    lengths = np.diff(offsets)[is_marked_span]
    span_run_ids = run_ids[first_windows]
    starts = (
        runs["start"].to_numpy()[span_run_ids]
        + first_windows
        - lengths_to_offsets(window_counts)[span_run_ids]
    )
    return np.column_stack([runs["block_id"].to_numpy()[span_run_ids], starts, lengths])


def _covered_spans(
    is_marked: np.ndarray, length: int, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge marked windows into maximal byte spans per text, and return their starts and ends."""
    transitions = np.flatnonzero(np.diff(is_marked, prepend=False, append=False))
    starts = transitions[0::2]
    ends = transitions[1::2] + length - 1
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, merge_indices + 1)
    ends = np.delete(ends, merge_indices)
    boundaries = np.unique(text_offsets)
    split_points = boundaries[
        np.searchsorted(starts, boundaries) > np.searchsorted(ends, boundaries, "right")
    ]
    return np.sort(np.append(starts, split_points)), np.sort(
        np.append(ends, split_points)
    )
