"""Vectorized text operations on flat NumPy arrays, avoiding per-word Python loops in tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20

# Per-row overhead, so that chunks of empty texts are also bounded in size.
_BYTES_PER_ROW = 64
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from the bytes of a UTF-8 string or binary column, treating nulls as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @classmethod
    def cut(cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Copy the given slices of `data`, which may overlap."""
        return cls(data[ranges(starts, lengths)], lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower_ascii(self) -> "Texts":
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | is_upper.view(np.uint8) << 5, self.offsets)

    def words(self) -> "Words":
        """Tokenize each text on ASCII whitespace."""
        in_word = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return Words(self.data, starts, lengths, np.searchsorted(starts, self.offsets))

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        array = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return array.cast(pa.binary())


@dataclass(frozen=True)
class Words:
    """Word spans in `data`. Text i contains the words in `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in eight-byte chunks."""
        chunk_counts = (self.lengths + 7) >> 3
        byte_offsets = ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
        remaining_bytes = np.repeat(self.lengths, chunk_counts) - byte_offsets
        values = sliding_uint64(self.data)[
            np.repeat(self.starts, chunk_counts) + byte_offsets
        ]
        values &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        values += remaining_bytes.view(np.uint64) * odd_constants(seed + 1)[seed]
        return segment_sums(mix64(values), lengths_to_offsets(chunk_counts))


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of up to `max_bytes` of `text`, plus one row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        chunk_ids = lengths_to_offsets(row_sizes)[:-1] // max_bytes
        for start, end in pairwise(run_offsets(chunk_ids)):
            yield batch.slice(start, end - start)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start of each run of rows equal in all `columns`, then the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer `values` between consecutive offsets. Empty segments sum to 0."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start of every sliding window that fits between consecutive `offsets`."""
    return ranges(offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0))


def window_coverage_mask(
    starts: np.ndarray, window_size: int, mask_size: int
) -> np.ndarray:
    """Return a boolean mask of the positions covered by the windows beginning at `starts`."""
    window_ends = np.zeros(mask_size, np.int64)
    window_ends[starts] = starts + window_size
    return np.maximum.accumulate(window_ends) > np.arange(mask_size)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values ^ values >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def odd_constants(count: int) -> np.ndarray:
    """Return the first `count` values of a fixed pseudorandom sequence of odd 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN) | 1


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each slice of `hashes`, at a cost independent of its length."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    prefix_sums = np.cumulative_sum(hashes * powers(_GOLDEN), include_initial=True)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers(pow(_GOLDEN, -1, 2**64))[starts]
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window. Equivalent to `sequence_hashes`, but faster for small windows."""
    sums = hashes
    for step in range(1, window_size):
        sums = hashes[:-step] + sums[1:] * _GOLDEN
    return mix64(sums)
