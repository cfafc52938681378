"""Shingle sets, tensored MinHash keys and exact Jaccard comparisons for a batch of texts."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np

from tallywick.llm.arrays import (
    Texts,
    mix64,
    odd_constants,
    lengths_to_offsets,
    ranges,
    run_offsets,
    sequence_hashes,
    segment_sums,
)

_MATRIX_CELLS_PER_BATCH = 2**22


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text, concatenated into a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> Self:
        """Build shingle sets. Texts under `shingle_words` words get one shingle (none if blank)."""
        words = texts.lower_ascii().words()
        lengths = np.minimum(words.counts, shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = ranges(words.offsets[:-1], counts)
        hashes = sequence_hashes(
            words.hashes(), starts, starts + np.repeat(lengths, counts)
        )
        text_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        salted_hashes = hashes + text_indices
        order = np.argsort(salted_hashes)
        keep_mask = np.zeros(len(hashes), bool)
        keep_mask[order[run_offsets(salted_hashes[order])[:-1]]] = True
        return cls(
            hashes[keep_mask], segment_sums(keep_mask, lengths_to_offsets(counts))
        )

    def digests(self) -> np.ndarray:
        """Return an order-independent digest of each set as two 64-bit integers."""
        offsets = lengths_to_offsets(self.sizes)
        return np.column_stack(
            [
                segment_sums(values, offsets)
                for values in (self.hashes, mix64(self.hashes))
            ]
        )

    def similar(self, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of set pairs with Jaccard similarity of at least `threshold`."""
        intersections = self._overlaps()
        unions = np.add.outer(self.sizes, self.sizes) - intersections
        return intersections * threshold.denominator >= unions * threshold.numerator

    def _overlaps(self) -> np.ndarray:
        """Compute intersection sizes between different sets using incidence matrix products."""
        num_sets = len(self.sizes)
        order = np.argsort(self.hashes)
        doc_freqs = np.diff(run_offsets(self.hashes[order]))
        set_ids = np.repeat(np.arange(num_sets), self.sizes)[order][
            np.repeat(doc_freqs > 1, doc_freqs)
        ]
        doc_freqs = doc_freqs[doc_freqs > 1]
        offsets = lengths_to_offsets(doc_freqs)
        intersections = np.zeros((num_sets, num_sets), np.int64)
        batch_size = max(1, _MATRIX_CELLS_PER_BATCH // num_sets)
        for start in range(0, len(doc_freqs), batch_size):
            batch_freqs = doc_freqs[start : start + batch_size]
            rows = set_ids[offsets[start] : offsets[start + len(batch_freqs)]]
            has_shingle = np.zeros((num_sets, len(batch_freqs)), np.float32)
            has_shingle[rows, np.repeat(np.arange(len(batch_freqs)), batch_freqs)] = 1
            intersections += (has_shingle @ has_shingle.T).astype(np.int64)
        return intersections


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding with two collections of `half_keys` keys, each of `hashes_per_half` minhashes.

    Each pair of half keys, one from each collection, is the key of a hash table (Andoni and Indyk,
    "Efficient algorithms for substring near neighbor problem", 2006). The defaults give 625 tables
    of 10 minhashes while computing only 250 minhashes instead of 6,250. The false negative rate is
    about one in 10,000 at a similarity of 0.8, and one in a million at 0.85.
    """

    half_keys: int = 25
    hashes_per_half: int = 5

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in no hash table."""
        half_match_prob = 1 - (1 - similarity**self.hashes_per_half) ** self.half_keys
        return 1 - half_match_prob**2

    def halves(self, sets: ShingleSets) -> np.ndarray:
        """Compute a row of half keys per set. A key's lowest bit identifies its collection."""
        is_nonempty = sets.sizes > 0
        starts = lengths_to_offsets(sets.sizes[is_nonempty])[:-1]
        # An odd multiplier permutes the odd 32-bit integers, which suffices for hashed shingles.
        shingles = sets.hashes.astype(np.uint32) | 1
        multipliers = odd_constants(2 * self.half_keys * self.hashes_per_half).astype(
            np.uint32
        )
        minima = np.array(
            [np.minimum.reduceat(shingles * mult, starts) for mult in multipliers]
        )
        key_indices = np.arange(2 * self.half_keys, dtype=np.uint64)[:, None]
        keys = mix64(key_indices)
        for minhashes in np.split(minima, self.hashes_per_half):
            keys = mix64(keys + minhashes)
        halves = np.zeros((len(sets.sizes), len(key_indices)), np.int64)
        halves[is_nonempty] = (keys << 1 | key_indices & 1).T.view(np.int64)
        return halves


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = root = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
