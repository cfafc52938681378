"""Split texts into passages and extract a feature vector for each passage."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallywick.llm.arrays import (
    Texts,
    lengths_to_offsets,
    ranges,
    run_offsets,
    sequence_hashes,
    window_starts,
)

# Byte categories. Each ASCII punctuation character has its own; unlisted bytes map to category 0.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    bytes(range(0x80, 0x100)),
    *(symbol.encode() for symbol in string.punctuation),
)
_KIND_OF_BYTE = np.array(
    [
        next(
            (
                category
                for category, members in enumerate(_BYTE_KINDS, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
_KINDS = len(_BYTE_KINDS) + 1
_WORD_LENGTHS = 16
_WORD_BUCKETS = 128
_MEASURES = 5
_PHRASE_WORDS = 3

FEATURE_COUNT = _KINDS + _WORD_LENGTHS + _WORD_BUCKETS + _MEASURES


@dataclass(frozen=True)
class Bags:
    """Passage `features` grouped by text. Text i has `sizes[i]` consecutive rows, at least one."""

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, passage_words: int) -> Self:
        """Split each text evenly into passages of at most `passage_words` words and featurize them.

        The features are the relative frequencies of byte categories, word lengths and word hash
        buckets, the repetition rates, and the lengths of the passage and its full text.
        """
        words = texts.words()
        sizes = np.maximum(-(-words.counts // passage_words), 1)
        text_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = ranges(np.zeros_like(sizes), sizes)
        word_offsets = (
            words.offsets[text_ids]
            + positions * words.counts[text_ids] // sizes[text_ids]
        )
        byte_offsets = texts.offsets[text_ids]
        byte_offsets[positions > 0] = words.starts[word_offsets[positions > 0]]
        n_words = np.diff(word_offsets, append=len(words.starts))
        n_bytes = np.diff(byte_offsets, append=len(texts.data))

        hashes = words.hashes()
        passage_word_keys = hashes + np.repeat(
            np.arange(len(text_ids), dtype=np.uint64), n_words
        )
        text_word_keys = hashes + np.repeat(text_ids, n_words).astype(np.uint64)
        ngram_starts = window_starts(words.offsets, _PHRASE_WORDS)
        starts_repeated_ngram = np.zeros(len(hashes), bool)
        starts_repeated_ngram[ngram_starts] = _is_repeated(
            sequence_hashes(text_word_keys, ngram_starts, ngram_starts + _PHRASE_WORDS)
        )
        repeats_previous = np.zeros(len(hashes), bool)
        repeats_previous[1:] = text_word_keys[1:] == text_word_keys[:-1]
        repeat_masks = (
            repeats_previous,
            _is_repeated(passage_word_keys),
            starts_repeated_ngram,
        )
        freqs = [
            _relative_frequencies(_KIND_OF_BYTE[texts.data], _KINDS, n_bytes),
            _relative_frequencies(
                np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS, n_words
            ),
            _relative_frequencies(
                (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS, n_words
            ),
            *(_relative_frequencies(mask, 2, n_words)[:, 1] for mask in repeat_masks),
        ]
        lengths = np.column_stack([n_words, words.counts[text_ids]])
        return cls(
            np.hstack([np.sqrt(np.column_stack(freqs)), np.log1p(lengths) / 10]), sizes
        )

    def take(self, indices: np.ndarray) -> "Bags":
        rows = ranges(lengths_to_offsets(self.sizes)[indices], self.sizes[indices])
        return Bags(self.features[rows], self.sizes[indices])


def _relative_frequencies(
    values: np.ndarray, num_bins: int, lengths: np.ndarray
) -> np.ndarray:
    """Return a normalized histogram of `values` per consecutive segment of the given `lengths`."""
    flat_indices = np.repeat(np.arange(len(lengths)) * num_bins, lengths) + values
    histograms = np.bincount(flat_indices, minlength=len(lengths) * num_bins).reshape(
        -1, num_bins
    )
    return histograms / np.maximum(lengths, 1)[:, None]


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    run_lengths = np.diff(run_offsets(values[order]))
    is_repeated = np.empty(len(values), bool)
    is_repeated[order] = np.repeat(run_lengths > 1, run_lengths)
    return is_repeated
