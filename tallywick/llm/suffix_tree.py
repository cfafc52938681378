"""The hot (most frequent) part of a probabilistic suffix tree, stored as arrays per context length.

Level 0 holds the hot words, or *symbols*. Level d holds the hot n-grams of d + 1 symbols. Each
n-gram extends an n-gram of the previous level, its *context*, by one symbol. A context becomes a
state of the tree only if its smoothed next-symbol distribution diverges enough from the one its
suffix predicts (Ron, Singer and Tishby, "The power of amnesia", 1996). A pruned context inherits
that prediction unchanged, so longer contexts that extend it are still evaluated, and each token is
scored by the longest state that is a suffix of its history.

Probabilities are stored as *gains*: log10 of their ratio to the token's unigram probability. A
token's gain sums the *backoff* weight of every state that is a suffix of its history and the *lift*
of every n-gram ending at the token. The terms that are not hot can therefore be added separately.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallywick.llm.arrays import Texts, is_space, lengths_to_offsets

# End-of-text token, also the context of a text's first word. Unambiguous because no word is empty.
END = b""
SEPARATOR = b" "
_NONE = -1


@dataclass(frozen=True)
class TreeSettings:
    """Training parameters for a suffix tree.

    Contexts have up to `max_depth` tokens. The model includes every frequent word or n-gram, meaning
    one with at least `min_count` occurrences. Those that also account for `min_share` of all
    training positions are hot. Hot entries, at most 1 / `min_share` per level, are broadcast to
    every task, while the rest are joined; this split does not affect scores.

    A context's counts are smoothed with `smoothing` pseudo-counts per frequent successor,
    distributed according to its suffix's prediction. The context is retained if its Kullback-Leibler
    divergence from that prediction is at least `min_divergence` nats, and its total gain over all
    occurrences is at least one nat per stored successor.
    """

    max_depth: int = 3
    min_count: int = 5
    min_share: float = 1e-6
    smoothing: float = 2.0
    min_divergence: float = 0.01


@dataclass(frozen=True)
class EncodedTokens:
    """Dictionary-encoded tokens for a batch of texts, where `codes` index into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        """Tokenise each text into ASCII-lowercased words followed by `END`."""
        words = texts.lower_ascii().words()
        lengths = np.insert(words.lengths, words.offsets[1:], len(END))
        tokens = Texts(words.data[~is_space(words.data)], lengths_to_offsets(lengths))
        encoded = tokens.to_arrow().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(words.counts + 1),
        )


@dataclass(frozen=True)
class Level:
    """N-grams of one length and their `lifts`. `is_state` and `backoffs` are indexed by context."""

    keys: pd.Index
    lifts: np.ndarray
    is_state: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """A vocabulary of `symbols`, their unigram `probabilities` and one level per n-gram length."""

    symbols: pa.Array
    probabilities: np.ndarray
    levels: tuple[Level, ...]

    @classmethod
    def root(cls, symbols: pa.Array, probabilities: np.ndarray) -> Self:
        """Create a tree with only the empty context, which is context 0 for every symbol."""
        n_symbols = len(symbols)
        level = Level(
            pd.RangeIndex(n_symbols), np.zeros(n_symbols), np.ones(1, bool), np.zeros(1)
        )
        return cls(symbols, probabilities, (level,))

    @property
    def states_per_depth(self) -> list[int]:
        return [int(level.is_state.sum()) for level in self.levels]

    def symbols_of(self, tokens: EncodedTokens) -> np.ndarray:
        """Return each token's symbol index, or -1 if it is not in the hot vocabulary."""
        return self._find_symbols(tokens.distinct)[tokens.codes]

    def walk(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's gain from hot entries and the length of its longest hot n-gram."""
        gains, ngrams = np.zeros(len(symbols)), symbols
        lengths = (symbols != _NONE).astype(np.int64)
        start_context = self._find_symbols(pa.array([END]))[0]
        for level in self.levels[1:]:
            contexts = np.roll(ngrams, 1)
            contexts[offsets[:-1]], start_context = start_context, _NONE
            has_context = contexts != _NONE
            has_key = has_context & (symbols != _NONE)
            keys = np.where(has_key, contexts * len(self.symbols) + symbols, _NONE)
            ngrams = level.keys.get_indexer(keys)
            has_ngram = ngrams != _NONE
            gains[has_context] += level.backoffs[contexts[has_context]]
            gains[has_ngram] += level.lifts[ngrams[has_ngram]]
            lengths += has_ngram
        return gains, lengths

    def deeper(self, ngrams: pa.Table, states: pa.Table) -> Self:
        """Return a tree with one more level, built from both tables' `gram` and `weight` columns."""
        n_contexts = len(self.levels[-1].keys)
        is_state = np.zeros(n_contexts, bool)
        backoffs = np.zeros(n_contexts)
        contexts = self.levels[-1].keys.get_indexer(
            self._keys(states["gram"], len(self.levels))
        )
        is_state[contexts], backoffs[contexts] = True, states["weight"].to_numpy()
        keys = pd.Index(self._keys(ngrams["gram"], len(self.levels) + 1))
        level = Level(keys, ngrams["weight"].to_numpy(), is_state, backoffs)
        return replace(self, levels=(*self.levels, level))

    def _keys(self, ngrams: pa.ChunkedArray, length: int) -> np.ndarray:
        words = pc.list_flatten(pc.split_pattern(ngrams, SEPARATOR)).cast(pa.binary())
        keys, *remaining_symbols = self._find_symbols(words).reshape(-1, length).T
        for level, symbols in zip(self.levels, remaining_symbols):
            keys = level.keys.get_indexer(keys) * len(self.symbols) + symbols
        return keys

    def _find_symbols(self, words: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (
            pc.index_in(words, self.symbols)
            .fill_null(_NONE)
            .to_numpy()
            .astype(np.int64)
        )
