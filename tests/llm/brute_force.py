"""Brute-force reference implementations of the exact operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby
from math import log10

from tests.llm.corpora import Corpus


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def contiguous_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(positions)), lambda p: p[1] - p[0])
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def contamination(corpus: Corpus, items: Iterable[tuple], window_size: int) -> dict:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in filter(
            None, sliding_windows(tokenize(text), window_size) or [tokenize(text)]
        ):
            item_ids_by_ngram[ngram].add(item_id)
    result = {}
    for doc_id, text in corpus.items():
        matched_positions, matched_item_ids = set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(sliding_windows(tokenize(text), length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (
            len(tokenize(text)),
            contiguous_spans(matched_positions),
            sorted(matched_item_ids - {None}),
        )
    return result


def top_k_matches(
    vectors: dict[int, list[int]], query_ids: Iterable[int], k: int
) -> set:
    result = set()
    for query_id in query_ids:
        candidates = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        ranked = enumerate(candidates[:k], 1)
        result |= {
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in ranked
        }
    return result


def near_duplicates(corpus: Corpus, threshold: Fraction) -> dict:
    shingles = {}
    for doc_id, text in corpus.items():
        tokens = tuple(words(lower(text)))
        shingles[doc_id] = set(
            map(hash, filter(None, sliding_windows(tokens, 5) or [tokens]))
        )
    groups = {doc_id: {doc_id} for doc_id in corpus}
    for left_id, right_id in combinations(corpus, 2):
        smaller, larger = sorted((shingles[left_id], shingles[right_id]), key=len)
        if smaller and len(smaller) >= threshold * len(larger):
            intersection_size = len(smaller & larger)
            if intersection_size >= threshold * (
                len(smaller) + len(larger) - intersection_size
            ):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return {doc_id: (len(shingles[doc_id]), min(groups[doc_id])) for doc_id in corpus}


def unigram_scores(corpus: Corpus, training_texts: Iterable[str | None]) -> dict:
    counts = Counter(
        token for text in training_texts for token in [*words(lower(text)), None]
    )
    denominator = counts.total() + len(counts) + 1
    result = {}
    for doc_id, text in corpus.items():
        token_counts = [counts[token] for token in [*words(lower(text)), None]]
        score = sum(log10((count + 1) / denominator) for count in token_counts)
        result[doc_id] = (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            score,
        )
    return result


def remove_duplicate_substrings(corpus: Corpus, length: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        substrings = sliding_windows(data, length)
        removed_positions = _covered_positions(
            (substring in seen for substring in substrings), length
        )
        deduped_bytes = bytes(
            byte
            for position, byte in enumerate(data)
            if position not in removed_positions
        )
        result[doc_id] = (len(data), contiguous_spans(removed_positions), deduped_bytes)
        seen.update(substrings)
    return result


def remove_duplicate_windows(corpus: Corpus, window_size: int) -> dict:
    tokens_by_doc = {doc_id: tuple(words(text)) for doc_id, text in corpus.items()}
    counts = Counter(
        ngram
        for tokens in tokens_by_doc.values()
        for ngram in sliding_windows(tokens, window_size)
    )
    result = {}
    for doc_id, tokens in tokens_by_doc.items():
        removed_positions = _covered_positions(
            (counts[ngram] > 1 for ngram in sliding_windows(tokens, window_size)),
            window_size,
        )
        deduped_text = " ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        result[doc_id] = (len(tokens), len(removed_positions), deduped_text)
    return result


def _covered_positions(is_start: Iterable[bool], length: int) -> set[int]:
    starts = (start for start, flag in enumerate(is_start) if flag)
    return {position for start in starts for position in range(start, start + length)}
