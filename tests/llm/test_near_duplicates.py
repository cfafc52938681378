import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallywick.llm.arrays import Texts
from tallywick.llm.minhash import ShingleSets, TensoredBanding
from tallywick.llm.near_duplicates import group_near_duplicates, keep_first_per_group
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_by_id,
    generate_overlapping_corpus,
    generate_text,
    with_duplicate_and_invalid_rows,
)

REPORT_COLUMNS = ("n_shingles", "component_id")


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    long_text = generate_text(1, 30_000)
    corpus = generate_overlapping_corpus(seed=2, documents=40) | {
        2000: long_text,
        1999: apply_random_edits(long_text, 300, rng),
    }
    corpus |= {2001: "A b", 2002: "a\nB ", 2003: "b a", 2004: "À", 2005: "à"}
    groups_df = group_near_duplicates(
        make_documents_df(spark, with_duplicate_and_invalid_rows(corpus)),
        threshold=0.85,
    )
    actual = collect_by_id(groups_df, *REPORT_COLUMNS)
    assert actual == brute_force.near_duplicates(corpus, Fraction(85, 100))
    assert [actual[n][1] for n in range(2000, 2006)] == [
        1999,
        2001,
        2001,
        2003,
        2004,
        2005,
    ]


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_text(1, 104).split()
    corpus = {
        n: " ".join(words[: num_shingles + 4])
        for n, num_shingles in enumerate([64, 100, 80, 51])
    }
    documents_df = make_documents_df(spark, corpus)
    deduplicated_df = keep_first_per_group(
        documents_df, group_near_duplicates(documents_df)
    )
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(collect_by_id(deduplicated_df)) == [0, 3]


def test_finds_all_duplicates_in_multi_tile_buckets(spark):
    rng = random.Random(3)
    base_text = generate_text(3, 150)
    near_copies = [f"{base_text} tail{n}" for n in range(30)]
    edited_texts = [
        apply_random_edits(base_text, rng.randrange(1, 6), rng) for _ in range(60)
    ]
    texts = (
        near_copies
        + edited_texts
        + [apply_random_edits(text, 1, rng) for text in edited_texts[:25]]
    )
    rng.shuffle(texts)
    corpus = dict(enumerate(texts))
    groups_df = group_near_duplicates(
        make_documents_df(spark, corpus), threshold=0.85, tile_bytes=20_000
    )
    expected = brute_force.near_duplicates(corpus, Fraction(85, 100))
    assert collect_by_id(groups_df, *REPORT_COLUMNS) == expected
    assert 10 < len({component for _, component in expected.values()}) < 60


@pytest.mark.parametrize("corpus", [{}, {1: None, 2: " "}])
def test_handles_empty_input_and_blank_documents(spark, corpus):
    groups_df = group_near_duplicates(make_documents_df(spark, corpus))
    assert collect_by_id(groups_df, *REPORT_COLUMNS) == {
        doc_id: (0, doc_id) for doc_id in corpus
    }


def test_lsh_collision_rate_matches_theoretical_probability():
    banding, num_pairs = TensoredBanding(), 1500
    texts = []
    for seed in range(num_pairs):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[:54])]
    half_bands = banding.halves(ShingleSets.of(Texts.of(pa.array(texts)), 5))
    matches = half_bands[0::2] == half_bands[1::2]
    is_left = half_bands[0] % 2 == 0
    collides = matches[:, is_left].any(axis=1) & matches[:, ~is_left].any(axis=1)
    assert np.mean(matches) == pytest.approx(0.5**5, rel=0.1)
    assert np.mean(~collides) == pytest.approx(banding.miss_probability(0.5), abs=0.04)
    assert banding.miss_probability(0.85) < 1e-6
