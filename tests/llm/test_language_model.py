import random
import re
from collections import Counter, defaultdict
from math import log, log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tallywick.llm.arrays import Texts
from tallywick.llm.language_model import LanguageModel
from tallywick.llm.suffix_tree import EncodedTokens, TreeSettings
from tallywick.operators.joins import SALT
from tallywick.operators.skew import MIN_SLICE_ROWS
from tallywick.session import session_settings
from tallywick.sources.scratch import materialize, create_scratch_folder
from tests.comparison import physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_by_id,
    generate_overlapping_corpus,
    generate_text,
    with_duplicate_and_invalid_rows,
)


def generate_second_order_text(seed):
    """Generate text where predicting the word after "then" requires a two-token context."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["rain then wet", "sun then dry"]) for _ in range(20))


def reference_tree_scores(corpus, training, settings):
    """Score each text token by token with a dictionary-based reference suffix tree."""

    def extract_ngrams(text):
        tokens = (b"", *text.encode().lower().split(), b"")
        return [
            tokens[max(0, n - settings.max_depth) : n + 1]
            for n in range(1, len(tokens))
        ]

    ngrams = [ngram for text in training for ngram in extract_ngrams(text)]
    counts = Counter(ngram[n:] for ngram in ngrams for n in range(len(ngram)))
    root_total = len(ngrams) + sum(len(gram) == 1 for gram in counts) + 1
    successors, states = defaultdict(list), {}
    for gram, count in counts.items():
        if len(gram) > 1 and count >= settings.min_count:
            successors[gram[:-1]].append(gram)

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / root_total
        probs, backoff_weight = states.get(gram[:-1], ({}, 1))
        return probs.get(gram) or backoff_weight * probability(gram[1:])

    for context in sorted(successors, key=len):
        backoff_probs = {gram: probability(gram[1:]) for gram in successors[context]}
        prior = settings.smoothing * (len(backoff_probs) + 1)
        probs = {
            gram: (counts[gram] + prior * backoff_probs[gram])
            / (counts[context] + prior)
            for gram in backoff_probs
        }
        remaining_mass = 1 - sum(probs.values())
        ratio = remaining_mass / (1 - sum(backoff_probs.values()))
        divergence = sum(
            probs[gram] * log(probs[gram] / backoff_probs[gram])
            for gram in backoff_probs
        ) + remaining_mass * log(ratio)
        if divergence >= max(
            settings.min_divergence, len(backoff_probs) / counts[context]
        ):
            states[context] = probs, ratio
    return {
        n: sum(log10(probability(ngram)) for ngram in extract_ngrams(corpus[n]))
        for n in corpus
    }


@pytest.fixture(scope="module")
def weather_model(spark):
    return LanguageModel.train(
        make_documents_df(spark, {n: generate_second_order_text(n) for n in range(100)})
    )


def test_unigram_scores_match_brute_force(spark):
    corpus = generate_overlapping_corpus(seed=3, documents=40) | {
        2000: generate_text(1, 30_000, 3000).upper()
    }
    training = {doc_id: text for doc_id, text in corpus.items() if doc_id % 3}
    model = LanguageModel.train(
        make_documents_df(spark, with_duplicate_and_invalid_rows(training))
    )
    scored_df = model.score(
        make_documents_df(spark, with_duplicate_and_invalid_rows(corpus))
    )
    expected = brute_force.unigram_scores(corpus, training.values())
    actual = collect_by_id(scored_df, "n_tokens", "n_known", "base_score")
    assert actual == {doc_id: pytest.approx(row) for doc_id, row in expected.items()}
    assert model.train_tokens == sum(expected[doc_id][0] for doc_id in training)
    assert scored_df.where("NOT score < 0").isEmpty()


@pytest.mark.usefixtures("at_scale")
def test_salts_token_skewed_only_in_scored_corpus(spark):
    training = {1: f"{generate_text(1, 50)} flood"}
    corpus = {n: f"{generate_text(n, 5)} {'flood unseen ' * 20}" for n in range(20)}
    scored_df = LanguageModel.train(make_documents_df(spark, training)).score(
        make_documents_df(spark, corpus)
    )
    assert SALT in physical_plan(scored_df)
    expected = brute_force.unigram_scores(corpus, training.values())
    actual = collect_by_id(scored_df, "n_tokens", "n_known", "base_score")
    assert actual == {doc_id: pytest.approx(row) for doc_id, row in expected.items()}


@pytest.mark.parametrize(("min_share", "is_salted"), [(0.01, True), (1.0, False)])
def test_infrequent_ngram_scores_match_reference(spark, request, min_share, is_salted):
    if is_salted:
        request.getfixturevalue("at_scale")
    training = {
        n: f"{generate_second_order_text(n)} {generate_text(n, 20, 12)}"
        for n in range(40)
    }
    training |= {100 + n: "hail then ice storm" if n % 2 else "" for n in range(12)}
    corpus = training | {
        200: "hail then dry ice unseen storm ice",
        201: generate_second_order_text(201),
    }
    settings = TreeSettings(min_share=min_share)
    model = LanguageModel.train(make_documents_df(spark, training), settings)
    assert all(len(level.keys) <= 1 / min_share for level in model.tree.levels)
    expected = reference_tree_scores(corpus, training.values(), settings)
    actual = collect_by_id(model.score(make_documents_df(spark, corpus)), "score")
    assert actual == {
        doc_id: pytest.approx((score,)) for doc_id, score in expected.items()
    }


@pytest.mark.parametrize("is_hot", [False, True])
def test_ngrams_are_shuffled_by_context_only_once(spark, monkeypatch, is_hot):
    corpus = {
        n: f"{generate_second_order_text(n)} {generate_text(n, 5, 12)}"
        for n in range(40)
    }
    corpus |= {40: "", 41: None} | {100 + n: f"the thing{n % 200}" for n in range(1000)}
    plans = []

    def materialize_spy(df, folder=None):
        plans.append(physical_plan(df))
        return materialize(df, folder)

    monkeypatch.setattr("tallywick.llm.language_model.materialize", materialize_spy)
    settings = TreeSettings(max_depth=1)
    slice_rows = "2" if is_hot else "10000"
    conf = {MIN_SLICE_ROWS: slice_rows, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, conf):
        model = LanguageModel.train(
            make_documents_df(spark, with_duplicate_and_invalid_rows(corpus)), settings
        )
    # Expect one shuffle per join side. Hot contexts only add shuffles of partial aggregates.
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(context.*\n(.*)", "\n".join(plans)
    )
    assert sum("partial_" not in node for node in shuffle_inputs) == 2
    assert any("partial_" in node for node in shuffle_inputs) == is_hot
    texts = {doc_id: text or "" for doc_id, text in corpus.items()}
    expected = reference_tree_scores(texts, texts.values(), settings)
    actual = collect_by_id(model.score(make_documents_df(spark, corpus)), "score")
    assert actual == {
        doc_id: pytest.approx((score,)) for doc_id, score in expected.items()
    }


def test_scoring_limits_scratch_disk_usage(spark, weather_model, monkeypatch):
    monkeypatch.setattr(
        "tallywick.llm.language_model._TEXT_BYTES_PER_PART", 1, raising=False
    )
    # Random hex tokens are never hot keys and compress poorly.
    corpus = {n: random.Random(n).randbytes(5000).hex(" ", 10) for n in range(200)}
    scratch_dir = Path(create_scratch_folder(spark, "probe")).parent
    existing_files = set(scratch_dir.rglob("*.parquet"))
    actual = collect_by_id(
        weather_model.score(make_documents_df(spark, corpus)), "n_tokens", "n_known"
    )
    assert actual == dict.fromkeys(corpus, (501, 1))
    scratch_bytes = sum(
        file.stat().st_size
        for file in set(scratch_dir.rglob("*.parquet")) - existing_files
    )
    assert 0 < scratch_bytes < sum(map(len, corpus.values())) / 2


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("is_flooded", [False, True])
def test_model_is_not_reshuffled_per_batch(spark, monkeypatch, is_flooded):
    training = {1: f"{generate_text(1, 50)} flood"}
    model = LanguageModel.train(make_documents_df(spark, training))
    corpus = {
        n: f"{generate_text(n, 5)} {'flood ' * 50 * is_flooded}" for n in range(40)
    } | {40: ""}
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("tallywick.llm.language_model.materialize", materialize_spy)
    monkeypatch.setattr("tallywick.llm.language_model._TEXT_BYTES_PER_PART", 1)
    monkeypatch.setattr("tallywick.llm.gram_table._REQUESTED_GRAMS_PER_GROUP", 150)
    tables = spark.catalog.listTables()
    scored_df = model.score(
        make_documents_df(spark, with_duplicate_and_invalid_rows(corpus))
    )
    expected = brute_force.unigram_scores(corpus, training.values())
    actual = collect_by_id(scored_df, "n_tokens", "n_known", "base_score")
    assert actual == {doc_id: pytest.approx(row) for doc_id, row in expected.items()}
    assert spark.catalog.listTables() == tables
    assert len(plans) > 1 and not any("InMemoryTableScan" in plan for plan in plans)
    for plan in plans:
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((shard.*)\), ENSURE_REQUIREMENTS", plan
        )
        # Lookup requests are always shuffled. Skew adds salted shuffles of the hot requests and shard replicas.
        assert (
            sorted(SALT in key for key in shuffle_keys)
            == [False] + [True, True] * is_flooded
        )


def test_batching_salting_and_saturated_filters_preserve_scores(spark, monkeypatch):
    monkeypatch.setattr("tallywick.llm.grams._MAX_CELLS", 1)
    monkeypatch.setattr("tallywick.llm.grams._MIN_TOKENS_PER_PASS", 1)
    monkeypatch.setattr("tallywick.llm.gram_table._REQUESTED_GRAMS_PER_GROUP", 200)
    monkeypatch.setattr("tallywick.llm.language_model._TEXT_BYTES_PER_PART", 8000)
    training = {
        n: f"{generate_second_order_text(n)} {generate_text(n, 20, 12)}"
        for n in range(40)
    }
    corpus = training | {
        200: "",
        201: "rain then unseen dry",
        202: generate_second_order_text(202),
    }
    settings = TreeSettings(min_share=0.1)
    model = LanguageModel.train(make_documents_df(spark, training), settings)
    expected = reference_tree_scores(corpus, training.values(), settings)
    actual = collect_by_id(model.score(make_documents_df(spark, corpus)), "score")
    assert actual == {
        doc_id: pytest.approx((score,)) for doc_id, score in expected.items()
    }


def test_scores_held_out_text_with_longest_retained_context(spark, weather_model):
    original = generate_second_order_text(1000)
    swapped = original.replace("wet", "_").replace("dry", "wet").replace("_", "dry")
    scores = collect_by_id(
        weather_model.score(make_documents_df(spark, {1: original, 2: swapped})),
        "score",
    )
    true_log_prob = 20 * np.log10(0.5)
    assert true_log_prob - 3 < scores[1][0] < true_log_prob
    assert scores[2][0] < scores[1][0] - 40


def test_prunes_contexts_with_no_gain_over_their_suffix(weather_model):
    assert weather_model.tree.states_per_depth == [1, 6, 2, 0]


@pytest.mark.parametrize(
    "history", ["", "rain", "wet sun then", "unseen then", "then unseen"]
)
def test_next_token_probabilities_sum_to_one(weather_model, history):
    counts = dict(
        collect_by_id(
            weather_model.vocabulary.selectExpr("string(token)", "count"), "count"
        )
    )
    counts["unseen"] = (0,)
    tokens = EncodedTokens.of(
        Texts.of(pa.array([f"{history} {token}" for token in counts]))
    )
    gains, _ = weather_model.tree.walk(
        weather_model.tree.symbols_of(tokens), tokens.offsets
    )
    smoothed_counts = np.array([count + 1 for (count,) in counts.values()])
    next_gains = gains[tokens.offsets[:-1] + len(history.split())]
    assert (
        smoothed_counts / smoothed_counts.sum() * 10**next_gains
    ).sum() == pytest.approx(1)


def test_score_equals_base_score_at_zero_depth(spark):
    documents_df = make_documents_df(spark, {1: generate_second_order_text(1)})
    (row,) = (
        LanguageModel.train(documents_df, TreeSettings(max_depth=0))
        .score(documents_df)
        .collect()
    )
    assert row.score == row.base_score


def test_handles_empty_input(spark, weather_model):
    empty_df = make_documents_df(spark, {})
    assert weather_model.score(empty_df).isEmpty()
    scored_df = LanguageModel.train(empty_df).score(
        make_documents_df(spark, {1: "a b"})
    )
    assert collect_by_id(scored_df, "n_tokens", "n_known", "score") == {1: (3, 0, 0.0)}
