import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywick.llm.arrays import Texts
from tallywick.llm.attention import ForwardPass, Weights
from tallywick.llm.passages import Bags
from tallywick.llm.quality import QualityClassifier
from tests.comparison import row_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_id,
    generate_text,
    with_duplicate_and_invalid_rows,
)

PASSAGE_WORDS = 16


def generate_passage_text(seed, num_passages, spoiled=None):
    """Generate clean passages, optionally replacing the one at index `spoiled` with synthetic spam."""
    passages = [
        generate_text(seed * 10_000 + n, PASSAGE_WORDS) for n in range(num_passages)
    ]
    if spoiled is not None:
        passages[spoiled] = " ".join(["BUY!!", "NOW$$"] * (PASSAGE_WORDS // 2))
    return " ".join(passages)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def collect_scores(spark, classifier, corpus):
    score = classifier.score(F.col("text")).alias("score")
    scores_by_id = collect_by_id(
        make_documents_df(spark, corpus).select("doc_id", score), "score"
    )
    return [scores_by_id[doc_id][0] for doc_id in corpus]


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    corpus = {}
    for n in range(300):
        num_passages = rng.randrange(1, 12)
        corpus[n] = generate_passage_text(
            n, num_passages, None if n % 2 else rng.randrange(num_passages)
        )
    labels = [(n, n % 2) for n in corpus] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    documents_df = make_documents_df(spark, with_duplicate_and_invalid_rows(corpus))
    return QualityClassifier.train(
        documents_df, make_labels_df(spark, labels), passage_words=PASSAGE_WORDS
    )


def test_detects_single_spam_passage_at_any_position_in_held_out_text(
    spark, classifier
):
    clean_corpus = {n: generate_passage_text(1000 + n, 12) for n in range(12)}
    spam_corpus = {n: generate_passage_text(1000 + n, 12, spoiled=n) for n in range(12)}
    assert min(collect_scores(spark, classifier, clean_corpus)) > 0.8
    assert max(collect_scores(spark, classifier, spam_corpus)) < 0.2
    bags = Bags.of(Texts.of(pa.array([spam_corpus[7]])), PASSAGE_WORDS)
    assert classifier.network.apply(bags).attention.argmax() == 7


def test_edge_case_scores_are_independent_of_row_order(spark, classifier):
    texts = [*EDGE_CASE_TEXTS, generate_passage_text(1, 4000), "x" * 2_000_000]
    scores = collect_scores(spark, classifier, dict(enumerate(texts)))
    assert (
        scores == collect_scores(spark, classifier, dict(enumerate(texts[::-1])))[::-1]
    )
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_filter_keeps_high_quality_rows_unchanged(spark, classifier):
    clean_rows = [(1, generate_passage_text(1, 3))] * 2 + [
        (None, generate_passage_text(2, 3))
    ]
    filtered_df = classifier.keep_good(
        make_documents_df(spark, [*clean_rows, (2, generate_passage_text(3, 3, 1))]),
        0.3,
    )
    assert row_multiset(filtered_df) == row_multiset(
        make_documents_df(spark, clean_rows)
    )
    assert classifier.keep_good(make_documents_df(spark, {}), 0.3).isEmpty()


@pytest.mark.parametrize(("labels", "max_passages"), [([], 100), ([(1, 0)], 2)])
def test_score_defaults_to_half_without_usable_training_examples(
    spark, labels, max_passages
):
    corpus = {1: generate_text(1, 200)}
    untrained_classifier = QualityClassifier.train(
        make_documents_df(spark, corpus),
        make_labels_df(spark, labels),
        max_passages=max_passages,
    )
    assert collect_scores(spark, untrained_classifier, corpus) == [0.5]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.5, array.shape) for array in Weights.initial(5, rng))
    )
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        scores = ForwardPass(weights, bags).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for array, gradient in zip(weights, ForwardPass(weights, bags).gradients(labels)):
        previous_loss = loss()
        step = rng.normal(0, 1e-7, array.shape)
        array += step
        assert loss() - previous_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
