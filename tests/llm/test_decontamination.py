import pytest
from pyspark.sql import functions as F

from tallywick.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_by_id,
    generate_overlapping_corpus,
    generate_text,
    with_duplicate_and_invalid_rows,
)

REPORT_COLUMNS = ("n_words", "hit_spans", "item_ids")


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.usefixtures("either_scale")
def test_find_contamination_matches_brute_force(spark):
    corpus = generate_overlapping_corpus(seed=1, documents=30) | {
        2000: f"{generate_text(5, 30_000)}; ONE, two-Three"
    }
    texts = list(corpus.values())
    items = [
        (10, texts[0].upper()),
        (9, texts[1]),
        (9, texts[1]),
        (9, "one two three"),
        (None, texts[5]),
        (3, "la " * 12),
        (4, "Àb"),
        (5, " ".join(texts[7].split()[2:9])),
        (6, "?!"),
        (7, None),
    ]
    documents_df = make_documents_df(spark, with_duplicate_and_invalid_rows(corpus))
    actual = collect_by_id(
        find_contamination(documents_df, make_benchmark_df(spark, items)),
        *REPORT_COLUMNS,
    )
    assert actual == brute_force.contamination(corpus, items, 10)
    assert actual[2000] == (30_003, [(30_000, 30_003)], [9])


def test_drops_ten_word_overlaps_but_not_nine_at_every_offset(spark):
    item_words = generate_text(1, 40).split()
    corpus = {
        100 * length
        + start: f"{generate_text(start + 2, start)} {' '.join(item_words[start : start + length])}"
        for length in (9, 10)
        for start in range(31)
    }
    documents_df = make_documents_df(spark, corpus)
    clean_df = drop_contaminated(
        documents_df, make_benchmark_df(spark, {1: " ".join(item_words)})
    )
    assert clean_df.columns == documents_df.columns
    assert sorted(collect_by_id(clean_df)) == list(range(900, 931))


def test_winnow_has_expected_fingerprint_density(spark):
    words_df = spark.range(1).select(
        F.split(F.lit(generate_text(1, 4000)), " ").alias("words")
    )
    assert winnow(words_df, [10], gram=4).count() == pytest.approx(
        4000 * 2 / 8, rel=0.1
    )


def test_empty_tables(spark):
    documents_df = make_documents_df(spark, {1: "a b"})
    empty_df = make_documents_df(spark, {})
    assert collect_by_id(
        find_contamination(documents_df, make_benchmark_df(spark, {})), *REPORT_COLUMNS
    ) == {1: (2, [], [])}
    assert find_contamination(empty_df, make_benchmark_df(spark, {1: "a b"})).isEmpty()
