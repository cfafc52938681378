from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_duplicate_and_invalid_rows,
)

CLEAN, JUNK = range(60), range(100, 130)
COPY, NEAR_COPY, LEAK = 200, 201, 202


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(documents, labels, benchmark_items):
        tables = {
            "documents": make_documents_df(spark, documents),
            "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
            "benchmark": spark.createDataFrame(
                benchmark_items, "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, write_tables):
    question = generate_text(999, 12)
    corpus = {n: generate_text(n, 100 + n) for n in CLEAN} | {
        0: generate_text(0, 20_000)
    }
    # The low-quality documents are synthetic test data.
    corpus |= {n: generate_text(n, 100).upper().replace(" ", "!! ") for n in JUNK}
    corpus |= {
        COPY: corpus[1],
        NEAR_COPY: f"{corpus[2]} w1",
        LEAK: f"{generate_text(LEAK, 99)} {question}",
    }
    corpus |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    labels = [(n, int(n in CLEAN)) for n in (*CLEAN[::2], *JUNK[::2])]
    input_dir = write_tables(
        with_duplicate_and_invalid_rows(corpus), labels, [(1, question)]
    )

    result_df = corpus_pipeline.run(spark, input_dir)
    assert result_df.columns == make_documents_df(spark, {}).columns
    rows = result_df.collect()
    copies = Counter(row.doc_id for row in rows if row.doc_id < 300)
    assert sorted(copies) == list(CLEAN) and set(copies.values()) == {1, 2}
    assert all(row.text == corpus[row.doc_id] and row.score == "clash" for row in rows)
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality", [1, 1, 1, 2, 3, 4, 5, None]),
        ("near_duplicates", [1, 3, 4, 5]),
        ("decontamination", [1, 2, 3, 4]),
        ("mixing", [1, 1, 2, 2, 5]),
        ("sharding", [1, 1, 1, 2, 3, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, write_tables, name, kept_ids):
    long_text = f"{generate_text(1, 20_000)} the question"
    rows = [
        (1, "b c"),
        (1, "b c"),
        (1, "a"),
        (2, "b c"),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    source = F.when(F.col("doc_id") < 5, "web")
    documents_df = make_documents_df(spark, [*rows, (None, "b c")]).withColumn(
        "source", source
    )
    input_dir = write_tables(
        [], [(1, None), (None, 0)], [(None, "The question?"), (1, None)]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, input_dir)
    assert result_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept_ids)


def test_handles_empty_input(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], [], [])).isEmpty()
