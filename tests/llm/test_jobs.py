"""Validate each job on the sample tables against brute force, reference SQL or held-out labels."""

import zlib
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from math import floor
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallywick.cli import main
from tallywick.llm import jobs
from tallywick.plans.catalog import jobs_in, reference_sql
from tallywick.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, read_corpus


@pytest.fixture(scope="module")
def corpus(sample_tables):
    return read_corpus(sample_tables)


def collect_report(df):
    return collect_by_id(df, *df.columns[1:])


def total_length(spans):
    return sum(end - start for start, end in spans)


def test_benchmark_contamination(spark, sample_tables, corpus):
    items = read_corpus(sample_tables, "benchmark", "item_id").items()
    expected = {}
    for doc_id, (n_words, spans, item_ids) in brute_force.contamination(
        corpus, items, 10
    ).items():
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected[doc_id] = (
            n_words,
            total_length(spans),
            len(item_ids),
            digest,
            bool(spans),
        )
    assert (
        collect_report(jobs.benchmark_contamination(spark, sample_tables)) == expected
    )
    assert any(row[-1] for row in expected.values())


def test_nearest_embeddings(spark, sample_tables):
    rows = pq.read_table(f"{sample_tables}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [floor(1024 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force.top_k_matches(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert sorted(jobs.nearest_embeddings(spark, sample_tables).collect()) == sorted(
        expected
    )


def test_near_duplicate_groups(spark, sample_tables, corpus):
    groups = brute_force.near_duplicates(corpus, Fraction(85, 100))
    expected = {doc_id: (*row, row[1] == doc_id) for doc_id, row in groups.items()}
    assert collect_report(jobs.near_duplicate_groups(spark, sample_tables)) == expected


def test_source_mixture(spark, sample_tables, corpus):
    mixture_df = jobs.source_mixture(spark, sample_tables)
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in corpus.items()
    }
    assert collect_by_id(mixture_df, "size") == {
        doc_id: (size,) for doc_id, size in word_counts.items()
    }
    source_stats = (
        mixture_df.join(read_table(spark, sample_tables, "documents"), "doc_id")
        .groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"), F.max("size").alias("largest"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        1.5 * sum(word_counts.values())
    )
    for row in source_stats:
        assert row.target <= 2 * row.source_size
        assert abs(row.taken - row.target) <= row.largest / 2


def test_document_shards(spark, sample_tables, corpus):
    rows = collect_report(jobs.document_shards(spark, sample_tables))
    shard_sizes = Counter()
    for doc_id, text in corpus.items():
        size, checksum, strategy, shard, _, grown_shard = rows[doc_id]
        assert (size - 16, checksum) == (len(text.encode()), zlib.crc32(text.encode()))
        assert (strategy, grown_shard) == ("bytes", None)
        shard_sizes[shard] += size
    assert sorted(shard_sizes) == list(range(40))
    max_doc_size = max(row[0] for row in rows.values())
    assert all(
        abs(size - shard_sizes.total() / 40) <= max_doc_size
        for size in shard_sizes.values()
    )


def test_url_verdicts(spark, sample_tables):
    rows = collect_by_id(
        jobs.url_verdicts(spark, sample_tables), "host", "path", "rule", "verdict"
    )
    pages = pq.read_table(f"{sample_tables}/pages.parquet").to_pylist()
    assert len(rows) == len(pages)
    for page in pages:
        _, host, path, *_ = urlsplit(page["url"])
        matching_rules = [
            (rule.name, rule.verdict)
            for rule in jobs.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected = (
            host,
            path,
            *max(matching_rules, key=lambda rule: len(rule[0]), default=[None]),
        )
        assert rows[page["page_id"]][: len(expected)] == expected


def test_language_model_scores(spark, sample_tables, corpus):
    held_out_ids = {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    expected = brute_force.unigram_scores(
        corpus, map(corpus.get, corpus.keys() - held_out_ids)
    )
    rows = jobs.language_model_scores(spark, sample_tables).collect()
    assert (
        len(rows) == len(corpus)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    train_tokens = sum(row.n_tokens for row in rows if not row.held_out)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id]
        )
        assert row.train_tokens == train_tokens
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.8 * len(
        held_out_ids
    )


def test_repeated_byte_strings(spark, sample_tables, corpus):
    expected = {
        doc_id: (
            size,
            total_length(spans),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (
            size,
            spans,
            deduped_bytes,
        ) in brute_force.remove_duplicate_substrings(corpus, 50).items()
    }
    assert collect_report(jobs.repeated_byte_strings(spark, sample_tables)) == expected


def test_quality_scores(spark, sample_tables, corpus):
    labels = collect_by_id(read_table(spark, sample_tables, "labels"), "quality")
    rows = collect_report(jobs.quality_scores(spark, sample_tables))
    assert rows.keys() == corpus.keys()
    is_correct = []
    for doc_id, (held_out, score, predicted) in rows.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert predicted == (score >= 0.3)
        if held_out and doc_id in labels:
            is_correct.append((predicted,) == labels[doc_id])
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_repeated_word_windows(spark, sample_tables, corpus):
    expected = {
        doc_id: (*counts, sha256(deduped_text.encode()).hexdigest())
        for doc_id, (*counts, deduped_text) in brute_force.remove_duplicate_windows(
            corpus, 35
        ).items()
    }
    assert collect_report(jobs.repeated_word_windows(spark, sample_tables)) == expected


@pytest.mark.parametrize(
    "job", [job for job in jobs_in(jobs).values() if reference_sql(job)]
)
def test_job_matches_reference_sql(spark, sample_tables, job):
    assert_matches_sql(job(spark, sample_tables), reference_sql(job), sample_tables)


def test_job_runs_from_cli(spark, sample_tables, tmp_path):
    options = ["--shards", "3", "--save", f"{tmp_path}/shards"]
    main(["document_shards", sample_tables, *options], jobs_in(jobs))
    assert {
        row.shard for row in spark.read.parquet(f"{tmp_path}/shards").collect()
    } == {0, 1, 2}
