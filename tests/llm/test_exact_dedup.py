import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywick.llm.substring_dedup import CountMinSketch, remove_repeated_windows
from tallywick.llm.suffix_dedup import first_occurrences, remove_earlier_strings
from tallywick.session import session_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_by_id,
    generate_overlapping_corpus,
    generate_text,
    with_duplicate_and_invalid_rows,
)

BYTE_REPORT_COLUMNS = ("n_bytes", "removed", "kept")
WORD_REPORT_COLUMNS = ("n_words", "n_removed", "text")
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@pytest.fixture(scope="module")
def corpus():
    long_text = generate_text(1, 30_000)
    periodic_texts = {1001: "a" * 5000, 1002: "a" * 60, 1003: "xy" * 400}
    return (
        generate_overlapping_corpus(seed=4, documents=60)
        | periodic_texts
        | {2000: long_text, 2001: long_text[-900:]}
    )


@pytest.mark.parametrize(
    "options",
    [
        {"length": 50},
        {"length": 50, "block_bytes": 2000, "overfull_runs": 6, "sweeps": 3},
        {"length": 7, "block_bytes": 5000, "overfull_runs": 20, "sweeps": 1},
    ],
)
def test_byte_dedup_matches_brute_force(spark, corpus, options):
    documents_df = make_documents_df(spark, with_duplicate_and_invalid_rows(corpus))
    with session_settings(
        spark, SMALL_ARROW_BATCH_SETTINGS if options.get("sweeps") == 3 else {}
    ):
        actual = collect_by_id(
            remove_earlier_strings(documents_df, **options), *BYTE_REPORT_COLUMNS
        )
    assert actual == brute_force.remove_duplicate_substrings(corpus, options["length"])


def test_byte_dedup_respects_document_but_not_character_boundaries(spark):
    corpus = {1: "abcd", 2: "efgh", 3: "cdef", 4: "xyzä", 5: "xyzö", 6: "abcdefgh-abcd"}
    actual = collect_by_id(
        remove_earlier_strings(make_documents_df(spark, corpus), length=4),
        *BYTE_REPORT_COLUMNS,
    )
    assert actual[3] == (4, [], b"cdef")
    assert actual[5] == (5, [(0, 4)], "ö".encode()[1:])
    assert actual[6] == (13, [(0, 8), (9, 13)], b"-")


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=300), st.integers(1, 20))
def test_radix_sort_groups_equal_windows(values, length):
    windows = brute_force.sliding_windows(values, length)
    data = np.array(values, np.uint8)
    starts = np.arange(len(windows))
    first_indices = first_occurrences(
        data, starts, length, groups=np.array([0, len(starts)])
    )
    assert first_indices.tolist() == [windows.index(window) for window in windows]


@pytest.mark.parametrize(
    "options",
    [{"window": 35}, {"window": 4, "block_bytes": 2000, "counters_per_byte": 1e-4}],
    ids=["roomy sketch", "saturated sketch"],
)
def test_window_dedup_matches_brute_force(spark, corpus, options):
    documents_df = make_documents_df(spark, with_duplicate_and_invalid_rows(corpus))
    with session_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        actual = collect_by_id(
            remove_repeated_windows(documents_df, **options), *WORD_REPORT_COLUMNS
        )
    assert actual == brute_force.remove_duplicate_windows(corpus, options["window"])


def test_window_dedup_removes_all_occurrences_and_is_case_sensitive(spark):
    corpus = {1: "a b c d", 2: "x a\n b  c", 3: "A b c", 4: "p q r s p q r", 5: "d x a"}
    actual = collect_by_id(
        remove_repeated_windows(make_documents_df(spark, corpus), window=3), "text"
    )
    assert actual == {1: ("d",), 2: ("x",), 3: ("A b c",), 4: ("s",), 5: ("d x a",)}


def test_sketch_has_no_false_negatives_and_few_false_positives():
    keys = np.unique(
        np.random.default_rng(0).integers(2**32, size=20_000, dtype=np.uint32)
    )
    key_bytes = keys.view(np.uint8).reshape(-1, 4)
    sketch = CountMinSketch(depth=3, width=120_000)
    for batch in (key_bytes, key_bytes[:1000]):
        sketch.add(batch, np.ones(len(batch), np.uint16))
    is_candidate = sketch.totals(key_bytes) >= 2
    assert is_candidate[:1000].all() and is_candidate[1000:].mean() < 0.01


@pytest.mark.parametrize("corpus", [{}, {1: None, 2: ""}])
def test_tables_without_text(spark, corpus):
    documents_df = make_documents_df(spark, corpus)
    byte_dedup_df = remove_earlier_strings(documents_df)
    window_dedup_df = remove_repeated_windows(documents_df)
    assert collect_by_id(byte_dedup_df, *BYTE_REPORT_COLUMNS) == dict.fromkeys(
        corpus, (0, [], b"")
    )
    assert collect_by_id(window_dedup_df, *WORD_REPORT_COLUMNS) == dict.fromkeys(
        corpus, (0, 0, "")
    )
