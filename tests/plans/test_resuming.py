"""Tests for resuming jobs with persisted output and for streaming state eviction."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallywick.plans.catalog import all_jobs, reference_sql
from tallywick.plans.streams.joins import start_attribution
from tallywick.streaming.sinks import FileSink
from tests.comparison import assert_matches_sql, row_multiset
from tests.made_up_tables import generate_edge_case_tables, write_tables
from tests.streaming.feed import Feed, event

JOBS = all_jobs()
RESUMABLE_JOBS = [
    "refresh_daily_activity",
    *(
        name
        for name, job in JOBS.items()
        if name.startswith("stream_") and reference_sql(job)
    ),
]


@pytest.fixture(scope="module")
def earlier_tables(tmp_path_factory):
    """Edge-case tables with the first half of the messages, split within a `received_at` tie."""
    tables = generate_edge_case_tables(seed=1)
    for name in ("activity_log", "payments"):
        sorted_rows = sorted(tables[name], key=lambda row: row["received_at"])
        split_index = next(
            index
            for index in range(len(sorted_rows) // 2, len(sorted_rows))
            if sorted_rows[index - 1]["received_at"]
            == sorted_rows[index]["received_at"]
        )
        tables[name] = sorted_rows[:split_index]
    return write_tables(tmp_path_factory.mktemp("earlier"), tables)


@pytest.fixture(scope="module")
def wrong_clock_tables(tmp_path_factory, sample_tables):
    """The sample log plus synthetic clicks and purchases dated 1970 and 2099, received early on."""
    events = pq.read_table(f"{sample_tables}/activity_log.parquet").to_pylist()
    for year in (1970, 2099):
        for id_multiplier, event_type in ((1, "click"), (2, "purchase")):
            timestamps = {
                "event_time": datetime(year, 1, 1),
                "received_at": datetime(2025, 10, 2),
            }
            events.append(
                event(-id_multiplier * year, 0, event_type=event_type, **timestamps)
            )
    return write_tables(tmp_path_factory.mktemp("clocks"), {"activity_log": events})


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_rerun_processes_new_rows(
    spark, earlier_tables, awkward_tables, tmp_path, name
):
    JOBS[name](spark, earlier_tables, output_dir=str(tmp_path))
    result = JOBS[name](spark, awkward_tables, output_dir=str(tmp_path))
    assert_matches_sql(result, reference_sql(JOBS[name]), awkward_tables)


@pytest.mark.parametrize("name", ["stream_ingest", "stream_watermark"])
def test_rerun_without_new_rows_is_idempotent(spark, awkward_tables, tmp_path, name):
    initial_rows = row_multiset(
        JOBS[name](spark, awkward_tables, output_dir=str(tmp_path))
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    assert (
        row_multiset(JOBS[name](spark, awkward_tables, output_dir=str(tmp_path)))
        == initial_rows
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_sink_contains_all_windows_finalized_by_watermark(
    spark, sample_tables, tmp_path
):
    counts = JOBS["stream_watermark"](spark, sample_tables, output_dir=str(tmp_path))
    max_time = spark.read.parquet(f"{sample_tables}/activity_log.parquet").agg(
        F.max("event_time")
    )
    is_final = F.col("window_end") <= max_time.scalar() - timedelta(minutes=10)
    assert row_multiset(
        FileSink(spark, f"{tmp_path}/final_counts").read()
    ) == row_multiset(counts.where(is_final))


def test_closed_sessions_are_emitted_despite_clock_skew(
    spark, wrong_clock_tables, tmp_path
):
    job = JOBS["stream_session"]
    sink = FileSink(spark, f"{tmp_path}/sessions")
    sessions = job(spark, wrong_clock_tables, output_dir=str(tmp_path))
    assert_matches_sql(sessions, reference_sql(job), wrong_clock_tables)
    recent_sessions = sessions.where(
        "session_end >= TIMESTAMP_NTZ '2025-12-30 12:00:00'"
    )
    assert 0 < sink.pending().count() <= recent_sessions.count() < sessions.count() / 20


def test_join_state_is_evicted_despite_clock_skew(spark, wrong_clock_tables, tmp_path):
    job = JOBS["stream_join"]
    pairs = job(spark, wrong_clock_tables, output_dir=str(tmp_path))
    assert_matches_sql(pairs, reference_sql(job), wrong_clock_tables)
    assert pairs.where("click_id < 0").count() == 2
    sink = FileSink(spark, f"{tmp_path}/attribution")
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    on_time_clicks = sink.read().where("kind = 'punctual' AND click_id IS NOT NULL")
    assert (
        0
        < state_reader.load(f"{sink.path}/checkpoint").count()
        < on_time_clicks.count() / 2
    )


@pytest.mark.parametrize("flooded", [False, True])
def test_join_uses_map_in_arrow_only_for_skewed_input(spark, tmp_path, flooded):
    sink = FileSink(spark, f"{tmp_path}/pairs")
    queries = []

    def start_query(stream):
        queries.append(start_attribution(stream, sink, flooded=flooded))
        return queries[0]

    click = event(1, 0, event_type="click")
    purchase = event(2, 1, event_type="purchase")
    Feed(spark, tmp_path / "landing").deliver(start_query, click, click, purchase)
    assert sink.read().where("kind = 'pair'").count() == 1
    assert ("MapInArrow" in queries[0]._jsq.explainInternal(False)) == flooded
