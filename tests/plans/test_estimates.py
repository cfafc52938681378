"""Test that approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from tallywick.plans.analytic.estimates import (
    agg_approx,
    approx_distinct_rollup,
    approx_frequent_urls,
)
from tallywick.plans.streams.windows import stream_watermark
from tallywick.plans.warehouse.profiling import profile_columns
from tests.comparison import run_duckdb
from tests.made_up_tables import write_tables


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_exact_results_by_key(query, data_dir):
    return {row.pop("key"): row for row in run_duckdb(query, data_dir).to_pylist()}


def test_distinct_members_and_quantiles(spark, tables):
    exact_results = query_exact_results_by_key(
        """SELECT event_type AS key, count(*) AS n, count(DISTINCT member_id) AS members,
                  list(duration_ms ORDER BY duration_ms) FILTER (duration_ms IS NOT NULL) AS times
           FROM activity_log GROUP BY key""",
        tables,
    )
    for row in agg_approx(spark, tables).collect():
        expected = exact_results.pop(row.event_type)
        assert row.row_count == expected["n"]
        assert row.member_estimate == pytest.approx(
            expected["members"], rel=0.05, abs=2
        )
        durations = expected["times"] or []
        for probability, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert value in (durations or [None])
            assert bisect_left(durations, value) <= (probability + 0.002) * len(
                durations
            )
            assert bisect_right(durations, value) >= (probability - 0.002) * len(
                durations
            )
    assert not exact_results


def test_group_with_null_members_and_durations(spark, tmp_path):
    minimal_event = {"event_id": 1, "received_at": datetime(2025, 1, 1)}
    estimates = agg_approx(
        spark, write_tables(tmp_path, {"activity_log": [minimal_event]})
    )
    assert estimates.collect() == [(None, 1, 0, None, None, None)]


def test_column_profiles(spark, tables):
    tickets = run_duckdb("SELECT * FROM tickets", tables).to_pydict()
    min_max_transforms = {"ticket_id": int, "body": len}
    for row in profile_columns(spark, tables, table="tickets").collect():
        values = tickets.pop(row.column_name)
        non_null = [value for value in values if value is not None]
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert row.distinct_estimate == pytest.approx(
            len(set(map(repr, non_null))), rel=0.05, abs=2
        )
        if non_null and row.column_name in min_max_transforms:
            sorted_values = sorted(map(min_max_transforms[row.column_name], non_null))
            assert (row.least, row.greatest) == (
                str(sorted_values[0]),
                str(sorted_values[-1]),
            )
    assert not tickets


def test_approx_distinct_rollup(spark, tables):
    exact_results = query_exact_results_by_key(
        """SELECT grain || CAST(date_trunc(grain, event_time) AS DATE) AS key,
                  count(*) AS n, count(DISTINCT member_id) AS members
           FROM activity_log, (VALUES ('day'), ('week'), ('month')) grains(grain)
           WHERE member_id IS NOT NULL AND event_time IS NOT NULL GROUP BY key""",
        tables,
    )
    for row in approx_distinct_rollup(spark, tables).collect():
        expected = exact_results.pop(f"{row.grain}{row.period_start}")
        assert row.row_count == expected["n"]
        assert row.member_estimate == pytest.approx(
            expected["members"], rel=0.05, abs=2
        )
    assert not exact_results


def test_frequent_urls(spark, tables):
    query = "SELECT url AS key, count(*) AS n FROM activity_log WHERE url NOTNULL GROUP BY key"
    hits = {
        url: row["n"] for url, row in query_exact_results_by_key(query, tables).items()
    }
    total = sum(hits.values())
    for row in approx_frequent_urls(spark, tables).collect():
        count = hits.pop(row.url)
        assert row.total_rows == total
        assert count >= 0.004 * total
        assert abs(row.hit_estimate - count) <= 0.001 * total
    assert all(count < 0.005 * total for count in hits.values())


def test_watermarked_counts_include_all_on_time_rows(spark, tables):
    exact_results = query_exact_results_by_key(
        """SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS key, count(*) AS n,
                  count(*) FILTER (event_time >= newest - INTERVAL 10 MINUTE) AS timely
           FROM (SELECT *, max(event_time) OVER (ORDER BY received_at) AS newest FROM activity_log)
           WHERE event_time IS NOT NULL GROUP BY key""",
        tables,
    )
    for row in stream_watermark(spark, tables).collect():
        expected = exact_results.pop(row.window_start)
        assert max(expected["timely"], 1) <= row.row_count <= expected["n"]
    assert all(expected["timely"] == 0 for expected in exact_results.values())
