"""Tests for windows, joins and state timeouts with late events, duplicates and restarts."""

from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tallywick.operators.user_functions import Aggregate
from tallywick.plans.streams.joins import start_attribution
from tallywick.plans.streams.profiles import update_profile
from tallywick.sources.stored import StoredTable
from tallywick.streaming.clock import ArrivalTolerance
from tallywick.streaming.sinks import FileSink
from tallywick.streaming.state import KeyedState
from tallywick.streaming.windows import (
    aggregate_sessions,
    aggregate_windows,
    window_bounds,
)
from tests.comparison import row_multiset
from tests.streaming.feed import event, timestamp_at_minute

MICROSECOND_IN_MINUTES = 1 / 60e6


def test_window_is_emitted_once_and_state_is_evicted(spark, feed, tmp_path):
    sink = FileSink(spark, f"{tmp_path}/counts")

    def job(stream):
        aggregations = [F.count("*").alias("n")]
        watermark_delay = timedelta(minutes=10)
        return sink.start(
            aggregate_windows(
                stream,
                "event_time",
                aggregations,
                size="10 minutes",
                delay=watermark_delay,
            )
        )

    feed.deliver(job, event(1, 1), event(2, 15))
    feed.deliver(job, event(3, 5), event(4, 60))
    expected = Counter(
        [
            (timestamp_at_minute(0), timestamp_at_minute(10), 2),
            (timestamp_at_minute(10), timestamp_at_minute(20), 1),
        ]
    )
    assert row_multiset(sink.read()) == expected

    feed.deliver(job, event(5, 2), event(6, 61))
    assert row_multiset(sink.read()) == expected
    pending_df = sink.pending().select(*window_bounds("window", "window"), "count")
    assert pending_df.collect() == [
        (timestamp_at_minute(60), timestamp_at_minute(70), 2)
    ]


def test_late_event_merges_two_sessions(spark, feed, tmp_path):
    sink = FileSink(spark, f"{tmp_path}/sessions")

    def job(stream):
        aggregations = [F.count("*").alias("n")]
        watermark_delay = timedelta(hours=5)
        return sink.start(
            aggregate_sessions(
                stream,
                "event_time",
                aggregations,
                by=["member_id"],
                gap="1 hour",
                delay=watermark_delay,
            )
        )

    feed.deliver(job, event(1, 0), event(2, 120))
    feed.deliver(job, event(3, 60), event(4, 1000))
    assert sink.read().collect() == [
        (1, timestamp_at_minute(0), timestamp_at_minute(180), 3)
    ]


def test_click_and_purchase_join_once_regardless_of_arrival_order(
    spark, feed, tmp_path
):
    sink = FileSink(spark, f"{tmp_path}/pairs")
    job = partial(
        start_attribution,
        sink=sink,
        punctuality=ArrivalTolerance(early=timedelta(days=1)),
    )
    click = partial(event, event_type="click")
    purchase = partial(event, event_type="purchase")

    feed.deliver(job, purchase(10, 360), click(1, 360))
    feed.deliver(
        job,
        click(2, 0),
        click(3, -MICROSECOND_IN_MINUTES),
        click(1, 360),
        purchase(10, 360),
    )
    feed.deliver(job, purchase(11, 720), click(4, 700, product_id=2))
    pairs_df = sink.read().where("kind = 'pair'").select("click_id", "purchase_id")
    assert row_multiset(pairs_df) == Counter([(1, 10), (2, 10), (1, 11)])


def test_inactive_key_becomes_dormant_and_keeps_totals_on_reactivation(
    spark, feed, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/profiles")
    profiles = KeyedState(table, ["member_id"], "last_seen", timedelta(hours=1))
    job = partial(profiles.start, update_rule=update_profile)

    def read_first_member_state():
        return (
            profiles.read()
            .where("member_id = 1")
            .select("row_count", "dormant")
            .collect()
        )

    feed.deliver(job, event(1, 0), event(2, 60, member_id=2))
    assert read_first_member_state() == [(1, False)]
    feed.deliver(job, event(3, 60 + MICROSECOND_IN_MINUTES, member_id=2))
    assert read_first_member_state() == [(1, True)]
    feed.deliver(job, event(4, -500))
    assert read_first_member_state() == [(2, True)]
    feed.deliver(job, event(5, 61))
    assert read_first_member_state() == [(3, False)]


def test_long_dormant_keys_are_not_read_again(spark, feed, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/profiles")
    profiles = KeyedState(table, ["member_id"], "last_seen", timedelta(days=1))
    job = partial(profiles.start, update_rule=update_profile)
    minutes_per_day = 24 * 60
    feed.deliver(job, event(1, 0))
    first_day_files = table.read().inputFiles()
    feed.deliver(job, event(2, 5 * minutes_per_day, member_id=2))
    for file_uri in first_day_files:
        Path(urlsplit(file_uri).path).write_text("made unreadable for the test")
    feed.deliver(job, event(3, 9 * minutes_per_day, member_id=3))
    later_partitions_df = table.read(sorted(table.partitions())[1:]).select(
        "member_id", "dormant"
    )
    assert row_multiset(later_partitions_df) == Counter(
        [(2, False), (2, True), (3, False)]
    )


def test_keys_in_same_partition_time_out_independently(spark, feed, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/profiles")
    profiles = KeyedState(table, ["member_id"], "last_seen", timedelta(days=14))
    job = partial(profiles.start, update_rule=update_profile)
    minutes_per_day = 24 * 60
    feed.deliver(job, event(1, 0), event(2, 0, member_id=2))
    feed.deliver(job, event(3, 2 * minutes_per_day, member_id=2))
    assert len(table.partitions()) == 1
    feed.deliver(job, event(4, 15 * minutes_per_day, member_id=3))
    states_df = profiles.read().select("member_id", "row_count", "dormant")
    assert row_multiset(states_df) == Counter(
        [(1, 1, True), (2, 2, False), (3, 1, False)]
    )


def test_mergeable_aggregate_processes_hot_key_in_bounded_batches(
    spark, feed, tmp_path
):
    update_rule = Aggregate(
        partial=lambda batch: ([batch.num_rows], pc.max(batch["event_time"]).as_py()),
        merge=lambda left, right: (left[0] + right[0], max(left[1], right[1])),
        finish=lambda state: (sum(state[0]), max(state[0]), state[1]),
        schema="events BIGINT, largest_part BIGINT, last_seen TIMESTAMP_NTZ",
    )
    table = StoredTable(spark, f"{tmp_path}/state")
    state = KeyedState(table, ["member_id"], "last_seen", timedelta(hours=1))
    job = partial(state.start, update_rule=update_rule)
    rare_member_id = 2**62 + 1
    feed.deliver(
        job,
        *(
            event(n, 1, member_id=rare_member_id if n in (1, 3) else 1)
            for n in range(25_000)
        ),
    )
    feed.deliver(job, event(-1, 90))
    expected = [
        (1, 24_999, 10_000, timestamp_at_minute(90), False),
        (rare_member_id, 2, 2, timestamp_at_minute(1), True),
    ]
    assert row_multiset(state.read()) == Counter(expected)


def test_update_rule_supports_apply_in_pandas_with_state(spark, feed, tmp_path):
    def count_batches(key, batches, state):
        max_event_time = max(batch["event_time"].max() for batch in batches)
        batch_count = state.get[0] + 1 if state.exists else 1
        state.update((batch_count,))
        yield pd.DataFrame(
            {"member_id": key, "batches": [batch_count], "last_seen": [max_event_time]}
        )

    def update_batch_counts(grouped):
        output_schema = "member_id BIGINT, batches INT, last_seen TIMESTAMP_NTZ"
        return grouped.applyInPandasWithState(
            count_batches, output_schema, "n INT", "update", "NoTimeout"
        )

    table = StoredTable(spark, f"{tmp_path}/state")
    state = KeyedState(table, ["member_id"], "last_seen", timedelta(hours=1))
    job = partial(state.start, update_rule=update_batch_counts)
    feed.deliver(job, event(1, 0), event(2, 1), event(3, 2, member_id=2))
    feed.deliver(job, event(4, 90))
    assert row_multiset(state.read().drop("last_seen")) == Counter(
        [(1, 2, False), (2, 1, True)]
    )
