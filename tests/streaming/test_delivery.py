"""Tests for exactly-once delivery to streaming sinks."""

from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallywick.plans.streams.loading import start_dedup, start_ingest
from tallywick.sources.stored import StoredTable
from tallywick.streaming.replay import replay
from tallywick.streaming.sinks import FileSink, UpdateLog, write_batches
from tests.comparison import row_multiset
from tests.streaming.feed import event, timestamp_at_minute


def test_replay_delivers_batches_in_arrival_order_across_restart(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/seen")
    started_streams = []

    def record_id_range(target, batch, progress):
        batch_id = F.lit(progress["batch_id"]).alias("batch")
        target.append(batch.agg(batch_id, F.min("id"), F.max("id")), progress)

    def start_query(stream):
        started_streams.append(stream)
        return write_batches(stream, table, record_id_range)

    replay(
        spark.range(120).repartition(3),
        "id",
        start_query,
        table.path,
        batches=4,
        restart=True,
    )
    assert len(started_streams) == 2
    assert sorted(table.read().collect()) == [
        (0, 0, 29),
        (1, 30, 59),
        (2, 60, 89),
        (3, 90, 119),
    ]


def test_ingest_processes_only_new_files_after_restart(spark, feed, tmp_path):
    sink = FileSink(spark, f"{tmp_path}/ingested")
    job = partial(start_ingest, sink=sink)
    feed.deliver(job, event(1, 0), event(1, 0), event(2, 0, event_type=None))
    feed.deliver(job)
    feed.deliver(job, event(3, 0, event_time=None))
    feed.deliver(job)
    assert row_multiset(sink.read().select("event_id", "destination")) == {
        (1, "accepted"): 2,
        (2, "quarantine"): 1,
        (3, "quarantine"): 1,
    }


def test_dedup_drops_arbitrarily_late_duplicates(spark, feed, tmp_path):
    job = partial(start_dedup, path=f"{tmp_path}/events")
    first_event = event(1, 0)
    null_time_event = event(2, 0, event_time=None)
    feed.deliver(job, first_event, first_event, null_time_event)
    feed.deliver(job, event(3, 1e6, received_at=timestamp_at_minute(1e6)))
    feed.deliver(job, first_event, null_time_event, event(4, 0))
    result = StoredTable(spark, f"{tmp_path}/events").read()
    assert row_multiset(result.select("event_id")) == Counter([(1,), (2,), (3,), (4,)])


@pytest.mark.parametrize("fails_after_commit", [False, True])
def test_retried_batch_is_committed_exactly_once(
    spark, feed, tmp_path, fails_after_commit
):
    table = StoredTable(spark, f"{tmp_path}/counts")

    def fail_batch(target, batch, progress):
        if fails_after_commit:
            target.append(batch, progress)
        raise RuntimeError("made-up failure")

    def start_query(stream, write):
        return write_batches(
            stream.groupBy("member_id").count(), table, write, "update"
        )

    with pytest.raises(StreamingQueryException):
        feed.deliver(partial(start_query, write=fail_batch), event(1, 0))
    feed.deliver(partial(start_query, write=StoredTable.append), event(2, 0))
    assert row_multiset(table.read()) == Counter([(1, 1), (1, 2)])


def test_update_log_returns_latest_row_per_key(spark, feed, tmp_path):
    update_log = UpdateLog(StoredTable(spark, f"{tmp_path}/log"), ["member_id"])

    def start_query(stream):
        return update_log.start(stream.groupBy("member_id").count())

    feed.deliver(start_query, event(1, 0), event(2, 0, member_id=None))
    feed.deliver(start_query, event(3, 0))
    feed.deliver(start_query, event(4, 0))
    assert row_multiset(update_log.read()) == Counter([(1, 3), (None, 1)])
