"""Event-time windows over the event log. Each `start_*` job also runs on a live stream.

Hourly totals and the monitor keep one small state row per window, so by default they never evict
state and accept arbitrarily late rows. Sessions keep state per member, so they store late events
separately instead.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywick.functions.numbers import MONEY, money_sum_or_zero
from tallywick.plans.shared import member_events
from tallywick.sources.scratch import resolve_output_folder
from tallywick.sources.stored import StoredTable
from tallywick.sources.tables import read_table
from tallywick.streaming.clock import ArrivalTolerance, to_watermark_time
from tallywick.streaming.replay import replay
from tallywick.streaming.sinks import FileSink, UpdateLog
from tallywick.streaming.windows import (
    aggregate_sessions,
    aggregate_windows,
    window_bounds,
)

HOURLY_KEY = ("window_start", "event_type")
MONITOR_KEY = ("window_start",)

_SESSION_GAP = "6 hours"
_SESSION_SINK_SCHEMA = f"""
    member_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, row_count BIGINT,
    amount {MONEY}, kind STRING
"""


def stream_tumbling(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain event counts and amounts per event type in one-hour tumbling windows."""
    events = _read_event_columns(spark, sf_dir, "event_type", "amount")
    target = StoredTable(
        spark, resolve_output_folder(spark, output_dir, "hourly_totals")
    )
    replay(
        events, "received_at", partial(start_hourly_totals, target=target), target.path
    )
    return UpdateLog(target, HOURLY_KEY).read()


def stream_sliding(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track traffic, errors and mean response time in six-hour windows with a two-hour slide."""
    events = _read_event_columns(spark, sf_dir, "event_type", "duration_ms")
    target = StoredTable(spark, resolve_output_folder(spark, output_dir, "monitor"))
    replay(events, "received_at", partial(start_monitor, target=target), target.path)
    return UpdateLog(target, MONITOR_KEY).read()


def stream_session(
    spark: SparkSession,
    sf_dir: str,
    *,
    wait_hours: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionise each member's events, closing a session after more than six hours of inactivity.

    A session is appended, and its state evicted, once events arriving up to `wait_hours` late can
    no longer extend it. Events that arrive later than that are merged in at read time.
    """
    events = _read_event_columns(spark, sf_dir, "member_id", "amount")
    sink = FileSink(spark, resolve_output_folder(spark, output_dir, "sessions"))
    tolerance = ArrivalTolerance(late=timedelta(hours=wait_hours))
    start_query = partial(start_sessions, sink=sink, punctuality=tolerance)
    replay(events, "received_at", start_query, sink.path, emits_on_watermark=True)
    return read_sessions(sink)


def stream_watermark(
    spark: SparkSession,
    sf_dir: str,
    *,
    wait_minutes: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Count events per ten-minute window, emitting each count once after the watermark passes.

    Windows that are still open when the log ends are read from the state store.
    """
    sink = FileSink(spark, resolve_output_folder(spark, output_dir, "final_counts"))
    start_query = partial(
        start_final_counts, sink=sink, delay=timedelta(minutes=wait_minutes)
    )
    replay(
        _read_event_columns(spark, sf_dir),
        "received_at",
        start_query,
        sink.path,
        emits_on_watermark=True,
    )
    open_windows = sink.pending().select(
        *window_bounds("window", "window"), F.col("count").alias("row_count")
    )
    return sink.read().unionByName(open_windows)


def start_hourly_totals(
    events: DataFrame, target: StoredTable, delay: timedelta | None = None
) -> StreamingQuery:
    """Maintain hourly totals in `target`, an `UpdateLog` keyed by `HOURLY_KEY`."""
    measures = [
        F.count("*").alias("row_count"),
        money_sum_or_zero("amount").alias("amount"),
    ]
    totals = aggregate_windows(
        events, "event_time", measures, size="1 hour", by=["event_type"], delay=delay
    )
    return UpdateLog(target, HOURLY_KEY).start(totals)


def start_monitor(
    events: DataFrame, target: StoredTable, delay: timedelta | None = None
) -> StreamingQuery:
    """Maintain six-hour window metrics in `target`, an `UpdateLog` keyed by `MONITOR_KEY`."""
    measures = [
        F.count("*").alias("row_count"),
        F.count_if(F.col("event_type") == "error").alias("error_count"),
        F.avg("duration_ms").alias("mean_ms"),
    ]
    totals = aggregate_windows(
        events, "event_time", measures, size="6 hours", slide="2 hours", delay=delay
    )
    return UpdateLog(target, MONITOR_KEY).start(totals)


def start_sessions(
    events: DataFrame,
    sink: FileSink,
    punctuality: ArrivalTolerance = ArrivalTolerance(),
) -> StreamingQuery:
    """Append sessions of on-time events with `kind` "closed", and other events as "straggler"."""
    valid_events = member_events(events)
    is_on_time = punctuality.holds("event_time", "received_at")
    closed_sessions = aggregate_sessions(
        valid_events.where(is_on_time),
        "event_time",
        [F.count("*").alias("row_count"), money_sum_or_zero("amount").alias("amount")],
        by=["member_id"],
        gap=_SESSION_GAP,
        delay=punctuality.delay,
    )
    late_events = valid_events.where(~is_on_time).select(
        "member_id",
        F.col("event_time").alias("session_start"),
        (F.col("event_time") + F.expr(f"INTERVAL {_SESSION_GAP}")).alias("session_end"),
        F.lit(1).alias("row_count"),
        "amount",
        F.lit("straggler").alias("kind"),
    )
    return sink.start(
        closed_sessions.withColumn("kind", F.lit("closed")).unionByName(late_events),
        ["kind"],
    )


def read_sessions(sink: FileSink) -> DataFrame:
    """Read closed and open sessions, merging in late events that may extend or connect them."""
    sink_rows = sink.read(_SESSION_SINK_SCHEMA)
    start = F.col("session_start")
    end = F.col("session_end")
    measures = [
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        F.sum("row_count").alias("row_count"),
        money_sum_or_zero("amount").alias("amount"),
    ]
    open_sessions = sink.pending().select(
        "member_id", *window_bounds("session_window", "session"), "count", "sum"
    )
    # Events within one gap share a session, so pre-aggregate to one row per member and gap window.
    late_sessions = (
        sink_rows.where(F.col("kind") == "straggler")
        .groupBy("member_id", F.window(to_watermark_time(start), _SESSION_GAP))
        .agg(*measures)
        .drop("window")
    )
    partial_sessions = (
        sink_rows.where(F.col("kind") == "closed")
        .drop("kind")
        .union(open_sessions)
        .union(late_sessions)
    )
    member_window = Window.partitionBy("member_id").orderBy(start)
    is_new_session = start > F.max(end).over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn("follows_gap", is_new_session)
        .withColumn("session_no", F.count_if("follows_gap").over(member_window))
        .groupBy("member_id", "session_no")
        .agg(*measures)
        .drop("session_no")
    )


def start_final_counts(
    events: DataFrame, sink: FileSink, delay: timedelta
) -> StreamingQuery:
    """Append each ten-minute window's count once, `delay` after it ends. Later rows are dropped."""
    measures = [F.count("*").alias("row_count")]
    totals = aggregate_windows(
        events, "event_time", measures, size="10 minutes", delay=delay
    )
    return sink.start(totals)


def _read_event_columns(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, sf_dir, "activity_log").select(
        "received_at", "event_time", *columns
    )
