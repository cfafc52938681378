"""Streaming ingestion jobs. Each `start_*` job supports both live streams and replays."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywick.functions.numbers import money_sum_or_zero
from tallywick.operators.incremental import MergeOnReadTable, append_new_rows
from tallywick.operators.ranking import latest_per_key
from tallywick.sources import schemas
from tallywick.sources.scratch import resolve_output_folder
from tallywick.sources.stored import Progress, StoredTable
from tallywick.sources.tables import read_table, require_schema
from tallywick.streaming.replay import replay
from tallywick.streaming.sinks import FileSink, write_batches


def stream_ingest(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the event log file by file across a restart, and summarise the output.

    The summary is grouped by destination and received date.
    """
    events = read_table(spark, sf_dir, "activity_log")
    require_schema(events, "activity_log", schemas.ACTIVITY_LOG)
    sink = FileSink(spark, resolve_output_folder(spark, output_dir, "ingested_events"))
    replay(
        events, "received_at", partial(start_ingest, sink=sink), sink.path, restart=True
    )
    text_chars = F.zeroifnull(F.length("url")) + F.zeroifnull(F.length("props"))
    return (
        sink.read(f"{schemas.ACTIVITY_LOG}, destination STRING")
        .groupBy("destination", F.to_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_count"),
            money_sum_or_zero("amount").alias("amount"),
            F.sum(text_chars).alias("text_chars"),
        )
    )


def stream_dedup(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream the event log into a table, deduplicating events even across a restart."""
    events = read_table(spark, sf_dir, "activity_log").select(
        "event_id",
        "account_id",
        "member_id",
        "event_time",
        "received_at",
        "event_type",
        "amount",
    )
    path = resolve_output_folder(spark, output_dir, "events_once")
    replay(events, "received_at", partial(start_dedup, path=path), path, restart=True)
    return StoredTable(spark, path).read().select(events.columns)


def stream_upsert(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stream of payment messages into a table of each payment's current state.

    Revisions may be duplicated or arrive out of order. The job is restarted during the replay.
    """
    payments = read_table(spark, sf_dir, "payments")
    target = StoredTable(
        spark, resolve_output_folder(spark, output_dir, "payment_states")
    )
    start_query = partial(start_payment_upsert, target=target)
    replay(payments, "received_at", start_query, target.path, restart=True)
    return payment_states(target).read().drop("received_at")


def start_ingest(events: DataFrame, sink: FileSink) -> StreamingQuery:
    """Route each row unchanged to `quarantine` if its event time or type is null, else `accepted`.

    Both are values of the sink's partition column `destination`, so they are committed together.
    """
    is_complete = F.col("event_time").isNotNull() & F.col("event_type").isNotNull()
    destination = F.when(is_complete, "accepted").otherwise("quarantine")
    return sink.start(events.withColumn("destination", destination), ["destination"])


def start_dedup(events: DataFrame, path: str) -> StreamingQuery:
    """Append events to the stored table at `path`, dropping duplicates however late they arrive.

    Deduplicating against the target table avoids keeping every id in a state store indefinitely.
    A duplicate has the same `received_at` as its original, so only that date partition is scanned.
    """

    def append_batch(table: StoredTable, batch: DataFrame, progress: Progress) -> None:
        append_new_rows(table, batch, ["event_id"], progress)

    target = StoredTable(events.sparkSession, path, partition_by="received_date")
    events_with_date = events.withColumn("received_date", F.to_date("received_at"))
    return write_batches(events_with_date, target, append_batch)


def start_payment_upsert(payments: DataFrame, target: StoredTable) -> StreamingQuery:
    """Upsert each payment's highest revision into `target`. Read it with `payment_states`."""

    def upsert_batch(table: StoredTable, batch: DataFrame, progress: Progress) -> None:
        states = payment_states(table)
        states.upsert(latest_per_key(batch, states.key, states.version), progress)

    return write_batches(payments, target, upsert_batch)


def payment_states(table: StoredTable) -> MergeOnReadTable:
    return MergeOnReadTable(table, key=["payment_id"], version=["revision"])
