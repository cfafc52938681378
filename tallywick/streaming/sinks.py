"""Streaming sinks with exactly-once semantics across failures and restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywick.operators.incremental import MergeOnReadTable
from tallywick.session import session_settings
from tallywick.sources.folders import Folder
from tallywick.sources.stored import Progress, StoredTable

_STATE_SETTINGS = {
    # Keep state on disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost one lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A stream-stream join commits one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Merge sessions before the shuffle to avoid sending all of a hot key's events to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A query copies the session config on startup, so queries must not start concurrently.
_QUERY_START_LOCK = Lock()

BatchWriter = Callable[[StoredTable, DataFrame, Progress], None]


@dataclass(frozen=True)
class FileSink:
    """An append-only Parquet sink under `path` for a stream's finalized rows."""

    spark: SparkSession
    path: str

    def start(
        self, stream: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.path}/rows"
        )
        return _start_query(
            self.spark, writer.partitionBy(list(partition_by)), self.path
        )

    def has_started(self) -> bool:
        return Folder(self.spark, self.path).has("checkpoint")

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all committed batches. `schema` is required for an empty partitioned sink."""
        return self.spark.read.load(f"{self.path}/rows", "parquet", schema)

    def pending(self) -> DataFrame:
        """Read the aggregation groups that have not been emitted yet from the checkpoint.

        Returns the grouping columns and one column named after each aggregate function, such as
        `count` and `sum`. Reading the state does not affect the streaming query.
        """
        state_df = self.spark.read.format("statestore").load(f"{self.path}/checkpoint")
        return state_df.select("key.*", *_value_only_columns(state_df))


def write_batches(
    stream: DataFrame,
    table: StoredTable,
    write: BatchWriter,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write(table, batch_df, progress)` for each micro-batch not yet committed to `table`.

    `write` must update the table in a single commit that includes `progress`, which is used to
    detect and skip already committed batches that Spark retries after a failure.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        target = replace(table, spark=batch_df.sparkSession)
        if batch_id > target.progress().get("batch_id", -1):
            write(target, batch_df, {"batch_id": batch_id})
        else:
            # Stateful operators save their new state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_idempotently)
    return _start_query(table.spark, writer, table.path)


@dataclass(frozen=True)
class UpdateLog:
    """A sink that upserts a stream's latest row for each `key` into a `MergeOnReadTable`."""

    table: StoredTable
    key: Sequence[str]

    def start(self, updates_df: DataFrame) -> StreamingQuery:
        """Start writing a stream, such as an aggregation, in update mode."""
        return write_batches(updates_df, self.table, self.record, "update")

    def record(
        self, table: StoredTable, updates_df: DataFrame, progress: Progress
    ) -> None:
        """Upsert a batch, which must have at most one row per key. Usable as a `BatchWriter`."""
        versioned_df = updates_df.withColumn(
            "batch_id", F.lit(progress["batch_id"]).cast("bigint")
        )
        MergeOnReadTable(table, self.key, ["batch_id"]).upsert(versioned_df, progress)

    def read(self) -> DataFrame:
        return (
            MergeOnReadTable(self.table, self.key, ["batch_id"]).read().drop("batch_id")
        )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str
) -> StreamingQuery:
    with _QUERY_START_LOCK, session_settings(spark, _STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{path}/checkpoint").start()


def _value_only_columns(state_df: DataFrame) -> list[str]:
    key_fields = state_df.schema["key"].dataType.names
    return [
        f"value.{name}"
        for name in state_df.schema["value"].dataType.names
        if name not in key_fields
    ]
