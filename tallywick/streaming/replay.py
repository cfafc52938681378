"""Replay a stored table through a streaming job for backfills or testing on historical data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywick.session import session_settings
from tallywick.sizing import estimated_bytes, parallelism
from tallywick.sources.folders import Folder
from tallywick.sources.scratch import split_in_one_pass, temporary_folder

_INPUT_BYTES_PER_STATE_PARTITION = 32 * 2**20

StreamJob = Callable[[DataFrame], StreamingQuery]


def replay(
    df: DataFrame,
    arrival_col: str,
    job: StreamJob,
    folder: str,
    *,
    batches: int = 3,
    restart: bool = False,
    emits_on_watermark: bool = False,
) -> None:
    """Feed `df` to `job` as a file stream and block until all rows are processed.

    Rows are split by `arrival_col` into `batches` of roughly equal size. Each batch is a set of
    files under `<folder>/landing` and is processed as one micro-batch. Later calls with the same
    `folder` and job checkpoint deliver only the rows that have arrived since the previous call.

    If `restart` is set, the job is stopped before the last batch and resumed from its checkpoint.
    If `emits_on_watermark` is set, a no-data micro-batch follows each batch so that the job can
    emit the results finalized by the new watermark.
    """
    spark = df.sparkSession
    landing = Folder(spark, f"{folder}/landing")
    landing.create()
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true")
    with temporary_folder(spark, "staged", parent=folder) as staging:
        batch_folders = _stage_batches(
            _undelivered_rows(df, arrival_col, landing), arrival_col, batches, staging
        )
        if not batch_folders and not landing.names():
            # The job needs at least one batch, even an empty one, to create its outputs.
            batch_folders = [f"{staging}/empty"]
            df.limit(0).write.parquet(batch_folders[0])
        for run_folders in (
            (batch_folders[:-1], batch_folders[-1:]) if restart else (batch_folders,)
        ):
            with session_settings(spark, _replay_settings(df, emits_on_watermark)):
                query = job(reader.parquet(landing.path))
            try:
                _deliver_batches(run_folders, landing, query)
            finally:
                query.stop()


def _undelivered_rows(df: DataFrame, arrival_col: str, landing: Folder) -> DataFrame:
    """Return rows after the latest delivered arrival time, plus undelivered rows at that time."""
    if not (delivered_batches := landing.names()):
        return df
    last_batch_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{landing.path}/{delivered_batches[-1]}"
    )
    high_water_mark = last_batch_df.agg(F.max(arrival_col).cast("string")).first()[0]
    if high_water_mark is None:
        return df
    cutoff = F.lit(high_water_mark).cast(df.schema[arrival_col].dataType)
    is_at_cutoff = F.col(arrival_col) == cutoff
    new_at_cutoff_df = df.where(is_at_cutoff).exceptAll(
        last_batch_df.where(is_at_cutoff)
    )
    return df.where(F.col(arrival_col) > cutoff).union(new_at_cutoff_df)


def _stage_batches(
    df: DataFrame, arrival_col: str, batches: int, folder: str
) -> list[str]:
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(arrival_col, quantiles, 1000).cast("array<string>")
    ).first()[0]
    arrival_type = df.schema[arrival_col].dataType
    exceeds_bounds = (
        F.col(arrival_col) > F.lit(bound).cast(arrival_type)
        for bound in upper_bounds or ()
    )
    batch_index = sum(
        (F.zeroifnull(exceeds.cast("int")) for exceeds in exceeds_bounds), F.lit(0)
    )
    return split_in_one_pass(df, batch_index, folder)


def _deliver_batches(
    batch_folders: Sequence[str], landing: Folder, query: StreamingQuery
) -> None:
    query.processAllAvailable()
    for batch_folder in batch_folders:
        landing.move_in(batch_folder, f"batch-{len(landing.names()):09d}")
        query.processAllAvailable()


def _replay_settings(df: DataFrame, emits_on_watermark: bool) -> dict[str, str]:
    spark = df.sparkSession
    partitions_for_size = estimated_bytes(df) // _INPUT_BYTES_PER_STATE_PARTITION
    num_partitions = min(
        parallelism(spark),
        max(spark.sparkContext.defaultParallelism, partitions_for_size),
    )
    return {
        # Spark never coalesces state partitions, and each one commits files in every micro-batch.
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            emits_on_watermark
        ).lower(),
    }
