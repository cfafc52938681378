"""An incrementally maintained daily summary of the event log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.numbers import money_sum_or_zero
from tallywick.functions.times import (
    epoch_micros,
    from_epoch_micros,
    month_start,
    start_of_day,
)
from tallywick.operators.incremental import append_new_rows
from tallywick.sources.scratch import (
    create_scratch_folder,
    split_in_one_pass,
    temporary_folder,
)
from tallywick.sources.stored import StoredTable
from tallywick.sources.tables import read_table


def refresh_daily_activity(
    spark: SparkSession,
    sf_dir: str,
    *,
    cuts: Sequence[date] = (date(2025, 11, 1), date(2025, 12, 1)),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate event counts, distinct members and amounts by day and event type.

    The log is loaded in batches, split on `received_at` at the dates in `cuts`. A rerun loads the
    events received since the last completed load.
    """
    activity = DailyActivity(spark, output_dir or create_scratch_folder(spark, "daily"))
    activity.refresh(read_table(spark, sf_dir, "activity_log"), cuts)
    return activity.summary.read()


class DailyActivity:
    """Manages the daily summary, source event and quarantine tables under `folder`.

    Distinct member counts are not additive, so events are stored partitioned by date. Each load
    recomputes only the dates it has events for, including late-arriving events.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.events = StoredTable(spark, f"{folder}/daily_events", "event_date")
        self.summary = StoredTable(spark, f"{folder}/daily_activity", "event_date")
        self.quarantine = StoredTable(
            spark, f"{folder}/untimed_events", "received_month"
        )

    def loaded_through(self) -> int | None:
        """Return the high-water mark: the latest committed `received_at`, in epoch microseconds."""
        return self.summary.progress().get("loaded_through")

    def refresh(self, events: DataFrame, cuts: Sequence[date]) -> None:
        """Scan `events` once for new rows, and load them in batches split at the dates in `cuts`.

        The high-water mark is inclusive, since more events may have arrived with that timestamp.
        """
        spark = events.sparkSession
        received_at = F.col("received_at")
        if (high_water_mark := self.loaded_through()) is not None:
            events = events.where(
                received_at >= from_epoch_micros(F.lit(high_water_mark))
            )
        batch_index = sum(
            ((received_at >= start_of_day(cutoff)).cast("int") for cutoff in cuts),
            F.lit(0),
        )
        with temporary_folder(spark, "loads") as staging_dir:
            for batch_dir in split_in_one_pass(events, batch_index, staging_dir):
                self.load(spark.read.schema(events.schema).parquet(batch_dir))
        if not self.summary.exists():
            self.load(events.limit(0))

    def load(self, events: DataFrame) -> None:
        """Load one batch of events, which may overlap with earlier batches.

        The high-water mark is committed atomically with the summary. The preceding steps are
        idempotent appends, so an interrupted load can safely be retried.
        """
        high_water_mark = F.greatest(
            epoch_micros(F.max("received_at")), F.lit(self.loaded_through())
        )
        has_time = F.col("event_time").isNotNull()
        invalid_events = events.where(~has_time).withColumn(
            "received_month", month_start("received_at")
        )
        valid_events = (
            events.where(has_time)
            .withColumn("event_date", F.to_date("event_time"))
            .select("event_date", "event_id", "event_type", "member_id", "amount")
        )
        append_new_rows(self.quarantine, invalid_events, ["event_id"])
        affected_dates = append_new_rows(self.events, valid_events, ["event_id"])
        daily_totals = (
            self.events.read(affected_dates)
            .groupBy("event_date", "event_type")
            .agg(
                F.count("*").alias("event_count"),
                F.count_distinct("member_id").alias("member_count"),
                money_sum_or_zero("amount").alias("amount"),
            )
        )
        progress = {"loaded_through": events.agg(high_water_mark).first()[0]}
        self.summary.replace_partitions(daily_totals, progress)
