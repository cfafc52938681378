"""A manually driven, file-based event source for streaming tests."""

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tallywick.sources.schemas import ACTIVITY_LOG
from tallywick.streaming.replay import StreamJob

START = datetime(2025, 3, 9)


def timestamp_at_minute(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def event(event_id: int, at_minute: float, **values: object) -> dict[str, object]:
    defaults = {
        "member_id": 1,
        "received_at": START,
        "event_type": "view",
        "product_id": 1,
    }
    return {
        "event_id": event_id,
        "event_time": timestamp_at_minute(at_minute),
        **defaults,
        **values,
    }


class Feed:
    def __init__(self, spark: SparkSession, landing_dir: Path):
        self.spark, self.folder = spark, landing_dir
        landing_dir.mkdir()

    def deliver(self, job: StreamJob, *events: dict[str, object]) -> None:
        """Append `events`, run `job` on all available input and stop it. Each call is a restart."""
        if events:
            df = self.spark.createDataFrame(events, ACTIVITY_LOG)
            df.coalesce(1).write.mode("append").parquet(str(self.folder))
        query = job(
            self.spark.readStream.schema(ACTIVITY_LOG).parquet(str(self.folder))
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
