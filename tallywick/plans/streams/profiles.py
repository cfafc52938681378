"""Member profiles maintained by stateful aggregation of the event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywick.functions.numbers import money_sum_or_zero
from tallywick.plans.shared import member_events
from tallywick.sources.scratch import resolve_output_folder
from tallywick.sources.stored import StoredTable
from tallywick.sources.tables import read_table
from tallywick.streaming.replay import replay
from tallywick.streaming.state import KeyedState


def stream_stateful(
    spark: SparkSession,
    sf_dir: str,
    *,
    quiet_days: int = 14,
    output_dir: str | None = None
) -> DataFrame:
    """Maintain a running profile per member, marked dormant after `quiet_days` of inactivity.

    Totals are preserved when a member becomes active again. The job is restarted during the replay.
    """
    events = read_table(spark, sf_dir, "activity_log").select(
        "event_id", "member_id", "event_time", "received_at", "event_type", "amount"
    )
    profiles = KeyedState(
        StoredTable(spark, resolve_output_folder(spark, output_dir, "member_profiles")),
        key=["member_id"],
        last_seen="last_seen",
        timeout=timedelta(days=quiet_days),
    )

    def start_query(stream: DataFrame) -> StreamingQuery:
        return profiles.start(member_events(stream), update_profile)

    replay(events, "received_at", start_query, profiles.table.path, restart=True)
    return profiles.read()


def update_profile(events_by_member: GroupedData) -> DataFrame:
    """Aggregate each member's events into a profile. The result is independent of arrival order."""
    return events_by_member.agg(
        F.count("*").alias("row_count"),
        money_sum_or_zero("amount").alias("amount"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.max_by("event_type", F.struct("event_time", "event_id")).alias("last_type"),
    )
