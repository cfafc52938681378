"""Member journeys: sessionization, page transitions and the purchase funnel."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.numbers import money_sum_or_zero
from tallywick.functions.urls import has_origin, url_route
from tallywick.operators.joins import lookup
from tallywick.operators.measures import next_value
from tallywick.operators.sequences import funnel_progress, with_session_no
from tallywick.operators.windows import order_groups
from tallywick.plans.shared import member_events
from tallywick.sources.scratch import materialize
from tallywick.sources.tables import read_table

# Maps each event type, in funnel order, to the column that counts the members reaching that step.
FUNNEL_STEPS = {
    "view": "viewed",
    "click": "clicked",
    "cart": "carted",
    "purchase": "purchased",
}


def sessionize_visits(
    spark: SparkSession, sf_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each member's events into visits, with entry page, exit page and spend.

    A visit ends after more than `gap_minutes` of inactivity. Events are deduplicated.
    """
    events = member_events(read_table(spark, sf_dir, "activity_log")).select(
        "member_id",
        "event_time",
        "event_id",
        "url",
        F.when(F.col("event_type") == "purchase", F.col("amount")).alias("spend"),
    )
    session_gap = timedelta(minutes=gap_minutes)
    sort_key = F.struct("event_time", "event_id")
    return (
        with_session_no(events, ["member_id"], "event_time", "event_id", session_gap)
        .groupBy("member_id", F.col("session_no").cast("int").alias("visit_no"))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.min_by("url", sort_key).alias("entry_url"),
            F.max_by("url", sort_key).alias("exit_url"),
            F.count("*").alias("event_count"),
            money_sum_or_zero("spend").alias("spend"),
        )
    )


def page_transitions(
    spark: SparkSession, sf_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Compute route-to-route transition counts and their share of the source route's events.

    A route is a URL's path with its numbers masked. A null `to_route` means that no event followed
    within `gap_minutes`. Events without a valid URL are skipped, and duplicates are dropped.
    """
    order_cols = ["event_time", "event_id"]
    page_events = (
        member_events(read_table(spark, sf_dir, "activity_log"))
        .where(has_origin(F.col("url")))
        .select("member_id", *order_cols, url_route(F.col("url")).alias("from_route"))
    )
    within_gap = F.col("next.event_time") - F.col("event_time") <= timedelta(
        minutes=gap_minutes
    )
    transitions = materialize(
        order_groups(page_events, ["member_id"], order_cols, drop_copies=True)
        .with_measures(next=next_value(F.struct("event_time", "from_route")))
        .to_frame()
        .groupBy(
            "from_route", F.when(within_gap, F.col("next.from_route")).alias("to_route")
        )
        .agg(F.count("*").alias("transition_count"))
    )
    totals = transitions.groupBy("from_route").agg(
        F.sum("transition_count").alias("from_count")
    )
    return (
        lookup(transitions, totals, ["from_route"])
        .withColumn("share", F.col("transition_count") / F.col("from_count"))
        .drop("from_count")
    )


def funnel_conversion(
    spark: SparkSession, sf_dir: str, *, within_days: int = 7
) -> DataFrame:
    """Count members reaching each funnel step (view, click, cart, purchase) per sign-up channel.

    The steps must occur in that order, within `within_days` of the member's first view.
    """
    progress = funnel_progress(
        member_events(read_table(spark, sf_dir, "activity_log")),
        by=["member_id"],
        time="event_time",
        kind="event_type",
        steps=list(FUNNEL_STEPS),
        within=timedelta(days=within_days),
    )
    step_counts = [
        F.count_if(F.col("step_no") == step_no).alias(name)
        for step_no, name in enumerate(FUNNEL_STEPS.values(), start=1)
    ]
    return (
        progress.join(read_table(spark, sf_dir, "members"), "member_id")
        .groupBy("channel")
        .agg(*step_counts)
        .withColumn("conversion", F.col("purchased") / F.col("viewed"))
    )
