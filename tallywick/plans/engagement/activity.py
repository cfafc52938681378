"""Activity metrics by sign-up cohort, calendar day and plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.numbers import money_sum_or_zero
from tallywick.functions.times import week_start
from tallywick.operators.asof import asof_join
from tallywick.operators.calendar import rolling_distinct
from tallywick.plans.shared import account_events, account_timeline, member_events
from tallywick.sources.tables import read_table


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention for each weekly sign-up cohort, from the sign-up week onward."""
    cohorts = read_table(spark, sf_dir, "members").select(
        "member_id", week_start("signed_up_at").alias("cohort_week")
    )
    # Deduplicate to one row per member and week first, so heavy users cannot skew the join.
    active_counts = (
        member_events(read_table(spark, sf_dir, "activity_log"))
        .select("member_id", week_start("event_time").alias("week"))
        .distinct()
        .join(cohorts, "member_id")
        .where(F.col("week") >= F.col("cohort_week"))
        .withColumn("week_no", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_no")
        .agg(F.count("*").alias("active_members"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    return (
        active_counts.join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_no", "cohort_size", "active_members")
        .withColumn("retention", F.col("active_members") / F.col("cohort_size"))
    )


def rolling_active_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active member counts for every calendar day."""
    activity = member_events(read_table(spark, sf_dir, "activity_log")).withColumn(
        "activity_date", F.to_date("event_time")
    )
    window_days = {"active_1d": 1, "active_7d": 7, "active_28d": 28}
    active_counts = rolling_distinct(
        activity, "member_id", "activity_date", window_days
    )
    return active_counts.withColumn(
        "stickiness", F.try_divide("active_1d", "active_28d")
    )


def activity_by_plan_at_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily activity by each account's plan as of the event time.

    `account_state` is `active`, `deleted`, or `unknown` if the account appears in neither the
    snapshot nor any change up to that time. Events are deduplicated.
    """
    events = account_events(read_table(spark, sf_dir, "activity_log")).select(
        "account_id", "event_time", "event_id", "amount"
    )
    plan_history = account_timeline(
        read_table(spark, sf_dir, "accounts"),
        read_table(spark, sf_dir, "account_updates"),
        "plan_code",
    )
    events_with_plan = asof_join(
        events,
        plan_history,
        ["account_id"],
        ["event_time", "event_id"],
        ["changed_at", "change_id"],
    )
    is_deleted = F.col("is_deleted")
    state = (
        F.when(is_deleted, "deleted").when(~is_deleted, "active").otherwise("unknown")
    )
    return events_with_plan.groupBy(
        F.to_date("event_time").alias("event_date"),
        state.alias("account_state"),
        "plan_code",
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("account_id").alias("account_count"),
        money_sum_or_zero("amount").alias("amount"),
    )
