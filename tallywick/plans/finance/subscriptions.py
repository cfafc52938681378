"""Recurring revenue, coverage and churn, derived from subscription start and end dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywick.functions.numbers import MONEY
from tallywick.functions.times import month_start
from tallywick.operators.calendar import fill_calendar
from tallywick.operators.intervals import merge_periods
from tallywick.operators.joins import lookup
from tallywick.sources.tables import read_table

_MOVEMENT_TYPES = ("gained", "expanded", "contracted", "lost")


def recurring_revenue_movements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split monthly recurring revenue (MRR) changes into gained, expanded, contracted and lost.

    An account's MRR is the sum of the subscription fees active on the last day of the month.
    The report covers every month from the earliest to the latest subscription start date.
    """
    subscriptions = read_table(spark, sf_dir, "subscriptions")
    first_month, last_month = (
        subscriptions.agg(month_start(agg_fn("starts_on"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    movements = _monthly_movements(_revenue_changes(subscriptions))
    net_change = (
        F.col("gained") + F.col("expanded") - F.col("contracted") - F.col("lost")
    )
    # An unpartitioned window is safe here: there is only one row per month.
    cumulative_window = Window.orderBy("month_start")
    return (
        fill_calendar(movements, [], "month_start", first_month, last_month, "MONTH")
        .fillna(0)
        .withColumn("closing", F.sum(net_change).over(cumulative_window))
        .withColumn("opening", F.col("closing") - net_change)
        .select(
            "month_start",
            *(
                F.col(name).cast(MONEY)
                for name in ("opening", *_MOVEMENT_TYPES, "closing")
            ),
            F.sum("new_payers").over(cumulative_window).alias("paying_accounts"),
        )
    )


def subscription_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each account's subscriptions into continuous periods, with the gaps between them."""
    subscriptions = read_table(spark, sf_dir, "subscriptions")
    merged_periods = merge_periods(
        subscriptions, ["account_id"], "starts_on", "ends_on"
    )
    return merged_periods.withColumnRenamed("period_count", "subscription_count")


def subscription_survival(
    spark: SparkSession,
    sf_dir: str,
    *,
    as_of: date = date(2025, 12, 31),
    period_days: int = 30
) -> DataFrame:
    """Estimate the subscription survival rate per product category and period.

    The Kaplan-Meier estimate is computed daily and reported at the end of each period. Periods are
    zero-based, and a subscription lasting exactly `period_days` days counts as `ended` in period 0.
    Subscriptions still active on `as_of` are right-censored: they are at risk only for the days
    they are known to have survived. `at_risk` is the count on the period's first day. Every period
    reached by a subscription in the category gets a row. Subscriptions with no observed days are
    excluded.
    """
    day = F.col("day")
    at_risk = F.col("at_risk")
    ended = F.col("ended")
    lifetimes = read_table(spark, sf_dir, "subscriptions").select(
        "product_id",
        F.datediff(F.least("ends_on", F.lit(as_of)), "starts_on").alias("day"),
        (F.col("ends_on") <= as_of).alias("has_ended"),
    )
    categories = read_table(spark, sf_dir, "products").select("product_id", "category")
    # These window partitions stay small: one row per distinct duration in days.
    day_asc_window = Window.partitionBy("category").orderBy(day)
    day_desc_window = Window.partitionBy("category").orderBy(day.desc())
    daily_counts = (
        lookup(lifetimes.where(day > 0), categories, ["product_id"])
        .groupBy("category", day)
        .agg(F.count("*").alias("last_seen"), F.count_if("has_ended").alias("ended"))
        .withColumn("at_risk", F.sum("last_seen").over(day_desc_window))
        .withColumn("own_period", ((day - 1) / period_days).cast("int"))
        .withColumn(
            "first_unlisted", F.lag("own_period", default=-1).over(day_asc_window) + 1
        )
    )
    # Each row also fills the preceding periods in which no subscription ended or was censored.
    periods = F.sequence(F.least("first_unlisted", "own_period"), "own_period")
    cumulative_window = Window.partitionBy("category").orderBy("period_no")
    return (
        daily_counts.withColumn("period_no", F.explode(periods))
        .withColumn(
            "ended",
            F.when(F.col("period_no") == F.col("own_period"), ended).otherwise(0),
        )
        .groupBy("category", "period_no")
        .agg(
            F.max(at_risk).alias("at_risk"),
            F.sum(ended).alias("ended"),
            F.product(1 - ended / at_risk).alias("survival"),
        )
        .withColumn("survival", F.product("survival").over(cumulative_window))
    )


def _revenue_changes(subscriptions: DataFrame) -> DataFrame:
    """Compute each account's MRR `before` and `after` every month in which a fee starts or ends.

    Uses start and end deltas to avoid exploding subscriptions into one row per active month.
    """
    starts = month_start("starts_on")
    ends = month_start("ends_on")
    fee = F.col("monthly_fee")
    has_revenue = (fee > 0) & (ends.isNull() | (ends > starts))
    # Keep subscriptions without revenue as zero deltas: their start dates still extend the report.
    mrr_delta = F.when(has_revenue, fee).otherwise(0)
    deltas = F.stack(F.lit(2), starts, mrr_delta, F.when(has_revenue, ends), -mrr_delta)
    revenue = F.sum("change").over(
        Window.partitionBy("account_id").orderBy("month_start")
    )
    return (
        subscriptions.select("account_id", deltas.alias("month_start", "change"))
        .where(F.col("month_start").isNotNull())
        .groupBy("account_id", "month_start")
        .agg(F.sum("change").alias("change"))
        .withColumn("after", revenue)
        .withColumn("before", F.col("after") - F.col("change"))
    )


def _monthly_movements(changes: DataFrame) -> DataFrame:
    before, after = F.col("before"), F.col("after")
    movement = (
        F.when(before == 0, "gained")
        .when(after == 0, "lost")
        .when(after > before, "expanded")
        .otherwise("contracted")
    )
    return changes.groupBy("month_start").agg(
        *(
            F.sum(F.when(movement == name, F.abs("change"))).alias(name)
            for name in _MOVEMENT_TYPES
        ),
        (F.count_if(after > 0) - F.count_if(before > 0)).alias("new_payers"),
    )
