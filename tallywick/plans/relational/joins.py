"""Join jobs: inner, outer, semi, anti, inequality, interval and as-of."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.numbers import money_sum
from tallywick.operators.asof import asof_join
from tallywick.operators.intervals import summarize_trailing
from tallywick.operators.joins import join_null_safe, lookup
from tallywick.operators.thresholds import count_at_most
from tallywick.plans.shared import events_of_type, filter_by_issue_year, member_events
from tallywick.sources.tables import read_table


def join_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich events with account plan, country and product category, dropping unmatched events."""
    events = (
        read_table(spark, sf_dir, "activity_log")
        .select("event_id", "account_id", "product_id", "amount")
        .where(F.col("account_id").isNotNull() & F.col("product_id").isNotNull())
    )
    accounts = read_table(spark, sf_dir, "accounts").select(
        "account_id", "plan_code", "country"
    )
    products = read_table(spark, sf_dir, "products").select("product_id", "category")
    with_account = lookup(events, accounts, ["account_id"], "inner")
    joined = lookup(
        with_account, products, ["product_id"], "inner", distributed_like=events
    )
    return joined.select(*events.columns, "plan_code", "country", "category")


def join_outer(spark: SparkSession, sf_dir: str, *, how: str = "full") -> DataFrame:
    """Compare 2024 and 2025 billing per account and currency with a null-safe outer join.

    Set `how` to `left` to keep unmatched rows from 2024 only, or to `right` for 2025 only.
    """
    invoices = read_table(spark, sf_dir, "invoices")
    join_keys = ["account_id", "currency"]

    def aggregate_billing(year: int) -> DataFrame:
        return (
            filter_by_issue_year(invoices, year)
            .groupBy(*join_keys)
            .agg(
                F.count("*").alias(f"invoices_{year}"),
                money_sum("total").alias(f"billed_{year}"),
            )
        )

    presence = (
        F.when(F.col("invoices_2025").isNull(), "only_2024")
        .when(F.col("invoices_2024").isNull(), "only_2025")
        .otherwise("both")
    )
    measures = ["invoices_2024", "invoices_2025", "billed_2024", "billed_2025"]
    joined = join_null_safe(
        aggregate_billing(2024), aggregate_billing(2025), join_keys, how
    )
    return joined.select(*join_keys, *measures, presence.alias("presence"))


def join_semi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return members with at least one purchase."""
    purchases = events_of_type(read_table(spark, sf_dir, "activity_log"), "purchase")
    buyers = purchases.select("member_id").distinct()
    members = read_table(spark, sf_dir, "members").select(
        "member_id", "account_id", "channel"
    )
    return members.join(buyers, "member_id", "left_semi")


def join_anti(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invoices with no payment attempts."""
    attempted_invoice_ids = (
        read_table(spark, sf_dir, "payments").select("invoice_id").distinct()
    )
    return (
        read_table(spark, sf_dir, "invoices")
        .join(attempted_invoice_ids, "invoice_id", "left_anti")
        .select("invoice_id", "account_id", "status", "currency", "total")
    )


def join_cross(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the products priced at or below the account balance, per account and category.

    `highest_price` is the maximum list price among those products.
    """
    accounts = read_table(spark, sf_dir, "accounts").select("account_id", "balance")
    products = read_table(spark, sf_dir, "products").where(
        F.col("category").isNotNull()
    )
    return count_at_most(
        accounts, "balance", products, "category", "list_price"
    ).select(
        "account_id",
        "category",
        F.col("item_count").alias("affordable_count"),
        F.col("greatest_value").alias("highest_price"),
    )


def join_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the member's clicks in the six-hour lookback window of each purchase.

    Returns the click count, the distinct product count and the time of the first click.
    """
    events = member_events(read_table(spark, sf_dir, "activity_log"))
    return summarize_trailing(
        probes=events_of_type(events, "purchase"),
        events=events_of_type(events, "click"),
        by=["member_id"],
        time="event_time",
        row_id="event_id",
        value="product_id",
        span=timedelta(hours=6),
    ).select(
        F.col("event_id").alias("purchase_id"),
        "member_id",
        F.col("event_time").alias("purchased_at"),
        F.col("match_count").alias("click_count"),
        F.col("distinct_count").alias("product_count"),
        F.col("first_match_at").alias("first_click_at"),
    )


def join_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each purchase to the member's latest view in a 24-hour lookback window, if any."""
    events = member_events(read_table(spark, sf_dir, "activity_log"))
    purchases = events_of_type(events, "purchase").select(
        F.col("event_id").alias("purchase_id"),
        "member_id",
        F.col("event_time").alias("purchased_at"),
    )
    views = events_of_type(events, "view").select(
        "member_id",
        F.col("event_id").alias("view_id"),
        F.col("event_time").alias("viewed_at"),
        F.col("product_id").alias("viewed_product_id"),
    )
    return asof_join(
        purchases,
        views,
        by=["member_id"],
        left_order=["purchased_at", "purchase_id"],
        right_order=["viewed_at", "view_id"],
        tolerance=timedelta(hours=24),
    )
