"""A denormalized reporting table with one row per account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.numbers import money_sum
from tallywick.plans.shared import exclude_void_invoices
from tallywick.sources.scratch import resolve_output_folder
from tallywick.sources.stored import publish
from tallywick.sources.tables import read_table


def build_account_overview(
    spark: SparkSession,
    sf_dir: str,
    *,
    report_date: date = date(2025, 12, 31),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the table `account_overview`: members, activity, fees, billing and support per account.

    `monthly_fees` covers subscriptions active on `report_date`; all other metrics are all-time.
    Each table is aggregated to one row per account before joining to avoid fan-out.
    """

    def read_source(name: str) -> DataFrame:
        return read_table(spark, sf_dir, name).where(F.col("account_id").isNotNull())

    ends_on = F.col("ends_on")
    is_active = (F.col("starts_on") <= report_date) & (
        ends_on.isNull() | (ends_on > report_date)
    )
    summaries = [
        read_source("members")
        .groupBy("account_id")
        .agg(F.count("*").alias("member_count")),
        _activity_per_account(read_source("activity_log")),
        read_source("subscriptions")
        .where(is_active & (F.col("monthly_fee") > 0))
        .groupBy("account_id")
        .agg(money_sum("monthly_fee").alias("monthly_fees")),
        exclude_void_invoices(read_source("invoices"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("invoice_count"),
            F.max("issued_on").alias("last_invoice_on"),
        ),
        read_source("tickets")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if(F.col("closed_at").isNull()).alias("open_tickets"),
        ),
    ]
    overview = read_source("accounts").select("account_id")
    for summary in summaries:
        overview = overview.join(summary, "account_id", "left")
    return publish(
        overview.fillna(0), resolve_output_folder(spark, output_dir, "account_overview")
    )


def _activity_per_account(events: DataFrame) -> DataFrame:
    spend = F.when(F.col("event_type") == "purchase", F.col("amount")).alias("spend")
    return (
        events.select("event_id", "account_id", "event_time", spend)
        .distinct()
        .groupBy("account_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(F.to_date("event_time")).alias("active_days"),
            F.max("event_time").alias("last_event_at"),
            money_sum("spend").alias("spend"),
        )
    )
