"""Billing reports: receivables aging, invoice reconciliation and trend forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.numbers import MONEY, money_sum
from tallywick.functions.times import month_number
from tallywick.operators.joins import lookup
from tallywick.operators.ranking import latest_per_key
from tallywick.operators.trends import fit_trends
from tallywick.plans.shared import gross_price, exclude_void_invoices
from tallywick.sources.scratch import materialize, create_scratch_folder
from tallywick.sources.stored import publish
from tallywick.sources.tables import read_table


def receivables_aging(
    spark: SparkSession,
    sf_dir: str,
    *,
    report_date: date = date(2025, 12, 31),
    output_dir: str | None = None,
) -> DataFrame:
    """Return invoices with a non-zero outstanding balance, bucketed by days overdue.

    A payment counts only if its latest revision is settled. Settled payments with no matching
    invoice are written to the `unmatched_payments` table. Void invoices are excluded.
    """
    invoices = read_table(spark, sf_dir, "invoices")
    latest = latest_per_key(
        read_table(spark, sf_dir, "payments"), ["payment_id"], ["revision"]
    )
    settled = materialize(latest.where(F.col("status") == "settled"))
    unmatched = lookup(
        settled, invoices.select("invoice_id"), ["invoice_id"], "left_anti"
    )
    output_dir = output_dir or create_scratch_folder(spark, "receivables")
    publish(unmatched.select(settled.columns), f"{output_dir}/unmatched_payments")

    paid_totals = settled.groupBy("invoice_id").agg(money_sum("amount").alias("paid"))
    outstanding = F.col("outstanding")
    days_overdue = F.col("days_overdue")
    age_band = (
        F.when(outstanding < 0, "credit")
        .when(days_overdue <= 0, "not_due")
        .when(days_overdue <= 30, "1_30")
        .when(days_overdue <= 90, "31_90")
        .otherwise("over_90")
    )
    return (
        exclude_void_invoices(invoices)
        .join(paid_totals, "invoice_id", "left")
        .select(
            "invoice_id",
            "account_id",
            "currency",
            F.zeroifnull("paid").alias("paid"),
            (F.col("total") - F.zeroifnull("paid")).cast(MONEY).alias("outstanding"),
            F.datediff(F.lit(report_date), F.coalesce("due_on", "issued_on")).alias(
                "days_overdue"
            ),
        )
        .where(outstanding != 0)
        .withColumn("age_band", age_band)
    )


def reconcile_invoice_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invoices whose total does not reconcile with their line items.

    `finding` is the first that applies: `no_lines`, `no_total`, `unpriced_lines`, `overbilled` or
    `underbilled`. The last two allow a rounding tolerance of one cent per line. Lines are
    deduplicated, and void invoices are excluded.
    """
    line_totals = (
        read_table(spark, sf_dir, "invoice_lines")
        .distinct()
        .withColumn("gross", gross_price())
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("gross").alias("priced_lines"),
            money_sum("gross").alias("lines_total"),
        )
    )
    line_count = F.col("line_count")
    diff_cents = (F.col("total") - F.col("lines_total")) * 100
    finding = (
        F.when(line_count == 0, "no_lines")
        .when(F.col("total").isNull(), "no_total")
        .when(F.col("priced_lines") < line_count, "unpriced_lines")
        .when(diff_cents > line_count, "overbilled")
        .when(diff_cents < -line_count, "underbilled")
    )
    return (
        exclude_void_invoices(read_table(spark, sf_dir, "invoices"))
        .select("invoice_id", "account_id", "currency", "total")
        .join(line_totals, "invoice_id", "left")
        .fillna({"line_count": 0})
        .withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .drop("priced_lines")
    )


def billing_trend_forecast(
    spark: SparkSession, sf_dir: str, *, min_months: int = 6
) -> DataFrame:
    """Fit a linear trend to monthly billing per account and currency, and forecast the next month.

    Each series runs from its first invoice through the latest billed month across all accounts,
    and must span at least `min_months`. Months without invoices count as 0, and void invoices are
    excluded.
    """
    group_keys = ["account_id", "currency"]
    billing = (
        exclude_void_invoices(read_table(spark, sf_dir, "invoices"))
        .select(*group_keys, month_number("issued_on").alias("month"), "total")
        .dropna()
    )
    return (
        fit_trends(billing, group_keys, "month", "total")
        .where(F.col("period_count") >= min_months)
        .withColumnRenamed("period_count", "month_count")
    )
