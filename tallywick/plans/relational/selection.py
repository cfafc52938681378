"""Single-table transformations: filtering, projection, casting and reshaping."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions import casts
from tallywick.functions.text import empty_to_null
from tallywick.functions.times import start_of_day
from tallywick.plans.shared import gross_price, net_price
from tallywick.sources.tables import read_table

_SIGNUP_FORM_PARSERS = {
    "staff": casts.parse_int,
    "budget": casts.parse_money,
    "founded_on": casts.parse_date,
    "consent": casts.parse_boolean,
}


def scan_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the order key, quantity and ship date of line items shipped in 1997.

    Other columns are pruned. The date filter skips no row groups, because Spark does not push
    TIMESTAMP_NTZ predicates down to Parquet. Data skipping requires a table partitioned or sorted
    by a DATE column.
    """
    shipped = F.col("l_shipdate")
    return (
        read_table(spark, sf_dir, "lineitem")
        .where(
            (shipped >= start_of_day(date(1997, 1, 1)))
            & (shipped < start_of_day(date(1998, 1, 1)))
        )
        .select("l_orderkey", "l_quantity", "l_shipdate")
    )


def project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact net and gross prices per invoice line, treating null discount or tax as 0."""
    return read_table(spark, sf_dir, "invoice_lines").select(
        "invoice_id",
        "line_no",
        F.col("quantity").alias("units"),
        net_price().cast("decimal(38,4)").alias("net_price"),
        gross_price().cast("decimal(38,6)").alias("gross_price"),
    )


def filter_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return non-beta product page views and clicks with a duration of 200 to 5000 ms."""
    return (
        read_table(spark, sf_dir, "activity_log")
        .where(F.col("event_type").isin("view", "click"))
        .where(F.col("duration_ms").between(200, 5000))
        .where(F.col("url").rlike("/product/[0-9]"))
        .where(~F.col("props").like("%beta%"))
        .select("event_id", "event_type", "duration_ms", "url")
    )


def conditional(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each ticket's resolution time bucket, review status and headline.

    The headline is the subject, falling back to the start of the body and then to `(none)`.
    """
    resolution_time = F.col("closed_at") - F.col("opened_at")
    resolution = (
        F.when(F.col("closed_at").isNull(), "open")
        .when(resolution_time < timedelta(0), "invalid")
        .when(resolution_time <= timedelta(days=1), "within_day")
        .when(resolution_time <= timedelta(weeks=1), "within_week")
        .otherwise("slow")
    )
    escalated = F.col("escalated")
    review = (
        F.when(escalated, "escalated")
        .when(~escalated, "handled")
        .otherwise("unreviewed")
    )
    headline = F.coalesce(
        empty_to_null(F.col("subject")),
        empty_to_null(F.substring("body", 1, 40)),
        F.lit("(none)"),
    )
    return read_table(spark, sf_dir, "tickets").select(
        "ticket_id",
        resolution.alias("resolution"),
        review.alias("review"),
        headline.alias("headline"),
        F.nullif("priority", F.lit("normal")).alias("special_priority"),
    )


def cast_values(spark: SparkSession, sf_dir: str, *, strict: bool = False) -> DataFrame:
    """Parse each account's free-text signup fields into numbers, dates and booleans.

    Malformed values become null and are counted in `failed_fields`. If `strict` is set, they fail
    the job instead.
    """
    parsed_cols, failure_flags = [], []
    for name, parse in _SIGNUP_FORM_PARSERS.items():
        raw = F.trim(F.col("signup_form")[name])
        parsed = (
            casts.require_conversion(raw, parse(raw), name) if strict else parse(raw)
        )
        parsed_cols.append(parsed.alias(name))
        failure_flags.append(casts.conversion_failed(raw, F.col(name)).cast("int"))
    return (
        read_table(spark, sf_dir, "accounts")
        .select("account_id", "signup_form", *parsed_cols)
        .withColumn("failed_fields", sum(failure_flags))
        .drop("signup_form")
    )


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate invoice lines on all columns."""
    return read_table(spark, sf_dir, "invoice_lines").distinct()


def unpivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot each invoice line's discount and tax rate into two name-value rows."""
    return read_table(spark, sf_dir, "invoice_lines").unpivot(
        ["invoice_id", "line_no"], ["discount", "tax_rate"], "rate_name", "rate_value"
    )
