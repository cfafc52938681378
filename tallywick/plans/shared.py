"""Shared filters and expressions that must stay consistent across jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.numbers import money_sum_or_zero


def events_of_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.where(F.col("event_type") == event_type)


def member_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `member_id` and `event_time`."""
    return events.where(
        F.col("member_id").isNotNull() & F.col("event_time").isNotNull()
    )


def account_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `account_id` and `event_time`."""
    return events.where(
        F.col("account_id").isNotNull() & F.col("event_time").isNotNull()
    )


def spend_per_buyer(events: DataFrame) -> DataFrame:
    """Sum deduplicated purchases into `spend` per `member_id`, net of refunds."""
    return (
        events_of_type(events, "purchase")
        .where(F.col("member_id").isNotNull())
        .select("event_id", "member_id", "amount")
        .distinct()
        .groupBy("member_id")
        .agg(money_sum_or_zero("amount").alias("spend"))
    )


def filter_by_issue_year(invoices: DataFrame, year: int) -> DataFrame:
    return invoices.where(
        F.col("issued_on").between(date(year, 1, 1), date(year, 12, 31))
    )


def exclude_void_invoices(invoices: DataFrame) -> DataFrame:
    """Filter out void invoices, keeping those with a null status."""
    return invoices.where(~F.col("status").eqNullSafe("void"))


def net_price() -> Column:
    """Return the exact discounted price of an invoice line, treating a null discount as 0."""
    # The narrow decimal type keeps later multiplications within 38 digits, above which Spark rounds.
    discount_factor = (1 - F.ifnull("discount", F.expr("0.00"))).cast("decimal(4,2)")
    return F.col("quantity") * F.col("unit_price") * discount_factor


def gross_price() -> Column:
    """Return the exact `net_price` plus tax, treating a null tax rate as 0."""
    return net_price() * (1 + F.ifnull("tax_rate", F.expr("0.00")))


def effective_changes(account_updates: DataFrame) -> DataFrame:
    """Filter heartbeats and other no-op messages out of the CDC feed."""
    return account_updates.where(
        F.col("change_type").isin("insert", "update", "delete")
    )


def account_timeline(
    accounts: DataFrame, account_updates: DataFrame, *columns: str
) -> DataFrame:
    """Return every account version with `changed_at`, `change_id`, `is_deleted` and `columns`.

    Snapshot rows have a null `changed_at`, so they sort before all changes.
    """
    snapshot = accounts.select("account_id", F.lit(False).alias("is_deleted"), *columns)
    is_deleted = F.col("change_type") == "delete"
    changes = effective_changes(account_updates).select(
        "account_id",
        "changed_at",
        "change_id",
        is_deleted.alias("is_deleted"),
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in columns),
    )
    return changes.unionByName(snapshot, allowMissingColumns=True)
