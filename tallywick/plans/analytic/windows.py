"""Window functions, pagination and top-k queries. No group has to fit in a single task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallywick.functions.numbers import MONEY
from tallywick.functions.times import micros_between
from tallywick.operators.intervals import with_trailing_sums
from tallywick.operators.measures import running_sum
from tallywick.operators.ranking import get_page, top_k, with_distribution, with_ranks
from tallywick.operators.slicing import descending
from tallywick.operators.windows import frame_rows
from tallywick.plans.shared import account_events, events_of_type, member_events
from tallywick.sources.tables import read_table


def window_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each invoice's row number, rank and dense rank per currency, by descending total."""
    invoices = read_table(spark, sf_dir, "invoices").select(
        "invoice_id", "currency", "total"
    )
    ranked_df = with_ranks(
        invoices, ["currency"], descending("total"), tiebreak="invoice_id"
    )
    return ranked_df.withColumnsRenamed(
        {"rank": "total_rank", "dense_rank": "dense_total_rank"}
    )


def window_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute account balance quartiles, percent ranks and cumulative distribution per country."""
    accounts = (
        read_table(spark, sf_dir, "accounts")
        .where(F.col("balance").isNotNull())
        .select("account_id", "country", "balance")
    )
    ranked_df = with_distribution(
        accounts, ["country"], "balance", tiebreak="account_id", buckets=4
    )
    return ranked_df.withColumnsRenamed(
        {
            "ntile": "quartile",
            "percent_rank": "relative_rank",
            "cume_dist": "cumulative_share",
        }
    )


def window_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the member's previous, next, first, third and last event type for each event.

    `gap_micros` is the time since the previous event. Events are deduplicated.
    """

    def build_value_columns(window: WindowSpec) -> dict[str, Column]:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "previous_type": F.lag("event_type").over(window),
            "next_type": F.lead("event_type").over(window),
            "gap_micros": micros_between(
                F.lag("event_time").over(window), F.col("event_time")
            ),
            "first_type": F.first_value("event_type").over(full_window),
            "third_type": F.nth_value("event_type", 3).over(full_window),
            "last_type": F.last_value("event_type").over(full_window),
        }

    events = member_events(read_table(spark, sf_dir, "activity_log")).select(
        "event_id", "member_id", "event_time", "event_type"
    )
    return (
        frame_rows(
            events,
            ["member_id"],
            ["event_time", "event_id"],
            build_value_columns,
            reach=3,
        )
        .to_frame()
        .drop("event_time", "event_type")
    )


def window_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the account's running spend and seven-purchase moving average at each purchase."""
    preceding_rows = 6

    def build_moving_average(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-preceding_rows, Window.currentRow)
        exact_sum = F.sum("amount").over(frame).cast("double")
        return {
            "moving_average": F.try_divide(exact_sum, F.count("amount").over(frame))
        }

    events = account_events(read_table(spark, sf_dir, "activity_log"))
    order_cols = ["event_time", "event_id"]
    purchases = events_of_type(events, "purchase").select(
        "account_id", *order_cols, "amount"
    )
    return (
        frame_rows(
            purchases,
            ["account_id"],
            order_cols,
            build_moving_average,
            reach=preceding_rows,
        )
        .with_measures(running_spend=running_sum(F.col("amount")))
        .to_frame()
        .withColumn("running_spend", F.zeroifnull("running_spend").cast(MONEY))
        .select("event_id", "account_id", "running_spend", "moving_average")
    )


def window_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the trailing 30-day invoice count and total per account and currency to each invoice."""
    invoices = (
        read_table(spark, sf_dir, "invoices")
        .where(F.col("account_id").isNotNull())
        .select("invoice_id", "account_id", "currency", "issued_on", "total")
    )
    sum_cols = {"invoices_30d": F.lit(1), "billed_30d": F.col("total")}
    return (
        with_trailing_sums(
            invoices, ["account_id", "currency"], "issued_on", 30, sum_cols
        )
        .withColumn("billed_30d", F.col("billed_30d").cast(MONEY))
        .drop("total")
    )


def sort_limit(
    spark: SparkSession, sf_dir: str, *, offset: int = 10, limit: int = 10
) -> DataFrame:
    """Return one page of purchases sorted by amount, by default the 11th to 20th largest."""
    purchases = (
        events_of_type(read_table(spark, sf_dir, "activity_log"), "purchase")
        .select("event_id", "account_id", "amount")
        .distinct()
    )
    return get_page(purchases, [descending("amount"), "event_id"], offset, limit)


def top_k_per_group(spark: SparkSession, sf_dir: str, *, k: int = 3) -> DataFrame:
    """Return the `k` slowest events for each account."""
    timed_events = (
        read_table(spark, sf_dir, "activity_log")
        .where(F.col("account_id").isNotNull() & F.col("duration_ms").isNotNull())
        .select("account_id", "event_id", "event_type", "duration_ms")
    )
    slowest_events = top_k(
        timed_events, ["account_id"], [descending("duration_ms"), "event_id"], k
    )
    return slowest_events.select(
        "account_id", "place", "event_id", "event_type", "duration_ms"
    )
