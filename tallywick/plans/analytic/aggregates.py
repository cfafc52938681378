"""Exact aggregation: totals, distinct counts, statistics, subtotals, lists and pivots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.numbers import MONEY, correlation, money_sum, sample_variance
from tallywick.operators.joins import join_null_safe, lookup
from tallywick.operators.quantiles import exact_quantiles
from tallywick.sources.scratch import materialize
from tallywick.sources.tables import read_table

EVENT_TYPES = ("view", "search", "click", "cart", "purchase", "error")


def agg_grouped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate counts, latency and spend per account and event type with at least 5 rows."""
    duration = F.col("duration_ms")
    return (
        read_table(spark, sf_dir, "activity_log")
        .groupBy("account_id", "event_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count(duration).alias("timed_count"),
            F.count_if(duration > 1000).alias("slow_count"),
            F.min(duration).alias("min_ms"),
            F.max(duration).alias("max_ms"),
            F.avg(duration).alias("mean_ms"),
            money_sum("amount").alias("amount"),
        )
        .where(F.col("row_count") >= 5)
    )


def agg_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact daily distinct counts of members, accounts, buyers and member-product pairs.

    Spark shuffles distinct aggregates by group and value, so a high-volume day causes no skew.
    """
    buyer_id = F.when(F.col("event_type") == "purchase", F.col("member_id"))
    return (
        read_table(spark, sf_dir, "activity_log")
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(
            F.count_distinct("member_id").alias("member_count"),
            F.count_distinct("account_id").alias("account_count"),
            F.count_distinct(buyer_id).alias("buyer_count"),
            F.count_distinct("member_id", "product_id").alias("member_product_count"),
            F.sum_distinct("amount").cast(MONEY).alias("distinct_amount_sum"),
        )
    )


def agg_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute latency dispersion, exact quantiles and correlation with amount per event type."""
    duration = F.col("duration_ms")
    timed_events = read_table(spark, sf_dir, "activity_log").where(duration.isNotNull())
    moments = timed_events.groupBy("event_type").agg(
        F.count("*").alias("row_count"),
        sample_variance(duration).alias("variance_ms"),
        correlation(duration, F.col("amount")).alias("amount_correlation"),
    )
    probabilities = {"median_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    histogram = materialize(timed_events.groupBy("event_type", "duration_ms").count())
    quantiles = exact_quantiles(
        histogram, ["event_type"], "duration_ms", "count", probabilities
    )
    return join_null_safe(moments, quantiles, ["event_type"]).select(
        "event_type",
        "row_count",
        "variance_ms",
        F.sqrt("variance_ms").alias("stddev_ms"),
        *probabilities,
        "amount_correlation",
    )


def agg_grouping_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate billing per currency by year and status, with subtotals.

    `rollup_level` is 0 by year and status, 1 by year, 2 by status and 3 for the currency total.
    """
    # Roll up subtotals from the finest grain so that each invoice is aggregated only once.
    base_totals = (
        read_table(spark, sf_dir, "invoices")
        .groupBy("currency", F.year("issued_on").alias("issue_year"), "status")
        .agg(F.count("*").alias("invoice_count"), F.sum("total").alias("billed"))
    )
    group_cols = ["currency", "issue_year", "status"]
    grouping_sets = [
        group_cols,
        ["currency", "issue_year"],
        ["currency", "status"],
        ["currency"],
    ]
    return (
        base_totals.groupingSets(grouping_sets, *group_cols)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("invoice_count").alias("invoice_count"),
            money_sum("billed").alias("billed"),
        )
        .select("rollup_level", *group_cols, "invoice_count", "billed")
    )


def agg_collect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect each account's distinct subscribed product names into one sorted string.

    `collect_set` deduplicates map-side, so each set is bounded by the size of the product catalog.
    """
    subscriptions = read_table(spark, sf_dir, "subscriptions").select(
        "account_id", "product_id"
    )
    products = read_table(spark, sf_dir, "products").select(
        "product_id", "product_name"
    )
    product_names = F.sort_array(F.collect_set("product_name"))
    return (
        lookup(subscriptions, products, ["product_id"], "inner")
        .groupBy("account_id")
        .agg(
            F.size(product_names).cast("bigint").alias("name_count"),
            F.array_join(product_names, " | ").alias("product_names"),
        )
    )


def pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot event counts per member into one column per known event type, plus `other_count`.

    Conditional aggregation needs one shuffle, whereas `GroupedData.pivot` needs two.
    """
    event_type = F.col("event_type")
    return (
        read_table(spark, sf_dir, "activity_log")
        .groupBy("member_id")
        .agg(
            *(
                F.count_if(event_type == name).alias(f"{name}_count")
                for name in EVENT_TYPES
            ),
            (F.count("*") - F.count_if(event_type.isin(*EVENT_TYPES))).alias(
                "other_count"
            ),
        )
    )
