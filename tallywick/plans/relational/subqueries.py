"""Correlated and membership subqueries, rewritten as an aggregation and a skew-resistant join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.joins import lookup
from tallywick.sources.tables import read_table


def subquery_scalar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invoices whose total exceeds the average for their account and currency."""
    keys = ["account_id", "currency"]
    invoices = (
        read_table(spark, sf_dir, "invoices")
        .select("invoice_id", *keys, "total")
        .dropna()
    )
    stats = invoices.groupBy(*keys).agg(
        F.sum("total").alias("billed"), F.count("*").alias("peers")
    )
    average = F.col("billed").cast("double") / F.col("peers")
    return (
        lookup(invoices, stats, keys, "inner")
        .where(F.col("total") * F.col("peers") > F.col("billed"))
        .select(*invoices.columns, average.alias("average_total"))
    )


def subquery_membership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each member's account has an urgent ticket, using EXISTS, IN and NOT IN.

    IN and NOT IN follow SQL's three-valued logic: an urgent ticket with a null account makes every
    non-match evaluate to null. `not_in_known` excludes such tickets. Spark's native NOT IN
    broadcasts the subquery regardless of size, so this uses an equi-join and two counts instead.
    """
    urgent = read_table(spark, sf_dir, "tickets").where(F.col("priority") == "urgent")
    members = read_table(spark, sf_dir, "members").select("member_id", "account_id")
    urgent_accounts = (
        urgent.select("account_id").distinct().withColumn("is_listed", F.lit(True))
    )
    counts = F.struct(
        F.count("*").alias("entries"), F.count("account_id").alias("known")
    )
    total_count = F.col("list.entries")
    non_null_count = F.col("list.known")
    has_urgent = F.col("is_listed").isNotNull()

    def is_in(list_size: Column) -> Column:
        has_no_nulls = F.col("account_id").isNotNull() & (list_size == non_null_count)
        return F.when(has_urgent, True).when((list_size == 0) | has_no_nulls, False)

    return (
        lookup(members, urgent_accounts, ["account_id"])
        .withColumn("list", urgent.agg(counts).scalar())
        .select(
            "member_id",
            has_urgent.alias("has_urgent"),
            is_in(total_count).alias("in_list"),
            (~is_in(total_count)).alias("not_in_list"),
            (~is_in(non_null_count)).alias("not_in_known"),
        )
    )
