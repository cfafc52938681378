"""Account ownership hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.graphs import resolve_hierarchy
from tallywick.sources.tables import read_table


def account_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's root and depth, with account and seat totals for its subtree.

    Accounts whose parent chain reaches a cycle are flagged as `looped` and get null for all four.
    """
    accounts = read_table(spark, sf_dir, "accounts").select(
        "account_id",
        "parent_id",
        F.lit(1).cast("bigint").alias("subtree_accounts"),
        F.zeroifnull("seats").cast("bigint").alias("subtree_seats"),
    )
    sum_cols = ["subtree_accounts", "subtree_seats"]
    return resolve_hierarchy(accounts, "account_id", "parent_id", sum_cols).select(
        "account_id",
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        *sum_cols,
        F.col("root").isNull().alias("looped"),
    )
