"""Set operations. Each returns both its `all` and `distinct` results, labeled by `set_mode`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.sets import (
    count_rows_per_side,
    except_copies,
    intersect_copies,
    repeat_rows,
)
from tallywick.plans.shared import events_of_type, filter_by_issue_year
from tallywick.sources.tables import read_table


def set_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union subscribed and purchased account-product pairs, with and without duplicates."""
    keys = ["account_id", "product_id"]
    subscribed = read_table(spark, sf_dir, "subscriptions").select(keys)
    purchased = events_of_type(
        read_table(spark, sf_dir, "activity_log"), "purchase"
    ).select(keys)
    pairs = subscribed.unionByName(purchased)
    union_all = pairs.select(F.lit("all").alias("set_mode"), *keys)
    union_distinct = pairs.distinct().select(F.lit("distinct").alias("set_mode"), *keys)
    return union_all.unionByName(union_distinct)


def set_intersect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return account-currency pairs billed in both 2024 and 2025, with and without duplicates."""
    return _compare_years(read_table(spark, sf_dir, "invoices"), intersect_copies)


def set_except(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return account-currency pairs billed in 2024 but not 2025, with and without duplicates."""
    return _compare_years(read_table(spark, sf_dir, "invoices"), except_copies)


def _compare_years(
    invoices: DataFrame, multiplicity: Callable[[bool], Column]
) -> DataFrame:
    keys = ["account_id", "currency"]
    left, right = (
        filter_by_issue_year(invoices, year).select(keys) for year in (2024, 2025)
    )
    modes = F.create_map(
        F.lit("all"), multiplicity(True), F.lit("distinct"), multiplicity(False)
    )
    counts = count_rows_per_side(left, right).select(
        F.explode(modes).alias("set_mode", "copies"), *keys
    )
    return repeat_rows(counts, "copies")
