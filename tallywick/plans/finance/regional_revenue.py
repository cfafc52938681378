"""Regional revenue report built from the order tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.numbers import round_to_whole
from tallywick.sources.tables import read_table


def revenue_by_region_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum revenue from non-returned line items by customer region and order year.

    `revenue_e4` is an integer scaled by 10,000, so it is exact regardless of summation order.

    Rows are pre-aggregated before each join: by order, then by customer, then by nation. Each join
    therefore shuffles fewer rows than the previous one, and no join key is skewed.
    """
    lineitem, orders, customer, nation, region = (
        read_table(spark, sf_dir, name)
        for name in ("lineitem", "orders", "customer", "nation", "region")
    )
    price_cents = round_to_whole(F.col("l_extendedprice") * 100)
    discount_percent = round_to_whole(F.col("l_discount") * 100)
    lines = lineitem.where(F.col("l_returnflag") != "R").withColumns(
        {"line_count": F.lit(1), "revenue_e4": price_cents * (100 - discount_percent)}
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("line_count", "revenue_e4")]
    return (
        lines.groupBy("l_orderkey")
        .agg(*agg_exprs)
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_custkey", F.year("o_orderdate").alias("order_year"))
        .agg(*agg_exprs)
        .join(customer, F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("c_nationkey", "order_year")
        .agg(*agg_exprs)
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
        .groupBy(F.col("r_name").alias("region_name"), "order_year")
        .agg(*agg_exprs)
    )
