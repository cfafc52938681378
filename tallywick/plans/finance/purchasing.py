"""Revenue concentration and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.baskets import frequent_pairs
from tallywick.operators.measures import group_sum, row_number, running_sum
from tallywick.operators.slicing import descending
from tallywick.operators.windows import order_groups
from tallywick.plans.shared import spend_per_buyer
from tallywick.sources.scratch import materialize
from tallywick.sources.tables import read_table


def revenue_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank buyers by spend and assign ABC tiers by cumulative share of revenue.

    Tier A covers the first 80% of revenue, B the next 15% and C the rest. The global ordering is
    split into slices, so the data never passes through a single task.
    """
    spend = F.col("spend")
    cumulative = F.col("cumulative_spend")
    total = F.col("total_spend")
    events = read_table(spark, sf_dir, "activity_log")
    buyers = materialize(spend_per_buyer(events).where(spend > 0))
    prior_x100 = (cumulative - spend) * 100
    tier = (
        F.when(prior_x100 < total * 80, "A")
        .when(prior_x100 < total * 95, "B")
        .otherwise("C")
    )
    return (
        order_groups(buyers, [], [descending("spend"), "member_id"])
        .with_measures(
            spend_rank=row_number(),
            cumulative_spend=running_sum(spend),
            total_spend=group_sum(spend),
        )
        .to_frame()
        .withColumns(
            {"cumulative_share": cumulative.cast("double") / total, "tier": tier}
        )
        .drop("total_spend")
    )


def products_bought_together(
    spark: SparkSession, sf_dir: str, *, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that share at least `min_baskets` invoices, with confidence and lift.

    Lines for returned items are excluded.
    """
    sales = read_table(spark, sf_dir, "invoice_lines").where(
        F.col("product_id").isNotNull() & (F.col("quantity") > 0)
    )
    pairs = frequent_pairs(sales, "invoice_id", "product_id", min_baskets)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
