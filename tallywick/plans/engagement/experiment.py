"""A/B test results for the checkout experiment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywick.functions.numbers import money_sum_or_zero, sample_variance
from tallywick.plans.shared import spend_per_buyer
from tallywick.sources.tables import read_table


def experiment_readout(
    spark: SparkSession, sf_dir: str, *, control: str = "control"
) -> DataFrame:
    """Compute conversion and mean spend per arm, with Welch's t statistic against `control`.

    Members with no purchases are included with a spend of 0.
    """
    enrolled_members = read_table(spark, sf_dir, "members").where(
        F.col("test_group").isNotNull()
    )
    buyers = spend_per_buyer(read_table(spark, sf_dir, "activity_log"))
    arm_stats = (
        enrolled_members.join(buyers, "member_id", "left")
        .groupBy("test_group")
        .agg(
            F.count("*").alias("member_count"),
            F.count("spend").alias("buyer_count"),
            (F.count("spend") / F.count("*")).alias("conversion"),
            (money_sum_or_zero("spend").cast("double") / F.count("*")).alias(
                "mean_spend"
            ),
            sample_variance(F.zeroifnull(F.col("spend").cast("double"))).alias(
                "variance_spend"
            ),
        )
    )
    is_control = F.col("test_group") == control

    def get_control(metric: Column) -> Column:
        # An unpartitioned window is safe here because there is only one row per arm.
        return F.max(F.when(is_control, metric)).over(Window.partitionBy())

    mean = F.col("mean_spend")
    se_squared = F.col("variance_spend") / F.col("member_count")
    t_stat = F.try_divide(
        mean - get_control(mean), F.sqrt(se_squared + get_control(se_squared))
    )
    return arm_stats.withColumn("t_statistic", F.when(~is_control, t_stat))
