"""Fuzzy name matching to find potential duplicate members."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywick.functions.text import empty_to_null
from tallywick.operators.joins import lookup
from tallywick.operators.spelling import similar_pairs
from tallywick.sources.scratch import materialize
from tallywick.sources.tables import read_table


def match_similar_names(
    spark: SparkSession, sf_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Count each member's name matches within `max_distance` edits and return the closest one.

    Names are trimmed and lowercased before comparison; ties are broken by the smallest id. Members
    are grouped by name first, so a common name costs no more than a rare one.
    """
    normalized_name = empty_to_null(F.lower(F.trim("full_name"))).alias("text")
    members = read_table(spark, sf_dir, "members").select("member_id", normalized_name)
    name_stats = materialize(
        _aggregate_members_by_name(members.where(F.col("text").isNotNull()))
    )
    fuzzy_matches = (
        similar_pairs(name_stats.select("text"), max_distance)
        .join(name_stats.withColumnRenamed("text", "other"), "other")
        .groupBy("text")
        .agg(
            F.sum("bearers").alias("others"),
            F.min(F.struct("distance", "first_id")).alias("nearest"),
        )
    )
    matches_by_name = materialize(name_stats.join(fuzzy_matches, "text", "left"))
    first_id = F.col("first_id")
    has_exact_match = F.col("bearers") > 1
    exact_match_id = F.when(
        F.col("member_id") == first_id, F.col("second_id")
    ).otherwise(first_id)
    return lookup(members, matches_by_name, ["text"]).select(
        "member_id",
        (F.zeroifnull(F.col("bearers") - 1) + F.zeroifnull("others")).alias(
            "candidate_count"
        ),
        F.when(has_exact_match, exact_match_id)
        .otherwise(F.col("nearest.first_id"))
        .alias("match_id"),
        F.when(has_exact_match, 0)
        .otherwise(F.col("nearest.distance"))
        .alias("distance"),
    )


def _aggregate_members_by_name(members: DataFrame) -> DataFrame:
    """Return the member count (`bearers`) and the two smallest member ids for each name."""
    row_number = F.row_number().over(Window.partitionBy("text").orderBy("member_id"))
    smallest_ids = (
        members.withColumn("place", row_number)
        .where(F.col("place") <= 2)
        .groupBy("text")
        .agg(
            F.min("member_id").alias("first_id"), F.max("member_id").alias("second_id")
        )
    )
    return (
        members.groupBy("text")
        .agg(F.count("*").alias("bearers"))
        .join(smallest_ids, "text")
    )
