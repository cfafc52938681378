"""Jobs that apply array, map and JSON functions to full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions import json_values
from tallywick.functions.nested import (
    clean_labels,
    map_from_entries_keep_last,
    total_length,
)
from tallywick.sizing import repartition_small_input
from tallywick.sources.scratch import materialize
from tallywick.sources.tables import read_table


def fn_array(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each ticket's cleaned tags into one row per tag, numbered by position.

    A ticket with no tags produces one row with a null `tag` and a `tag_no` of 0.
    """
    return (
        read_table(spark, sf_dir, "tickets")
        .select("ticket_id", clean_labels(F.col("tags")).alias("tags"))
        .withColumns(
            {"tag_count": F.size("tags"), "tag_chars": total_length(F.col("tags"))}
        )
        .select("*", F.posexplode_outer("tags").alias("index", "tag"))
        .withColumn("tag_no", F.zeroifnull(F.col("index") + 1))
        .select("ticket_id", "tag_no", "tag", "tag_count", "tag_chars")
    )


def fn_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each ticket's custom fields into rows, keeping the last value for duplicate keys."""
    fields = map_from_entries_keep_last(
        F.col("custom_fields"), "field_name", "field_value"
    )
    return (
        read_table(spark, sf_dir, "tickets")
        .select("ticket_id", fields.alias("fields"))
        .withColumn("field_count", F.size("fields"))
        .withColumn("area_value", F.try_element_at("fields", F.lit("area")))
        .select(
            "ticket_id",
            # With a plain `explode`, Spark infers a filter that builds each map two more times.
            F.explode_outer("fields").alias("field_name", "field_value"),
            "field_count",
            "area_value",
        )
        .where(F.col("field_name").isNotNull())
    )


def fn_json(
    spark: SparkSession, sf_dir: str, *, count_oversized: bool = False
) -> DataFrame:
    """Aggregate JSON event properties by event type and device kind.

    Payloads that are not a single JSON object count as unreadable, and values of the wrong type
    are treated as missing. With `count_oversized`, `oversized_count` reports how many unreadable
    payloads may be valid but exceed the parser's limits.
    """
    events = read_table(spark, sf_dir, "activity_log").select("event_type", "props")
    with json_values.allow_duplicate_json_keys(spark):
        summary = _summarize_props(events)
        return materialize(
            summary if count_oversized else summary.drop("oversized_count")
        )


def _summarize_props(events: DataFrame) -> DataFrame:
    props = F.col("parsed_props")
    device_kind = json_values.as_string(
        json_values.get_variant_at_path(props, "$.device.kind")
    )
    counter = json_values.as_integer(json_values.get_variant_at_path(props, "$.k"))
    has_beta_flag = json_values.array_contains_string(
        json_values.get_variant_at_path(props, "$.flags"), "beta"
    )
    is_oversized = props.isNull() & json_values.may_exceed_parser_limits(F.col("props"))
    return (
        json_values.with_json_object(
            repartition_small_input(events), "props", "parsed_props"
        )
        .groupBy("event_type", device_kind.alias("device_kind"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(props.isNull()).alias("unreadable_count"),
            F.count_if(is_oversized).alias("oversized_count"),
            # Sum as decimal so that partial sums cannot overflow when the total fits in a bigint.
            F.zeroifnull(F.sum(counter.cast("decimal(19,0)")))
            .cast("bigint")
            .alias("k_sum"),
            F.count_if(has_beta_flag).alias("beta_count"),
        )
        .withColumn(
            "summary_json",
            F.to_json(F.struct(F.col("row_count").alias("rows"), "k_sum")),
        )
    )
