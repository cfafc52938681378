"""Ingest raw CSV and JSON lines from usage meters into a typed table.

Each line is assigned the first matching `verdict`:

- `malformed`: the line does not parse as five CSV fields or a single JSON object;
- `no_key`, `bad_time`, `bad_quantity`: the corresponding field is missing or invalid;
- `superseded`: a later valid line has the same `reading_id`;
- `loaded`.

Loaded lines are written to `readings`. Invalid lines are written to `quarantine` with their file
name and raw text, where `oversized` flags malformed lines that may be valid JSON exceeding the
parser's limits. Reruns are idempotent and overwrite both tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions import json_values
from tallywick.functions.casts import cast_if_matches, parse_timestamp
from tallywick.functions.csv_lines import field_value, split_fields
from tallywick.functions.text import empty_to_null
from tallywick.operators.ranking import latest_per_key
from tallywick.sizing import repartition_small_input
from tallywick.sources.scratch import materialize, resolve_output_folder
from tallywick.sources.stored import publish
from tallywick.sources.tables import read_table

FIELDS = ("reading_id", "meter", "note", "measured_at", "quantity")

_QUANTITY_TYPE = "decimal(12,3)"
_MAX_QUANTITY = 999_999_999


def ingest_csv_feed(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate and load the CSV lines of the meter feed, and return each line's verdict."""
    lines = parse_csv_lines(
        _filter_lines_by_format(read_table(spark, sf_dir, "meter_feed"), "csv")
    )
    return load_readings(lines, resolve_output_folder(spark, output_dir, "csv_feed"))


def ingest_json_feed(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate and load the JSON lines of the meter feed, and return each line's verdict."""
    lines = _filter_lines_by_format(read_table(spark, sf_dir, "meter_feed"), "json")
    with json_values.allow_duplicate_json_keys(spark):
        return load_readings(
            parse_json_lines(lines),
            resolve_output_folder(spark, output_dir, "json_feed"),
        )


def meter_usage_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reading count and total quantity per meter and day across both formats.

    Valid lines are deduplicated by `reading_id`, keeping the latest regardless of format.
    """
    feed = read_table(spark, sf_dir, "meter_feed")
    with json_values.allow_duplicate_json_keys(spark):
        csv_lines = parse_csv_lines(_filter_lines_by_format(feed, "csv"))
        json_lines = parse_json_lines(_filter_lines_by_format(feed, "json"))
        return materialize(_daily_usage(csv_lines.unionByName(json_lines)))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Skip headers; add `is_well_formed`, `oversized` and the `FIELDS`, null where invalid."""
    raw_fields = {
        name: field_value(F.col("fields")[index]) for index, name in enumerate(FIELDS)
    }
    quantity = cast_if_matches(
        F.col("quantity"), r"[0-9]{1,9}(?:\.[0-9]{1,3})?", _QUANTITY_TYPE
    )
    return (
        lines.where(F.col("raw_line") != ",".join(FIELDS))
        .withColumn("fields", split_fields(F.col("raw_line"), len(FIELDS)))
        .withColumns({"is_well_formed": F.col("fields").isNotNull(), **raw_fields})
        .withColumns(
            {"measured_at": parse_timestamp(F.col("measured_at")), "quantity": quantity}
        )
        .withColumn("oversized", F.lit(False))
        .drop("fields")
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Add `is_well_formed`, `oversized` and the `FIELDS`. Older meters call the quantity `qty`."""

    def get_variant(path: str) -> Column:
        return json_values.get_variant_at_path(F.col("document"), path)

    def get_string(path: str) -> Column:
        return empty_to_null(json_values.as_string(get_variant(path)))

    raw_quantity = F.when(
        json_values.is_present(get_variant("$.quantity")), get_variant("$.quantity")
    )
    quantity = json_values.as_decimal_between(
        F.col("quantity"), 0, _MAX_QUANTITY, _QUANTITY_TYPE
    )
    is_malformed = F.col("document").isNull()
    return (
        json_values.with_json_object(lines, "raw_line", "document")
        .withColumns(
            {
                "is_well_formed": ~is_malformed,
                "oversized": is_malformed
                & json_values.may_exceed_parser_limits(lines.raw_line),
                "reading_id": get_string("$.reading_id"),
                "meter": get_string("$.meter.code"),
                "note": get_string("$.note"),
                "measured_at": get_string("$.measured_at"),
                "quantity": raw_quantity.otherwise(get_variant("$.qty")),
            }
        )
        .withColumns(
            {"measured_at": parse_timestamp(F.col("measured_at")), "quantity": quantity}
        )
        .drop("document")
    )


def load_readings(parsed_lines: DataFrame, folder: str) -> DataFrame:
    """Write `readings` and `quarantine` under `folder`, and return the verdict of every line."""
    is_valid = F.col("verdict").isNull()
    # Materialize to parse only once. Valid lines keep their values; invalid ones, their raw text.
    validated = materialize(
        parsed_lines.withColumn("verdict", _validation_error()).select(
            "line_id",
            "verdict",
            "oversized",
            *(F.when(is_valid, F.col(name)).alias(name) for name in FIELDS),
            *(
                F.when(~is_valid, F.col(name)).alias(name)
                for name in ("file_name", "raw_line")
            ),
        )
    )
    # Join on the unique line id to avoid skew from heavily duplicated readings.
    latest = (
        validated.where(is_valid)
        .groupBy("reading_id")
        .agg(F.max("line_id").alias("line_id"))
        .select("line_id", F.lit("loaded").alias("outcome"))
    )
    classified = validated.join(latest, "line_id", "left").select(
        "line_id",
        F.coalesce("verdict", "outcome", F.lit("superseded")).alias("verdict"),
        *FIELDS,
    )
    publish(
        classified.where(F.col("verdict") == "loaded").drop("verdict"),
        f"{folder}/readings",
    )
    rejected = validated.where(~is_valid).select(
        "line_id", "file_name", "raw_line", "verdict", "oversized"
    )
    publish(rejected, f"{folder}/quarantine")
    return classified


def _daily_usage(parsed_lines: DataFrame) -> DataFrame:
    reading = F.struct("line_id", "reading_id", "meter", "measured_at", "quantity")
    # Use a generator: a filter would be pushed down below the parsing and evaluate it again.
    valid = parsed_lines.select(
        F.inline(F.when(_validation_error().isNull(), F.array(reading)))
    )
    return (
        latest_per_key(valid, ["reading_id"], ["line_id"])
        .groupBy("meter", F.to_date("measured_at").alias("usage_date"))
        .agg(
            F.count("*").alias("reading_count"),
            F.sum(F.col("quantity").cast("decimal(38,3)")).alias("total_quantity"),
        )
    )


def _validation_error() -> Column:
    """Return the first validation error for a parsed line, or null if it is valid."""
    return (
        F.when(~F.col("is_well_formed"), "malformed")
        .when(F.col("reading_id").isNull() | F.col("meter").isNull(), "no_key")
        .when(F.col("measured_at").isNull(), "bad_time")
        .when(F.col("quantity").isNull(), "bad_quantity")
    )


def _filter_lines_by_format(feed: DataFrame, file_format: str) -> DataFrame:
    lines = feed.where(
        (F.col("file_format") == file_format) & (F.col("raw_line") != "")
    )
    return repartition_small_input(lines.select("line_id", "file_name", "raw_line"))
