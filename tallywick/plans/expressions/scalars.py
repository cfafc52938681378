"""Jobs that apply string, regex, datetime and math functions to full tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywick.functions.numbers import floor_log2, percent_of
from tallywick.functions.text import empty_to_null, pad_left, normalize_whitespace
from tallywick.functions.times import format_day_first, seconds_between
from tallywick.functions.urls import has_query_value, url_host, url_route
from tallywick.sizing import repartition_small_input
from tallywick.sources.tables import read_table


def fn_string(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive a normalized display name, an email key and a fixed-width code for each member."""
    members = read_table(spark, sf_dir, "members").withColumns(
        {
            "clean_name": normalize_whitespace(F.col("full_name")),
            "member_code": pad_left(F.col("member_id").cast("string"), 14, "0"),
        }
    )
    name = empty_to_null(F.col("clean_name"))
    return members.select(
        "member_id",
        name.alias("clean_name"),
        F.upper(name).alias("upper_name"),
        F.length(name).alias("name_length"),
        F.substring(name, 1, 3).alias("name_prefix"),
        empty_to_null(F.lower(F.trim("email"))).alias("email_key"),
        "member_code",
        F.concat_ws(" / ", "member_code", name, "channel").alias("display_label"),
    )


def fn_regex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total requests and requests with a `ref` parameter per host and route.

    A route is a path with its numbers masked. Invalid URLs fall into a single null group.
    """
    url = F.col("url")
    return (
        repartition_small_input(read_table(spark, sf_dir, "activity_log").select(url))
        .groupBy(url_host(url).alias("host"), url_route(url).alias("route"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_query_value(url, "ref")).alias("referred_count"),
        )
    )


def fn_datetime(
    spark: SparkSession, sf_dir: str, *, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Derive calendar attributes of each ticket's `opened_at` in `zone`, and its time to close."""
    opened_at = F.col("opened_at")
    closed_at = F.col("closed_at")
    local_date = F.to_date("local_time")
    return (
        read_table(spark, sf_dir, "tickets")
        .withColumn(
            "local_time", F.convert_timezone(F.lit("UTC"), F.lit(zone), opened_at)
        )
        .select(
            "ticket_id",
            "local_time",
            F.extract(F.lit("YEAROFWEEK"), local_date).alias("iso_year"),
            F.weekofyear(local_date).alias("iso_week"),
            (F.weekday(local_date) + 1).alias("iso_weekday"),
            F.trunc(local_date, "quarter").alias("quarter_start"),
            F.last_day(local_date).alias("month_end"),
            F.add_months(local_date, 1).alias("follow_up_on"),
            format_day_first(F.col("local_time")).alias("local_label"),
            F.datediff(F.to_date(closed_at), F.to_date(opened_at)).alias("days_open"),
            seconds_between(opened_at, closed_at).alias("open_seconds"),
        )
    )


def fn_math(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a log2 latency histogram with the geometric mean and root mean square per bucket.

    Null, zero and negative durations fall into the null bucket.
    """
    duration = F.col("duration_ms")
    positive_duration = F.when(duration > 0, duration.cast("double"))
    histogram = (
        read_table(spark, sf_dir, "activity_log")
        .groupBy(floor_log2(duration).alias("size_class"))
        .agg(
            F.count("*").alias("row_count"),
            F.exp(F.avg(F.ln(positive_duration))).alias("geometric_mean"),
            F.sqrt(F.avg(positive_duration * positive_duration)).alias(
                "root_mean_square"
            ),
        )
    )
    # An unpartitioned window is safe here because a 32-bit duration yields at most 32 buckets.
    total_count = F.sum("row_count").over(Window.partitionBy())
    return histogram.select(
        "size_class",
        F.pow(2, "size_class").cast("bigint").alias("lower_ms"),
        "row_count",
        "geometric_mean",
        "root_mean_square",
        percent_of(F.col("row_count"), total_count).alias("share_percent"),
    )
