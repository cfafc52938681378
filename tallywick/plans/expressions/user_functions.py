"""Jobs that apply Python user-defined functions: scalar, aggregate and table functions."""

import unicodedata
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.joins import lookup
from tallywick.operators.quantiles import with_cumulative_weights
from tallywick.operators.user_functions import (
    Aggregate,
    aggregate_groups,
    expand_rows,
    register_scalar,
)
from tallywick.sources.scratch import materialize
from tallywick.sources.tables import read_table

# Partial aggregate: units, turnover and the lowest price whose cumulative units reach half of the
# group total.
_PriceSummary = tuple[int, Decimal, Decimal]


def udf_scalar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a lowercase, accent-free search key from each member's name.

    The `search_key` UDF stays registered for use in SQL.
    """
    register_scalar(spark, "search_key", search_key, "string")
    members = read_table(spark, sf_dir, "members")
    return members.selectExpr("member_id", "search_key(full_name) AS search_key")


def udf_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the quantity-weighted mean and median unit price per product and currency.

    Partial medians cannot be merged directly. Cumulative units are therefore computed for each
    price first, so that each partial aggregate can find its median candidate independently.
    """
    group_keys = ["product_id", "currency"]
    sales = (
        read_table(spark, sf_dir, "invoice_lines")
        .where(F.col("quantity") > 0)
        .select("invoice_id", "product_id", "quantity", "unit_price")
        .dropna()
    )
    currencies = read_table(spark, sf_dir, "invoices").select("invoice_id", "currency")
    prices = materialize(
        lookup(sales, currencies, ["invoice_id"], "inner")
        .groupBy(*group_keys, "unit_price")
        .agg(F.sum("quantity").alias("units"))
        .withColumn("turnover", F.col("units") * F.col("unit_price"))
    )
    weighted_price_agg = Aggregate(
        partial=_summarize_prices,
        merge=_merge_price_summaries,
        finish=_finalize_price_summary,
        schema="units BIGINT, weighted_mean DOUBLE, weighted_median DECIMAL(10,2)",
    )
    ranked = with_cumulative_weights(prices, group_keys, "unit_price", "units")
    return aggregate_groups(ranked, group_keys, weighted_price_agg)


def udf_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each ticket body into non-empty lines, with their line numbers and lengths."""
    messages = read_table(spark, sf_dir, "tickets").select("ticket_id", "body").dropna()
    schema = "ticket_id BIGINT, line_no INT, line_text STRING, char_count INT"
    return expand_rows(messages, numbered_lines, schema)


def search_key(texts: pd.Series) -> pd.Series:
    """Strip Unicode combining marks from each string and lowercase it."""

    def normalize_text(text: str) -> str:
        if not text.isascii():
            decomposed = unicodedata.normalize("NFD", text)
            stripped = "".join(
                char for char in decomposed if unicodedata.category(char)[0] != "M"
            )
            text = unicodedata.normalize("NFC", stripped)
        return text.lower()

    return texts.map(normalize_text, na_action="ignore")


def numbered_lines(ticket_id: int, body: str) -> Iterator[tuple[int, int, str, int]]:
    for line_no, raw_line in enumerate(body.split("\n"), start=1):
        if line := raw_line.removesuffix("\r"):
            yield ticket_id, line_no, line, len(line)


def _summarize_prices(prices: pa.Table) -> _PriceSummary:
    covers_half = pc.greater_equal(
        pc.multiply(prices["weight_through"], 2), prices["total_weight"]
    )
    min_price = pc.min(prices["unit_price"].filter(covers_half))
    median = min_price.as_py() if min_price.is_valid else Decimal("Infinity")
    return pc.sum(prices["units"]).as_py(), pc.sum(prices["turnover"]).as_py(), median


def _merge_price_summaries(one: _PriceSummary, other: _PriceSummary) -> _PriceSummary:
    units, turnovers, medians = zip(one, other)
    return sum(units), sum(turnovers), min(medians)


def _finalize_price_summary(summary: _PriceSummary) -> tuple[int, float, Decimal]:
    units, turnover, median = summary
    return units, float(turnover / units), median
