"""The revenue mart: invoice lines valued in US dollars, and their monthly summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.numbers import MONEY, money_sum_or_zero
from tallywick.functions.times import month_start
from tallywick.operators.asof import asof_join
from tallywick.operators.joins import lookup
from tallywick.plans.shared import net_price, exclude_void_invoices
from tallywick.sources.scratch import materialize, create_scratch_folder
from tallywick.sources.stored import publish
from tallywick.sources.tables import read_table


def build_revenue_mart(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the revenue fact table and its USD summary by month, country and product category.

    Writes `revenue_lines` partitioned by month, `orphan_lines` for lines without an invoice, and
    `revenue_summary`, which is computed from the stored facts and returned. Lines are deduplicated
    and void invoices are excluded. A rerun overwrites all three tables.
    """
    output_dir = output_dir or create_scratch_folder(spark, "mart")
    lines, invoices, accounts, products, fx_rates = (
        read_table(spark, sf_dir, name)
        for name in ("invoice_lines", "invoices", "accounts", "products", "fx_rates")
    )
    publish(_find_orphan_lines(lines, invoices), f"{output_dir}/orphan_lines")

    headers = _invoice_headers(exclude_void_invoices(invoices), accounts, fx_rates)
    billed = lookup(
        lines.distinct(), headers, ["invoice_id"], "inner", distributed_like=lines
    )
    categories = products.select("product_id", "category")
    facts = _with_usd_value(
        lookup(billed, categories, ["product_id"], distributed_like=lines)
    )
    stored_facts = publish(
        facts, f"{output_dir}/revenue_lines", partition_by="issue_month"
    )
    return publish(_summarize_revenue(stored_facts), f"{output_dir}/revenue_summary")


def _find_orphan_lines(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the distinct lines with no matching invoice.

    Unmatched ids are computed first, as there are usually few enough to avoid shuffling the lines.
    """
    unmatched_ids = (
        lines.select("invoice_id").distinct().join(invoices, "invoice_id", "left_anti")
    )
    return lookup(
        lines, materialize(unmatched_ids), ["invoice_id"], "left_semi"
    ).distinct()


def _invoice_headers(
    invoices: DataFrame, accounts: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Enrich each invoice with its account's country and the exchange rate as of its issue date."""
    invoices = invoices.select(
        "invoice_id", "account_id", "issued_on", "status", "currency"
    )
    valid_rates = fx_rates.select(
        "currency", "rate_date", "rate_id", "usd_rate"
    ).dropna()
    # Resolve rates once per currency and date, since those pairs have low cardinality.
    billing_days = materialize(invoices.select("currency", "issued_on").distinct())
    daily_rates = asof_join(
        billing_days, valid_rates, ["currency"], ["issued_on"], ["rate_date", "rate_id"]
    ).select("currency", "issued_on", "usd_rate")
    with_country = lookup(
        invoices, accounts.select("account_id", "country"), ["account_id"]
    )
    return lookup(
        with_country, daily_rates, ["currency", "issued_on"], distributed_like=invoices
    )


def _with_usd_value(lines: DataFrame) -> DataFrame:
    value = net_price() * F.col("usd_rate")
    return lines.withColumns(
        {
            "value_usd": F.round(value, 2).cast(MONEY),
            "issue_month": month_start("issued_on"),
        }
    )


def _summarize_revenue(facts: DataFrame) -> DataFrame:
    return facts.groupBy("issue_month", "country", "category").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("value_usd").isNull()).alias("unpriced_lines"),
        F.count_distinct("invoice_id").alias("invoice_count"),
        money_sum_or_zero("value_usd").alias("revenue_usd"),
    )
