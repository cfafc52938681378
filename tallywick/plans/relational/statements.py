"""A report written in Spark SQL rather than the DataFrame API."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywick.operators.statements import run_sql
from tallywick.sources.tables import read_table

# Pre-aggregate invoices so that the window and the join process one row per account and
# currency, regardless of how many invoices an account has.
_REGULAR_CUSTOMERS_SQL = """
    WITH billing AS (
        SELECT account_id, currency, count(*) AS invoice_count, sum(total) AS billed
        FROM invoices
        WHERE issued_on BETWEEN :from_date AND :to_date AND status = :wanted_status
        GROUP BY account_id, currency
    ),
    with_frequency AS (
        SELECT *, sum(invoice_count) OVER (PARTITION BY account_id) AS account_invoices
        FROM billing
    )
    SELECT country, currency,
           count(*) AS account_count,
           sum(invoice_count) AS invoice_count,
           CAST(sum(billed) AS DECIMAL(38,2)) AS billed
    FROM with_frequency JOIN accounts USING (account_id)
    WHERE account_invoices >= :min_invoices
    GROUP BY country, currency
"""


def sql_query(
    spark: SparkSession,
    sf_dir: str,
    *,
    from_date: date = date(2025, 1, 1),
    to_date: date = date(2025, 12, 31),
    wanted_status: str = "paid",
    min_invoices: int = 3,
) -> DataFrame:
    """Aggregate billing for regular customers by country and currency using parameterized SQL.

    A regular customer has at least `min_invoices` invoices with `wanted_status` in the date range.
    """
    tables = {
        name: read_table(spark, sf_dir, name) for name in ("invoices", "accounts")
    }
    parameters = {
        "from_date": from_date,
        "to_date": to_date,
        "wanted_status": wanted_status,
        "min_invoices": min_invoices,
    }
    return run_sql(spark, _REGULAR_CUSTOMERS_SQL, tables, parameters)
