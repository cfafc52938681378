"""Exports to CSV, JSON, ORC and partitioned Parquet. Each job reads back and returns its output.

The export must not already exist in `output_dir`; existing files are never overwritten.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.sizing import repartition_small_input
from tallywick.sources import formats
from tallywick.sources.scratch import resolve_output_folder
from tallywick.sources.tables import read_table


def io_csv(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export tickets, including free-text columns, to CSV and read them back losslessly."""
    path = resolve_output_folder(spark, output_dir, "tickets_csv")
    tickets = read_table(spark, sf_dir, "tickets").select(
        "ticket_id", "account_id", "opened_at", "subject", "body", "escalated"
    )
    formats.write_csv(tickets, path)
    return formats.read_csv(spark, path, tickets.schema)


def io_json(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the event log to JSON Lines and read it back losslessly."""
    path = resolve_output_folder(spark, output_dir, "activity_log_json")
    events = read_table(spark, sf_dir, "activity_log")
    formats.write_json(repartition_small_input(events), path)
    return formats.read_json(spark, path, events.schema)


def io_orc(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export accounts to ORC and read them back with the `signup_form` struct flattened."""
    path = resolve_output_folder(spark, output_dir, "accounts_orc")
    read_table(spark, sf_dir, "accounts").write.orc(path)
    return (
        spark.read.orc(path)
        .select(
            "*", F.col("signup_form").isNotNull().alias("has_form"), "signup_form.*"
        )
        .drop("signup_form")
    )


def write_partitioned(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write invoices partitioned by status in two batches, then overwrite one partition.

    The `open` partition is rewritten to keep only invoices with a positive total. Only files
    written by this run are overwritten. For a table with concurrent readers, use
    `StoredTable.replace_partitions`.
    """
    path = resolve_output_folder(spark, output_dir, "invoices_by_status")
    invoices = read_table(spark, sf_dir, "invoices")
    in_first_batch = F.col("issued_on") < date(2025, 7, 1)
    invoices.where(in_first_batch).write.partitionBy("status").parquet(path)
    invoices.where(~in_first_batch).write.partitionBy("status").parquet(
        path, mode="append"
    )

    # A dynamic partition overwrite would keep the old rows if no invoice were payable.
    payable = invoices.where((F.col("status") == "open") & (F.col("total") > 0))
    payable.drop("status").write.parquet(f"{path}/status=open", mode="overwrite")

    stored_invoices = spark.read.schema(invoices.schema).parquet(path)
    return stored_invoices.select(
        "invoice_id", "issued_on", "status", "currency", "total"
    )
