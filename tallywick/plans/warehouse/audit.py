"""Data quality checks for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.quality import AuditedTable, list_violations, build_rule_report
from tallywick.sources import schemas
from tallywick.sources.scratch import create_scratch_folder
from tallywick.sources.stored import publish
from tallywick.sources.tables import read_table, require_schema

INVOICE_STATUSES = ("paid", "open", "void", "disputed")


def audit_data_quality(
    spark: SparkSession,
    sf_dir: str,
    *,
    tolerated_percent: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Check the raw tables for duplicate keys, nulls, orphaned records and invalid values.

    Fails fast if a table does not match its declared schema. Writes `audit_offences` with the key
    of every violating row, then writes and returns `audit_report` with one row per rule.
    """

    def load_audited_table(name: str, schema: str, *key: str) -> AuditedTable:
        df = read_table(spark, sf_dir, name)
        require_schema(df, name, schema)
        return AuditedTable(name, df, key)

    events = load_audited_table("activity_log", schemas.ACTIVITY_LOG, "event_id")
    accounts = load_audited_table("accounts", schemas.ACCOUNTS, "account_id")
    invoices = load_audited_table("invoices", schemas.INVOICES, "invoice_id")
    lines = load_audited_table(
        "invoice_lines", schemas.INVOICE_LINES, "invoice_id", "line_no"
    )
    status = F.col("status")
    rules = [
        events.unique_key("event_repeated"),
        events.never("event_time_missing", F.col("event_time").isNull()),
        events.found_in("event_account_unknown", "account_id", accounts),
        lines.unique_key("line_key_repeated"),
        lines.found_in("line_invoice_unknown", "invoice_id", invoices),
        invoices.found_in("invoice_without_lines", "invoice_id", lines),
        invoices.never(
            "invoice_due_before_issue", F.col("due_on") < F.col("issued_on")
        ),
        invoices.never(
            "invoice_status_unknown", status.isNull() | ~status.isin(*INVOICE_STATUSES)
        ),
    ]
    output_dir = output_dir or create_scratch_folder(spark, "audit")
    violations = publish(list_violations(rules), f"{output_dir}/audit_offences")
    return publish(
        build_rule_report(rules, violations, tolerated_percent),
        f"{output_dir}/audit_report",
    )
