"""Tests for job side outputs and rerun safety."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallywick.plans.catalog import all_jobs, reference_sql
from tallywick.plans.warehouse.accounts import apply_changes, initial_accounts
from tallywick.plans.warehouse.daily_activity import DailyActivity
from tallywick.sources.stored import StoredTable
from tallywick.sources.tables import read_table
from tests.comparison import assert_matches_sql, row_multiset
from tests.made_up_tables import write_tables

JOBS = all_jobs()


def verdicts_subquery(job_name):
    return f"({reference_sql(JOBS[job_name])})"


def expected_feed_outputs(job_name, feed_dir):
    return {
        f"{feed_dir}/readings": f"""
            SELECT * EXCLUDE (verdict) FROM {verdicts_subquery(job_name)} WHERE verdict = 'loaded'""",
        f"{feed_dir}/quarantine": f"""
            SELECT line_id, file_name, raw_line, verdict, false AS oversized
            FROM {verdicts_subquery(job_name)} JOIN meter_feed USING (line_id)
            WHERE verdict NOT IN ('loaded', 'superseded')""",
    }


EXPECTED_OUTPUTS = {
    "ingest_csv_feed": expected_feed_outputs("ingest_csv_feed", "csv_feed"),
    "ingest_json_feed": expected_feed_outputs("ingest_json_feed", "json_feed"),
    "merge_account_changes": {},
    "build_account_history": {
        "account_history": reference_sql(JOBS["build_account_history"])
    },
    "audit_data_quality": {"audit_report": reference_sql(JOBS["audit_data_quality"])},
    "build_revenue_mart": {
        "orphan_lines": "SELECT DISTINCT * FROM invoice_lines ANTI JOIN invoices USING (invoice_id)"
    },
    "refresh_daily_activity": {"untimed_events": """
            SELECT DISTINCT *, CAST(date_trunc('month', received_at) AS DATE) AS received_month
            FROM activity_log WHERE event_time IS NULL"""},
    "receivables_aging": {"unmatched_payments": """
            SELECT * FROM (SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY revision DESC)
            ANTI JOIN invoices USING (invoice_id) WHERE status = 'settled'"""},
}


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_result_and_side_outputs_are_idempotent(spark, awkward_tables, tmp_path, name):
    for _ in range(2):
        result = JOBS[name](spark, awkward_tables, output_dir=str(tmp_path))
    assert_matches_sql(result, reference_sql(JOBS[name]), awkward_tables)
    for table_name, expected_sql in EXPECTED_OUTPUTS[name].items():
        side_output = StoredTable(spark, f"{tmp_path}/{table_name}").read()
        assert not side_output.isEmpty()
        assert_matches_sql(side_output, expected_sql, awkward_tables)


def test_audit_records_keys_of_violating_rows(spark, awkward_tables, tmp_path):
    JOBS["audit_data_quality"](spark, awkward_tables, output_dir=str(tmp_path))
    violations = StoredTable(spark, f"{tmp_path}/audit_offences").read()
    assert_matches_sql(
        violations.where("rule_name = 'invoice_due_before_issue'").select("row_key"),
        """SELECT '{"invoice_id":' || invoice_id || '}' AS row_key
           FROM invoices WHERE due_on < issued_on""",
        awkward_tables,
    )


def test_fact_table_is_partitioned_by_month(spark, awkward_tables, tmp_path):
    summary = JOBS["build_revenue_mart"](
        spark, awkward_tables, output_dir=str(tmp_path)
    )
    files = StoredTable(spark, f"{tmp_path}/revenue_lines").read().inputFiles()
    expected_partitions = {
        f"issue_month={row.issue_month}" for row in summary.collect()
    }
    assert {Path(file).parent.name for file in files} == expected_partitions


def test_change_feed_supports_out_of_order_batches(spark, awkward_tables):
    accounts = initial_accounts(read_table(spark, awkward_tables, "accounts"))
    feed = read_table(spark, awkward_tables, "account_updates")
    is_newer = F.col("changed_at") >= "2025-11-02"
    batched = apply_changes(
        apply_changes(accounts, feed.where(is_newer)), feed.where(~is_newer)
    )
    assert row_multiset(batched) == row_multiset(apply_changes(accounts, feed))


def test_daily_load_resumes_after_failure_and_preserves_other_partitions(
    spark, sample_tables, tmp_path, monkeypatch
):
    events = read_table(spark, sample_tables, "activity_log")
    is_early = F.to_date("received_at") < date(2025, 12, 20)
    activity = DailyActivity(spark, str(tmp_path))
    activity.load(events.where(is_early))
    initial_watermark = activity.loaded_through()
    october_files = {
        file for file in activity.summary.read().inputFiles() if "=2025-10-" in file
    }

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace_partitions", interrupt)
        activity.refresh(events, cuts=[])
    assert activity.loaded_through() == initial_watermark

    activity.refresh(events, cuts=[date(2025, 12, 25)])
    activity.load(events.where(~is_early))
    summary = activity.summary.read()
    assert_matches_sql(
        summary, reference_sql(JOBS["refresh_daily_activity"]), sample_tables
    )
    assert october_files and october_files <= set(summary.inputFiles())


def test_merging_one_account_rewrites_one_bucket(spark, sample_tables, tmp_path):
    tables = {
        name: pq.read_table(f"{sample_tables}/{name}.parquet").to_pylist()
        for name in ("accounts", "account_updates")
    }
    job = JOBS["merge_account_changes"]
    target = StoredTable(spark, f"{tmp_path}/accounts")
    job(spark, sample_tables, output_dir=str(tmp_path))
    files_before = set(target.read().inputFiles())

    new_change = {
        "change_id": 10**9,
        "change_type": "update",
        "changed_at": datetime(2030, 1, 1),
    }
    tables["account_updates"].append(tables["account_updates"][0] | new_change)
    updated_dir = write_tables(tmp_path / "grown", tables)
    assert_matches_sql(
        job(spark, updated_dir, output_dir=str(tmp_path)),
        reference_sql(job),
        updated_dir,
    )
    assert (len(files_before), len(files_before - set(target.read().inputFiles()))) == (
        16,
        1,
    )


def test_overwriting_open_partition_preserves_other_files(
    spark, awkward_tables, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    snapshots = []

    def write_and_snapshot(*args, **kwargs):
        original_write(*args, **kwargs)
        snapshots.append(
            {(file, file.stat().st_mtime_ns) for file in tmp_path.rglob("*.parquet")}
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_snapshot)
    JOBS["write_partitioned"](spark, awkward_tables, output_dir=str(tmp_path))
    *_, before, after = snapshots
    assert {file.parent.name for file, _ in before ^ after} == {"status=open"}
    assert before & after


def test_open_partition_is_cleared_when_no_invoice_is_payable(spark, tmp_path):
    invoices = [
        {"invoice_id": invoice_id, "issued_on": date(2025, 1, 1), "status": status}
        for invoice_id, status in enumerate(["open", "paid"])
    ]
    result = JOBS["write_partitioned"](
        spark, write_tables(tmp_path, {"invoices": invoices})
    )
    assert result.select("status").collect() == [("paid",)]


@pytest.mark.parametrize("name", ["io_csv", "io_json", "io_orc", "write_partitioned"])
def test_export_fails_if_output_already_exists(spark, awkward_tables, tmp_path, name):
    JOBS[name](spark, awkward_tables, output_dir=str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        JOBS[name](spark, awkward_tables, output_dir=str(tmp_path))
