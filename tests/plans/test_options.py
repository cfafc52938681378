"""Tests for job options, physical plans, and cases the reference SQL cannot express."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tallywick.operators.slicing import SLICE
from tallywick.plans.catalog import all_jobs, reference_sql
from tallywick.session import session_settings
from tests.comparison import assert_matches_sql, physical_plan, rows_per_scan
from tests.made_up_tables import write_tables

JOBS = all_jobs()
SAMPLE_TIMESTAMP = datetime(2025, 1, 1)


def test_strict_cast_fails_only_on_invalid_value(spark, tmp_path):
    def run_strict_cast(staff):
        account = {
            "account_id": 1,
            "created_at": SAMPLE_TIMESTAMP,
            "signup_form": {"staff": staff},
        }
        tables_dir = write_tables(tmp_path / staff, {"accounts": [account]})
        return JOBS["cast_values"](spark, tables_dir, strict=True).collect()

    assert run_strict_cast("12") == [(1, 12, None, None, None, 0)]
    with pytest.raises(PySparkException, match="Cannot convert staff: 'twelve'"):
        run_strict_cast("twelve")


@pytest.mark.parametrize(
    ("how", "unmatched"), [("left", "only_2024"), ("right", "only_2025")]
)
def test_left_and_right_outer_joins(spark, sample_tables, how, unmatched):
    job = JOBS["join_outer"]
    expected_sql = f"SELECT * FROM ({reference_sql(job)}) WHERE presence IN ('both', '{unmatched}')"
    assert_matches_sql(job(spark, sample_tables, how=how), expected_sql, sample_tables)


def test_parameterized_query_prevents_sql_injection(spark, sample_tables):
    injection_payload = "x' OR '1' = '1"
    assert JOBS["sql_query"](
        spark, sample_tables, wanted_status=injection_payload
    ).isEmpty()


@pytest.mark.parametrize("urgent_accounts", [[], [None], [1], [1, None]], ids=str)
def test_membership_follows_three_valued_logic(spark, tmp_path, urgent_accounts):
    members = [
        {
            "member_id": member_id,
            "account_id": account_id,
            "signed_up_at": SAMPLE_TIMESTAMP,
        }
        for member_id, account_id in enumerate([1, 2, None])
    ]
    tickets = [
        {
            "ticket_id": ticket_id,
            "account_id": account_id,
            "opened_at": SAMPLE_TIMESTAMP,
            "priority": "urgent",
        }
        for ticket_id, account_id in enumerate(urgent_accounts)
    ]
    tables_dir = write_tables(tmp_path, {"members": members, "tickets": tickets})
    job = JOBS["subquery_membership"]
    assert_matches_sql(job(spark, tables_dir), reference_sql(job), tables_dir)


def test_months_are_reported_without_subscription_revenue(spark, tmp_path):
    unpriced_subscriptions = [
        {"subscription_id": month, "account_id": 1, "starts_on": date(2025, month, 9)}
        for month in (1, 3)
    ]
    tables_dir = write_tables(tmp_path, {"subscriptions": unpriced_subscriptions})
    report = JOBS["recurring_revenue_movements"](spark, tables_dir)
    assert sorted(report.collect()) == [
        (date(2025, month, 1), *[0] * 7) for month in (1, 2, 3)
    ]


def test_case_conversion_uses_full_unicode_mapping(spark, tmp_path):
    # Synthetic name and email address.
    member = {
        "member_id": 1,
        "full_name": "ﬁß ΟΔΌΣ",
        "email": "İΣ",
        "signed_up_at": SAMPLE_TIMESTAMP,
    }
    tables_dir = write_tables(tmp_path, {"members": [member]})
    cleaned = JOBS["fn_string"](spark, tables_dir).first()
    assert (cleaned.upper_name, cleaned.email_key) == ("FISS ΟΔΌΣ", "İΣ".lower())
    assert JOBS["udf_scalar"](spark, tables_dir).first().search_key == "ﬁß οδος"
    assert spark.sql("SELECT search_key('Éa')").first()[0] == "ea"


def test_parquet_scan_prunes_columns(spark, sample_tables):
    plan = physical_plan(JOBS["scan_parquet"](spark, sample_tables))
    assert (
        "struct<l_orderkey:bigint,l_quantity:double,l_shipdate:timestamp_ntz>" in plan
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "name", ["window_rank", "window_distribution", "window_rows", "sessionize_visits"]
)
def test_sliced_windows_scan_input_once(spark, sample_tables, name):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        result = JOBS[name](spark, sample_tables)
    assert SLICE in physical_plan(result)
    assert len(rows_per_scan(result)) == 1


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "name",
    [
        "join_cross",
        "join_interval",
        "join_asof",
        "subquery_membership",
        "ticket_backlog",
    ],
)
def test_plans_avoid_cartesian_and_nested_loop_joins(spark, awkward_tables, name):
    plan = physical_plan(JOBS[name](spark, awkward_tables))
    assert "CartesianProduct" not in plan
    assert "NestedLoop" not in plan


@pytest.mark.parametrize(
    "name", ["project", "cast_values", "fn_array", "fn_map", "fn_string"]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample_tables, name):
    plan = physical_plan(JOBS[name](spark, sample_tables))
    assert "Exchange" not in plan
    assert "Python" not in plan
