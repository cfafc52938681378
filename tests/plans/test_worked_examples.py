"""Boundary-case tests for reports, using small inputs and hand-calculated expected results.

All addresses, phone numbers and feed lines in this file are synthetic test data.
"""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallywick.plans.catalog import all_jobs, reference_sql
from tests.comparison import assert_matches_sql
from tests.made_up_tables import write_tables

JOBS = all_jobs()
MONDAY = datetime(2025, 10, 6)
REPORT_DATE = date(2025, 12, 31)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
# Defaults for non-nullable columns that are irrelevant to a test case.
COLUMN_DEFAULTS = {
    **dict.fromkeys(
        "received_at created_at signed_up_at opened_at landed_at".split(), MONDAY
    ),
    **dict.fromkeys(["issued_on", "starts_on"], REPORT_DATE),
    **dict.fromkeys(["product_name", "file_name", "status"], "any"),
    **dict.fromkeys(["account_id", "revision", "line_no"], 1),
}
ROW_ID_COLUMNS = [
    "event_id",
    "change_id",
    "subscription_id",
    "ticket_id",
    "line_id",
    "payment_id",
]


def table(columns, *rows):
    return [
        {
            **COLUMN_DEFAULTS,
            **dict.fromkeys(ROW_ID_COLUMNS, row_id),
            **dict(zip(columns.split(), row)),
        }
        for row_id, row in enumerate(rows, 1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Run a job on the given tables and return its sorted rows with doubles rounded."""

    def run_job(job_name, **tables):
        result = JOBS[job_name](spark, write_tables(tmp_path, tables))
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in result.orderBy(result.columns).collect()
        ]

    return run_job


def test_subscription_survival(report):
    start = date(2025, 1, 1)
    ended = [(start, start + days * DAY) for days in (0, 29, 30, 31, 50, 100)]
    active_for_40_days = (REPORT_DATE - 40 * DAY, None)
    subscriptions = table("starts_on ends_on", *ended, active_for_40_days)
    assert report(
        "subscription_survival", subscriptions=subscriptions, products=[]
    ) == [
        (None, 0, 6, 2, round(4 / 6, 6)),
        (None, 1, 4, 2, round(4 / 6 * 3 / 4 * 1 / 2, 6)),
        (None, 2, 1, 0, 0.25),
        (None, 3, 1, 1, 0.0),
    ]


def test_one_fifth_of_training_subscriptions_churn_within_30_days(spark):
    curve = JOBS["subscription_survival"](spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")
    first_period = curve.where("category = 'training' AND period_no = 0").first()
    assert round(first_period.survival, 3) == 0.794


def test_subscription_coverage(report):
    day = [date(2025, 1, day_of_month) for day_of_month in range(1, 9)]
    periods = [
        (day[0], day[2]),
        (day[2], day[3]),
        (day[4], None),
        (day[5], day[6]),
        (day[3],) * 2,
    ]
    assert report(
        "subscription_coverage", subscriptions=table("starts_on ends_on", *periods)
    ) == [
        (1, 1, day[0], day[3], 2, None),
        (1, 2, day[4], None, 2, 1),
    ]


def test_recurring_revenue_movements(report):
    subscriptions = table(
        "account_id starts_on ends_on monthly_fee",
        (1, date(2025, 1, 31), None, 10),
        (1, date(2025, 2, 1), date(2025, 3, 31), 5),
        (2, date(2025, 1, 1), date(2025, 2, 1), 7),
        (3, date(2025, 3, 1), date(2025, 3, 31), 99),
    )
    assert report("recurring_revenue_movements", subscriptions=subscriptions) == [
        (date(2025, 1, 1), 0, 17, 0, 0, 0, 17, 2),
        (date(2025, 2, 1), 17, 0, 5, 0, 7, 15, 1),
        (date(2025, 3, 1), 15, 0, 0, 5, 0, 10, 1),
    ]


def test_receivables_aging(report):
    invoice_rows = [
        (days, REPORT_DATE - days * DAY, 10) for days in (0, 30, 31, 90, 91, 92)
    ]
    payments = table(
        "payment_id revision invoice_id status amount",
        (1, 1, 30, "settled", 10),
        (1, 2, 30, "reversed", 10),
        (2, 1, 90, "settled", 4),
        (3, 1, 92, "settled", 11),
    )
    invoices = table("invoice_id due_on total", *invoice_rows)
    aging_rows = report("receivables_aging", invoices=invoices, payments=payments)
    assert [row[3:] for row in aging_rows] == [
        (0, 10, 0, "not_due"),
        (0, 10, 30, "1_30"),
        (0, 10, 31, "31_90"),
        (4, 6, 90, "31_90"),
        (0, 10, 91, "over_90"),
        (11, -1, 92, "credit"),
    ]


def test_reconcile_invoice_totals(report):
    totals = enumerate([*map(Decimal, ["11.01", "11.02", "10.98"]), None, 11, 11], 1)
    half_off_plus_tax = (2, 10, Decimal("0.50"), Decimal("0.10"))
    lines = [(invoice_id, *half_off_plus_tax) for invoice_id in (1, 1, 2, 3, 4)] + [
        (5, 2, None)
    ]
    discrepancies = report(
        "reconcile_invoice_totals",
        invoices=table("invoice_id total", *totals),
        invoice_lines=table("invoice_id quantity unit_price discount tax_rate", *lines),
    )
    assert [(row[0], *row[-2:]) for row in discrepancies] == [
        (2, 11, "overbilled"),
        (3, 11, "underbilled"),
        (4, 11, "no_total"),
        (5, None, "unpriced_lines"),
        (6, None, "no_lines"),
    ]


def test_billing_trend_forecast(report):
    invoices = table(
        "invoice_id account_id currency issued_on total",
        (1, 1, "USD", date(2025, 1, 31), 21),
        (2, 2, "USD", date(2025, 2, 1), 5),
        (3, 2, "USD", date(2025, 6, 1), 5),
    )
    assert report("billing_trend_forecast", invoices=invoices) == [
        (1, "USD", 6, -3, 11, -7)
    ]


def test_revenue_concentration(report):
    amounts = [(1, 90), (1, -10), (2, 15), (3, 5), (4, 0)]
    events = table(
        "member_id amount event_type", *((*row, "purchase") for row in amounts)
    )
    assert report("revenue_concentration", activity_log=events + events[:1]) == [
        (1, 80, 1, 80, 0.8, "A"),
        (2, 15, 2, 95, 0.95, "B"),
        (3, 5, 3, 100, 1.0, "C"),
    ]


def test_products_bought_together(report):
    baskets = [(1, 2, 2), (1, 2, 3), (1, 2, 3), (1,), (4,)]
    lines = [
        (index, product, 1)
        for index, basket in enumerate(baskets)
        for product in basket
    ]
    lines = table("invoice_id product_id quantity", *lines, (0, 3, -1))
    assert report("products_bought_together", invoice_lines=lines) == [
        (1, 2, 3, 4, 3, 0.75, 1.25)
    ]


def test_account_hierarchy(report):
    edges = [(1, 99, 1), (2, 1, None), (3, 2, 5), (4, 4, 1), (5, 4, 1)]
    assert report(
        "account_hierarchy", accounts=table("account_id parent_id seats", *edges)
    ) == [
        (1, 1, 0, 3, 6, False),
        (2, 1, 1, 2, 5, False),
        (3, 1, 2, 1, 5, False),
        (4, None, None, None, None, True),
        (5, None, None, None, None, True),
    ]


def test_revenue_by_region_year(report):
    lines = [
        (1, "N", 0.125, 0.125),
        (1, "A", None, 0.0),
        (1, "R", 9.0, 0.0),
        (2, "N", 9.0, 0.0),
    ]
    assert report(
        "revenue_by_region_year",
        lineitem=table("l_orderkey l_returnflag l_extendedprice l_discount", *lines),
        orders=table(
            "o_orderkey o_custkey o_orderdate", (1, 1, datetime(1997, 1, 1) - TICK)
        ),
        customer=table("c_custkey c_nationkey", (1, 1)),
        nation=table("n_nationkey n_regionkey", (1, 1)),
        region=table("r_regionkey r_name", (1, "NORTH")),
    ) == [("NORTH", 1996, 2, 13 * 87)]


def test_sessionize_visits(report):
    times = [MONDAY, MONDAY + 30 * MINUTE, MONDAY + 60 * MINUTE + TICK]
    event_rows = zip([1] * 3, times, "abc", ["purchase", "view", "view"], [5, 7, 9])
    events = table("member_id event_time url event_type amount", *event_rows)
    assert report("sessionize_visits", activity_log=events * 2) == [
        (1, 1, times[0], times[1], "a", "b", 2, 5),
        (1, 2, times[2], times[2], "c", "c", 1, 0),
    ]


def test_page_transitions(report):
    events = table(
        "member_id event_time url",
        (1, MONDAY, "https://shop.example/home"),
        (1, MONDAY + MINUTE, "no address"),
        (1, MONDAY + 30 * MINUTE, "https://shop.example/cart"),
        (2, MONDAY, "https://shop.example/home"),
        (2, MONDAY + 30 * MINUTE + TICK, "https://shop.example/cart"),
    )
    assert report("page_transitions", activity_log=events * 2) == [
        ("/cart", None, 2, 1.0),
        ("/home", None, 1, 0.5),
        ("/home", "/cart", 1, 0.5),
    ]


def test_funnel_conversion(report):
    steps = ["view", "click", "cart", "purchase"]
    delays = {
        1: [0 * DAY, TICK, DAY, 7 * DAY],
        2: [0 * DAY, TICK, DAY, 7 * DAY + TICK],
        3: [0 * DAY, 0 * DAY, DAY, 2 * DAY],
    }
    events = [
        (member, step, MONDAY + delay)
        for member in delays
        for step, delay in zip(steps, delays[member])
    ]
    assert report(
        "funnel_conversion",
        activity_log=table("member_id event_type event_time", *events),
        members=table("member_id channel", *((member, "ads") for member in delays)),
    ) == [("ads", 3, 2, 2, 1, round(1 / 3, 6))]


def test_cohort_retention(report):
    times = [
        MONDAY - TICK,
        MONDAY + 7 * DAY - TICK,
        MONDAY + 14 * DAY,
        MONDAY + 15 * DAY,
    ]
    assert report(
        "cohort_retention",
        members=table(
            "member_id signed_up_at", (1, MONDAY), (2, MONDAY + 7 * DAY - TICK)
        ),
        activity_log=table("member_id event_time", *((1, time) for time in times)),
    ) == [(MONDAY.date(), 0, 2, 1, 0.5), (MONDAY.date(), 2, 2, 1, 0.5)]


def test_rolling_active_members(report):
    events = table(
        "member_id event_time", (1, MONDAY), (1, MONDAY), (2, MONDAY + 29 * DAY)
    )
    daily_rows = report("rolling_active_members", activity_log=events)
    assert [row[1:] for row in daily_rows] == [
        (1, 1, 1, 1.0),
        *[(0, 1, 1, 0.0)] * 6,
        *[(0, 0, 1, 0.0)] * 21,
        (0, 0, 0, None),
        (1, 1, 1, 1.0),
    ]


def test_activity_by_plan_at_time(report):
    changed_at = MONDAY + MINUTE
    deleted_at = MONDAY + 2 * MINUTE
    events = [
        (1, changed_at - TICK, 1),
        (1, changed_at, 2),
        (1, deleted_at, 3),
        (2, changed_at, 4),
    ]
    changes = [
        ("update", changed_at, "a"),
        ("update", changed_at, "team"),
        ("delete", deleted_at, None),
    ]
    activity_by_plan = report(
        "activity_by_plan_at_time",
        accounts=table("account_id plan_code", (1, "free")),
        account_updates=table("change_type changed_at plan_code", *changes),
        activity_log=table("account_id event_time amount", *events),
    )
    assert [row[1:] for row in activity_by_plan] == [
        ("active", "free", 1, 1, 1),
        ("active", "team", 1, 1, 2),
        ("deleted", None, 1, 1, 3),
        ("unknown", None, 1, 1, 4),
    ]


def test_experiment_readout(report):
    assignments = enumerate(["control", "control", "treatment", "treatment"], 1)
    events = [
        (1, 6, "purchase"),
        (3, 4, "purchase"),
        (4, 12, "purchase"),
        (2, 50, "cart"),
    ]
    assert report(
        "experiment_readout",
        members=table("member_id test_group", *assignments),
        activity_log=table("member_id amount event_type", *events) * 2,
    ) == [("control", 2, 1, 0.5, 3, 18, None), ("treatment", 2, 2, 1, 8, 32, 1)]


def test_member_identity_groups(report):
    members = table(
        "member_id email phone",
        (1, " A@b.example", None),
        (2, "a@b.example", "555-0100"),
        (3, "none", "(555) 0100"),
        (4, "none", "555010"),
        (5, None, "555010"),
    )
    groups = report("member_identity_groups", members=members)
    assert groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_arrival_lateness(report):
    delays = [timedelta(seconds=seconds) for seconds in (-1, 0, 600, 600.9, 700)]
    events = table("event_time", *((MONDAY - delay,) for delay in delays), (None,))
    lateness = report("arrival_lateness", activity_log=events + events[:1])
    assert lateness == [(MONDAY.date(), 5, 1, 1, 600, 696, 700)]


def test_detect_activity_anomalies(report):
    daily_counts = {1: [8, 12] * 14 + [0, 0], 2: [1] + [0] * 26 + [50, 9, 10]}
    event_rows = [
        (account_id, MONDAY + day * DAY)
        for account_id, series in daily_counts.items()
        for day, count in enumerate(series)
        for _ in range(count)
    ]
    events = table("account_id event_time", *event_rows)
    assert report("detect_activity_anomalies", activity_log=events * 2) == [
        (1, MONDAY.date() + 28 * DAY, 0, 10, 2, -5),
        (1, MONDAY.date() + 29 * DAY, 0, 10, 2, -5),
        (2, MONDAY.date() + 29 * DAY, 10, 0, 0, 10),
    ]


def test_build_account_overview(report):
    events = [
        (MONDAY, "purchase", 5),
        (MONDAY + MINUTE, "cart", 9),
        (None, "purchase", 1),
    ]
    fees = [(None, 3), (REPORT_DATE + DAY, 4), (REPORT_DATE, 50), (None, -1)]
    assert report(
        "build_account_overview",
        accounts=table("account_id", (1,), (2,)),
        members=table("member_id", (1,), (2,)),
        activity_log=table("event_time event_type amount", *events) * 2,
        subscriptions=table("ends_on monthly_fee", *fees),
        invoices=table("invoice_id status", (1, None), (2, "void")),
        tickets=table("closed_at", (None,), (MONDAY,)),
    ) == [
        (1, 2, 3, 1, MONDAY + MINUTE, 6, 7, 1, REPORT_DATE, 2, 1),
        (2, 0, 0, 0, None, 0, 0, 0, None, 0, 0),
    ]


def test_purge_deleted_accounts(report):
    changes = [(1, "delete"), (1, "heartbeat"), (2, "delete"), (2, "update")]
    simultaneous_changes = [(MONDAY, *change) for change in changes]
    owner_keys = [(1, None), (2, 10), (2, 20), (None, None)]
    assert report(
        "purge_deleted_accounts",
        account_updates=table(
            "changed_at account_id change_type", *simultaneous_changes
        ),
        accounts=table("account_id parent_id", (1, 1), (2, 1), (3, 99)),
        members=table("member_id account_id", (10, 1), (20, 2)),
        subscriptions=[],
        invoices=table("invoice_id account_id", (100, 1), (200, None)),
        activity_log=table("account_id member_id", *owner_keys) * 2,
        tickets=table("account_id member_id", *owner_keys),
        invoice_lines=table("invoice_id", (100,), (999,)),
        payments=table("invoice_id", (100,), (None,)),
    ) == [
        ("accounts", 1, 2, 1, 5),
        ("activity_log", 4, 4, 0, 14),
        ("invoice_lines", 1, 1, 0, 999),
        ("invoices", 1, 1, 0, 200),
        ("members", 1, 1, 0, 20),
        ("payments", 1, 1, 0, 2),
        ("subscriptions", 0, 0, 0, 0),
        ("tickets", 2, 2, 0, 7),
    ]


def test_meter_usage_daily(report):
    def make_json_row(reading_id, meter, quantity):
        return (
            "json",
            f'{{"reading_id": "{reading_id}", "meter": {{"code": "{meter}"}}, '
            f'"measured_at": "2025-10-06T23:59:59", "qty": {quantity}}}',
        )

    feed = table(
        "file_format raw_line",
        ("csv", "r1,other,,2025-10-05T00:00:00,9"),
        make_json_row("r1", "m", 0.0005),
        make_json_row("r2", "m", 0.0005),
        ("csv", "r2,m,,2025-10-06T00:00:00,broken"),
        ("csv", "R2,m,,2025-10-06T00:00:00,0"),
    )
    usage = report("meter_usage_daily", meter_feed=feed)
    assert usage == [("m", MONDAY.date(), 3, Decimal("0.002"))]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_meter_usage_aggregates_accepted_csv_and_json_readings(spark, request, tables):
    csv_sql, json_sql = (
        reference_sql(JOBS[f"ingest_{fmt}_feed"]) for fmt in ("csv", "json")
    )
    expected_sql = f"""
        SELECT meter, CAST(measured_at AS DATE) AS usage_date,
               count(*) AS reading_count, sum(quantity) AS total_quantity
        FROM (SELECT DISTINCT ON (reading_id) * FROM (({csv_sql}) UNION ALL ({json_sql}))
              WHERE verdict = 'loaded' ORDER BY line_id DESC)
        GROUP BY ALL"""
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        JOBS["meter_usage_daily"](spark, tables_dir), expected_sql, tables_dir
    )
