"""Small synthetic tables covering ties, duplicates, nulls and boundary values.

All names, addresses, phone numbers and malformed lines in this file are fictitious test data.
"""

import os
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

Rows = Sequence[Mapping[str, object]]


def _decimals(*values: str) -> list[Decimal | None]:
    return [None, *map(Decimal, values)]


# Daylight saving time transitions, plus month and year boundaries.
BASE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 10, 26, 0, 30),
    datetime(2025, 11, 1),
    datetime(2025, 11, 1),
    datetime(2025, 12, 31, 18),
]
TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 0.5, 1, 6, 12, 24, 168, 336)]
JITTERS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
TIMES = [
    base + offset + jitter
    for base in BASE_TIMESTAMPS
    for offset in TIME_OFFSETS
    for jitter in JITTERS
]
NEAR_EPOCH_TIMESTAMPS = [datetime(1970, 1, 1), datetime(1969, 12, 31, 20)] * 8
DATES = [
    start_date + timedelta(days=days)
    for start_date in (
        date(2023, 12, 31),
        date(2024, 12, 2),
        date(2025, 6, 30),
        date(2025, 10, 1),
    )
    for days in (0, 1, 29, 30, 31, 60, 61, 91, 92)
]

ACCOUNT_IDS = [1] * 12 + list(range(2, 14)) + [98, 99]
MEMBER_IDS = [None, 99] + [1] * 8 + list(range(2, 12))
PRODUCT_IDS = [None, 99] + [1] * 5 + list(range(2, 10))
INVOICE_IDS = [999] + [1] * 20 + list(range(2, 50))
AMOUNTS = _decimals(
    "0.00", "0.01", "5.00", "5.00", "-5.00", "10.00", "19.99", "1234.56"
)
CURRENCIES = [None, "USD", "USD", "USD", "EUR", "usd"]
EVENT_TYPES = [None, "", " view", "View", "error", "cart"] + [
    "view",
    "click",
    "purchase",
] * 3
STATUSES = [
    None,
    "",
    "paid",
    "paid",
    "paid",
    "open",
    "void",
    "paid/manual",
    "007",
    "a=%2F",
]
PRIORITIES = [None, "low", "normal", "urgent", "Urgent"]
TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "\\N",
        "null",
        '""',
        '"',
        "\\",
        'a\\"b',
        "#note",
        "a,b",
        "\t x ",
    ),
    *("one\r\ntwo\n\n \nthree\r\r\n", "\r", "\n", "x y", "😀" * 45, "long, " * 4000),
]
URLS = [
    *(
        None,
        "",
        "/product/1",
        "https:///x",
        "1://a/b",
        "a.example/x?ref=1",
        "https://:80",
    ),
    *(
        "https://A.example:8080/product/12/v3?a=1&ref=x",
        "https://a.example?ref=&ref",
        "x://a:/",
    ),
    *(
        "https://a.example/product/x#?ref=1",
        "http://a.example/٣/9 9?b=ref=1",
        "x://u:1@h/\n1",
    ),
]
PROPS = [
    *(
        None,
        "",
        "{}",
        "null",
        "[1]",
        '"k"',
        '{"k":1',
        '{"k":1} x',
        '{"k":1},{"k":2}',
        "{'k':1}",
    ),
    *(
        '{"k":"7"}',
        '{"k":7.0}',
        '{"k":1e2}',
        '{"K":1}',
        '{"k":9223372036854775808}',
        ' {"k":-3} ',
    ),
    *(
        '{"device":"phone","k":2}',
        '{"device":{"kind":5},"k":true}',
        '{"device":{"kind":""}}',
    ),
    *(
        '{"device":{"kind":"t\\u00e9l\\u00e9"},"flags":[1,null,"beta"]}',
        '{"flags":"beta"}',
    ),
    *(
        '{"flags":[["beta"],"Beta"]}',
        '{"a":1,"a":2,"k":4}',
        '{"device":[{"kind":"x"}]}',
    ),
    '{"k":1}]',
]
FORM_ANSWERS = {
    "staff": [
        None,
        "",
        " 12 ",
        "+007",
        "-2147483648",
        "2147483648",
        "1.0",
        "١",
        "5\n",
        "\t5",
    ],
    "budget": [
        None,
        "1.005",
        "-1.005",
        ".5",
        "5.",
        "1e3",
        "9999999999.994",
        "9999999999.995",
    ],
    "founded_on": [None, "2020-02-29", "2021-02-29", "2020"]
    + ["0000-01-01", "1582-10-10", "2020-2-1"],
    "consent": [None, "", "YES", " n ", "t", "1", "False", "yeſ"],
}
READING_TIMES = ["2025-10-31T23:59:00"] * 9 + [
    "2025-03-09T02:30:00",
    "2025-02-29T00:00:00",
]
READING_TIMES += [
    "2025-10-31T24:00:00",
    "2025-10-31T23:59:60",
    "2025-10-31 23:59:00",
    "",
]


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write tables to Parquet using the sample data schemas, filling missing columns with null."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        schema = pq.read_schema(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = Random(seed)

    def make_rows(
        size: int, key: str | None, duplicates: int = 0, **choices: Sequence
    ) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(size)
        ]
        if key:
            rows = [{key: row_id, **row} for row_id, row in enumerate(rows, start=1)]
        rows += rng.choices(rows, k=duplicates) + rows[:1] * duplicates
        return rng.sample(rows, len(rows))

    account_values = {
        "account_name": TEXTS,
        "country": [None, "NA", "NA", "NA", "us"],
        "segment": [None, "solo"],
        "plan_code": [None, "free", "team"],
        "seats": [None, 2_000_000_000],
    }
    field_names = [None, "area", "Area", ""]
    fields = make_rows(
        12, None, field_name=field_names, field_value=[None, "", "a", "b"]
    )
    tags = [None, "", " ", "bug", " Bug ", "\tbug", "DONNÉES", "😀"]
    tables = {
        "activity_log": make_rows(
            700,
            "event_id",
            duplicates=120,
            account_id=[None, *ACCOUNT_IDS],
            member_id=MEMBER_IDS,
            event_time=[None] * 10 + TIMES + NEAR_EPOCH_TIMESTAMPS,
            received_at=TIMES,
            event_type=EVENT_TYPES,
            product_id=PRODUCT_IDS,
            amount=AMOUNTS,
            duration_ms=[
                None,
                -1,
                0,
                1,
                200,
                1000,
                1001,
                5000,
                2**29 - 1,
                2**29,
                2**31 - 1,
            ],
            url=URLS,
            props=PROPS,
        ),
        "accounts": make_rows(
            60,
            "account_id",
            parent_id=[None, None, None, 77, *range(1, 61)],
            balance=AMOUNTS,
            created_at=TIMES + NEAR_EPOCH_TIMESTAMPS,
            signup_form=[None, {}] * 4 + make_rows(60, None, **FORM_ANSWERS),
            **account_values,
        ),
        "account_updates": make_rows(
            150,
            "change_id",
            duplicates=20,
            account_id=ACCOUNT_IDS,
            change_type=["insert", "update", "update", "delete", "heartbeat", "Delete"],
            changed_at=TIMES,
            received_at=TIMES,
            **account_values,
        ),
        "members": make_rows(
            60,
            "member_id",
            account_id=[None, *range(1, 30)],
            full_name=[None, "", " \t", "Zoë  Weiß", "Zoë\r\nZ ", "😀a😀b", "Жйк"],
            email=[None, " ", "none", "É@x", "é@x", " A1@X "] * 3
            + [f"a{n}@x" for n in range(40)],
            phone=[None, "123456"] * 10
            + [f"{s}555-01{n}" for n in range(10, 40) for s in "+ "],
            signed_up_at=TIMES,
            channel=[None, "ads", "organic"],
            test_group=[None, "control", "treatment", "Control"],
        )
        + [{"member_id": 10**15, "signed_up_at": TIMES[0], "test_group": "alone"}],
        "invoices": make_rows(
            300,
            "invoice_id",
            account_id=[None, *ACCOUNT_IDS],
            issued_on=DATES,
            due_on=[None, *DATES],
            status=STATUSES,
            currency=CURRENCIES,
            total=AMOUNTS,
        ),
        "invoice_lines": make_rows(
            400,
            None,
            duplicates=40,
            invoice_id=INVOICE_IDS,
            line_no=[1, 2, 3],
            product_id=PRODUCT_IDS,
            quantity=[None, -1, 0, 1, 1, 1, 2, 3, 2**31 - 1],
            unit_price=AMOUNTS + _decimals("99999999.99"),
            discount=_decimals("0.00", "0.50", "1.00", "-9.99"),
            tax_rate=_decimals("0.00", "0.19", "9.99"),
        ),
        "payments": [
            {**row, "revision": revision}
            for revision, size in ((1, 80), (2, 50), (3, 20))
            for row in make_rows(
                size,
                "payment_id",
                duplicates=5,
                invoice_id=[None, 999] * 5 + INVOICE_IDS,
                status=["settled", "settled", "failed", "Settled"],
                amount=AMOUNTS,
                paid_at=[None, *TIMES],
                received_at=TIMES,
            )
        ],
        "subscriptions": make_rows(
            90,
            "subscription_id",
            account_id=ACCOUNT_IDS,
            product_id=PRODUCT_IDS,
            starts_on=DATES,
            ends_on=[None, None, *DATES],
            monthly_fee=AMOUNTS,
        ),
        "tickets": make_rows(
            120,
            "ticket_id",
            account_id=[None, *ACCOUNT_IDS],
            opened_at=TIMES,
            closed_at=[None] * 20 + TIMES,
            priority=PRIORITIES,
            subject=TEXTS,
            body=TEXTS,
            tags=[None, *(rng.choices(tags, k=size) for size in range(8))],
            custom_fields=[
                None,
                *(rng.choices([None, *fields], k=size) for size in range(9)),
            ],
            escalated=[None, True, False],
        ),
        "meter_feed": [
            {**row, "raw_line": _random_raw_line(rng, row["file_format"])}
            for row in make_rows(
                900,
                "line_id",
                file_name=["a"],
                file_format=["csv", "json"],
                landed_at=TIMES,
            )
        ],
        "products": make_rows(
            20,
            "product_id",
            product_name=["a", "a", "B", " a", "", "￮", "😀"],
            category=[None, "tools", "Tools", "data"],
            list_price=AMOUNTS,
        ),
        "fx_rates": make_rows(
            40,
            "rate_id",
            currency=["USD", "EUR"],
            rate_date=DATES[3:],
            usd_rate=_decimals("1.000000", "0.500000", "0.499999", "999.999999"),
            published_at=TIMES,
        ),
        "lineitem": make_rows(
            300,
            None,
            duplicates=10,
            l_orderkey=range(1, 34),
            l_quantity=[None, 1.0],
            l_extendedprice=[
                None,
                float("nan"),
                float("inf"),
                0.125,
                -0.125,
                1.005,
                19.99,
                1e15,
            ],
            l_discount=[None, float("-inf"), 0.0, 0.045, 0.125, 1.5],
            l_returnflag=[None, "R", "r", "N", "A"],
            l_shipdate=[
                None,
                datetime(1997, 1, 1),
                datetime(1998, 1, 1),
                datetime(1996, 12, 31),
            ],
        ),
        "orders": make_rows(
            30,
            "o_orderkey",
            o_custkey=[None, *range(1, 10)],
            o_orderdate=[None, *BASE_TIMESTAMPS],
        ),
        "customer": make_rows(8, "c_custkey", c_nationkey=[None, 1, 1, 2, 3, 3, 9]),
        "nation": make_rows(3, "n_nationkey", n_regionkey=[1, 2]),
        "region": [
            {"r_regionkey": 1, "r_name": "NORTH"},
            {"r_regionkey": 2, "r_name": "SOUTH"},
        ],
    }
    return tables | {"tickets_later": _mutate_tickets(rng, tables["tickets"])}


def _mutate_tickets(rng: Random, tickets: Rows) -> Rows:
    """Return a snapshot with three tickets deleted, one inserted and some values resampled."""
    columns = sorted(tickets[0].keys() - {"ticket_id"})
    columns_to_update = (rng.sample(columns, rng.randrange(3)) for _ in tickets)
    updated_tickets = [
        {**ticket, **{name: rng.choice(tickets)[name] for name in names}}
        for ticket, names in zip(tickets[3:], columns_to_update)
    ]
    return [*updated_tickets, {**tickets[0], "ticket_id": 999}]


def _random_raw_line(rng: Random, file_format: str) -> str | None:
    line = _random_csv_line(rng) if file_format == "csv" else _random_json_line(rng)
    header = "reading_id,meter,note,measured_at,quantity"
    return rng.choice(
        [line] * 30 + [None, "", " ", header, line[:-9], f"{line},", f"[{line}]"]
    )


def _random_csv_line(rng: Random) -> str:
    long_note = '"' + 'x"",' * 20_000 + '"'
    field_choices = [
        [
            "r1",
            '"r1"',
            "r2",
            " r2",
            f"r{rng.randrange(200)}",
            f"r{rng.randrange(200)}",
            '""',
        ],
        ["m"] * 8 + [""],
        [
            "",
            '""',
            '""""',
            '"a,""b"""',
            "c\\",
            '"d\ne"',
            " f ",
            long_note,
            'g"h',
            '"i"j',
            '"k',
        ],
        READING_TIMES,
        ["0", "007.5", '"1.25"', "999999999.999"] * 3
        + ["1234567890", "1.2345", "-1", "1.", ""],
    ]
    return ",".join(rng.choice(values) for values in field_choices)


def _random_json_line(rng: Random) -> str:
    numbers = ["0", "1.0005", "2.5e2", "0.0004", "999999999"] * 2 + [
        "999999999.0001",
        "-0.0001",
    ]
    field_choices = {
        "reading_id": [
            '"r1"',
            '"\\u00721"',
            *[f'"r{rng.randrange(200)}"'] * 6,
            '""',
            "5",
        ],
        "meter": ['{"code":"m"}'] * 12 + ['"m"', '{"code":1}', "null", None],
        "note": [None, '""', '" a\\n\\"b"', "7", '{"quantity":1}'],
        "measured_at": [f'"{time}"' for time in READING_TIMES],
        "quantity": [*numbers, '"1"', "true", "1e99", "null", "null", None, None],
        "qty": [*numbers, None],
    }
    fields = [(name, rng.choice(values)) for name, values in field_choices.items()]
    pairs = [f'"{name}": {value}' for name, value in fields if value is not None]
    return "{" + ",".join(rng.sample(pairs, len(pairs))) + "}"
