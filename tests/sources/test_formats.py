from datetime import datetime
from itertools import product

import pytest

from tallywick.sources import formats
from tallywick.sources.tables import SchemaMismatch, require_schema
from tests.comparison import row_multiset

# Synthetic strings: all combinations of up to three characters that can break CSV or JSON parsing.
SPECIAL_CHARS = [
    '"',
    ",",
    "\\",
    "\r",
    "\n",
    " ",
    "\t",
    "\0",
    "#",
    "N",
    "\N{BYTE ORDER MARK}",
    "😀",
]
TEXTS = [
    None,
    *(
        "".join(chars)
        for size in range(4)
        for chars in product(SPECIAL_CHARS, repeat=size)
    ),
]


@pytest.mark.parametrize(
    ("write", "read"),
    [(formats.write_csv, formats.read_csv), (formats.write_json, formats.read_json)],
)
def test_round_trip_is_lossless(spark, tmp_path, write, read):
    times = [
        None,
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1, 1, 2),
        datetime(1582, 10, 10),
    ]
    data = [(i, text, times[i % len(times)], text) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(
        data, "id INT, middle STRING, at TIMESTAMP_NTZ, last STRING"
    )
    write(df, f"{tmp_path}/export")
    assert row_multiset(read(spark, f"{tmp_path}/export", df.schema)) == row_multiset(
        df
    )


def test_schema_mismatch_reports_all_errors(spark):
    with pytest.raises(
        SchemaMismatch, match="id is bigint, not int; name is missing, not string"
    ):
        require_schema(spark.range(1), "numbers", "id INT, name STRING")
