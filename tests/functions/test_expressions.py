"""Edge-case tests for column expressions. The malformed CSV and JSON inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tallywick.functions import json_values, numbers, text, times
from tallywick.functions.csv_lines import field_value, split_fields


def assert_expression_results(spark, data_type, expression, cases):
    df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    results = [row[0] for row in df.select(expression(F.col("x"))).collect()]
    assert dict(zip(cases, results)) == cases


def test_round_to_whole(spark):
    cases = {
        0.49999999999999994: 0,
        0.5: 1,
        -2.5: -3,
        2.0**52 + 1: 2**52 + 1,
        1e20: 10**20,
    }
    non_finite_cases = {float("inf"): None, float("nan"): None, None: None}
    assert_expression_results(
        spark, "DOUBLE", numbers.round_to_whole, cases | non_finite_cases
    )


def test_floor_log2_is_exact_around_every_power_of_two(spark):
    values = [
        2**exponent + offset for exponent in range(1, 31) for offset in (-1, 0, 1)
    ] + [2**31 - 1]
    cases = {value: value.bit_length() - 1 for value in values}
    assert_expression_results(
        spark, "INT", numbers.floor_log2, cases | {0: None, -1: None}
    )


def test_percent_of_rounds_half_up(spark):
    cases = {1: Decimal("0.00"), 2: Decimal("0.01"), 40_000: Decimal("100.00")}
    assert_expression_results(
        spark, "BIGINT", lambda part: numbers.percent_of(part, F.lit(40_000)), cases
    )


def test_pad_left_does_not_truncate(spark):
    cases = {"7": "007", "12345": "12345", None: None}
    assert_expression_results(
        spark, "STRING", lambda code: text.pad_left(code, 3, "0"), cases
    )


def test_timestamps_round_trip_through_epoch_micros(spark):
    in_daylight_saving_gap = datetime(2025, 3, 9, 2, 30)
    timestamps = [
        in_daylight_saving_gap,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(9999, 1, 1),
    ]
    assert_expression_results(
        spark,
        "TIMESTAMP_NTZ",
        lambda column: times.from_epoch_micros(times.epoch_micros(column)),
        {timestamp: timestamp for timestamp in timestamps},
    )


def test_csv_parsing_follows_rfc_4180(spark):
    cases = {
        'a,"b,""c"""': ["a", 'b,"c"'],
        ',""': [None, None],
        " a ,\\": [" a ", "\\"],
        "a": None,
        "a,b,": None,
        'a,"b': None,
        'a,b"': None,
        'a, "b"': None,
        "a,b\n": None,
    }
    assert_expression_results(
        spark,
        "STRING",
        lambda line: F.transform(split_fields(line, 2), field_value),
        cases,
    )


def test_json_parsing_requires_single_valid_object(spark):
    cases = {
        '\n{"k": 1} ': 1,
        '{"k": 1, "k": 2}': 2,
        '{"k": -9223372036854775808}': -(2**63),
        '{"k": 1} {"k": 2}': None,
        '{"k": 1},0] trailing': None,
        '{"k": 1, "x": NaN}': None,
        '{"k": 01}': None,
        '{"k": 1,}': None,
    }
    df = spark.createDataFrame([(value,) for value in cases], "text STRING")
    int_value = json_values.as_integer(
        json_values.get_variant_at_path(F.col("parsed"), "$.k")
    )
    with json_values.allow_duplicate_json_keys(spark):
        parsed_df = json_values.with_json_object(df, "text", "parsed")
        assert dict(parsed_df.select("text", int_value).collect()) == cases
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_distinguishes_oversized_json_from_malformed_json(spark):
    def make_json_objects(depth, num_digits, key_length):
        return [
            f'{{"k": {"[" * depth}{"]" * depth}}}',
            f'{{"k": {"1" * num_digits}}}',
            f'{{"{"k" * key_length}": 1}}',
        ]

    texts = [
        *make_json_objects(998, 1_000, 49_990),
        *make_json_objects(999, 1_001, 50_001),
        '{"k": 1',
    ]
    df = spark.createDataFrame([(value,) for value in texts], "text STRING")
    is_oversized = json_values.may_exceed_parser_limits(F.col("text"))
    status = F.when(F.col("parsed").isNotNull(), "read").when(is_oversized, "oversized")
    actual = json_values.with_json_object(df, "text", "parsed").select(status).collect()
    assert [row[0] for row in actual] == ["read"] * 3 + ["oversized"] * 3 + [None]
