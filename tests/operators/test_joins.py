"""Test each join operator against its brute-force equivalent."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tallywick.operators.asof import asof_join
from tallywick.operators.intervals import interval_join
from tallywick.operators.joins import SALT, HotKeys, join_null_safe, lookup
from tallywick.operators.thresholds import count_at_most
from tallywick.session import session_settings
from tests.comparison import row_multiset, physical_plan


@pytest.fixture(scope="module")
def facts(spark):
    data = [(1, 0)] * 60 + [(1, n) for n in range(40)] + [(None, n) for n in range(50)]
    return spark.createDataFrame([*data, (2, 0), (4, 0)], "k INT, v INT")


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.sql(
        "VALUES (1, 'a'), (1, 'b'), (2, 'c'), (3, 'd'), (NULL, 'e') AS d(k, name)"
    )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(facts, dimension, how):
    assert row_multiset(lookup(facts, dimension, ["k"], how)) == row_multiset(
        facts.join(dimension, "k", how)
    )
    null_safe_df = lookup(facts, dimension, ["k"], how, null_safe=True)
    assert row_multiset(null_safe_df) == row_multiset(
        join_null_safe(facts, dimension, ["k"], how)
    )


def test_lookup_broadcasts_small_dimension(facts, dimension):
    assert "Exchange hashpartitioning" not in physical_plan(
        lookup(facts, dimension, ["k"])
    )


@pytest.mark.usefixtures("at_scale")
def test_lookup_salts_hot_keys_above_broadcast_threshold(facts, dimension):
    assert SALT in physical_plan(lookup(facts, dimension, ["k"]))
    assert {row.k for row in HotKeys.find(facts, ["k"]).table.collect()} == {1, None}


@pytest.mark.usefixtures("at_scale")
def test_floating_point_error_does_not_change_partition_assignment(
    spark, facts, dimension
):
    def get_partition_assignments(total):
        joined = lookup(facts.withColumn("total", F.lit(total)), dimension, ["k"])
        return row_multiset(joined.select("k", "v", F.spark_partition_id()))

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_partition_assignments(0.1 + 0.2 + 0.3) == get_partition_assignments(
            0.3 + 0.2 + 0.1
        )


def test_lookup_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        lookup(facts, dimension, ["k"], "full")


def test_null_safe_full_join_returns_single_key_column(spark, dimension):
    left = spark.sql("VALUES (NULL, 1), (9, 2) AS l(k, v)")
    joined = join_null_safe(left, dimension.where("name > 'c'"), ["k"], "full")
    assert row_multiset(joined) == Counter(
        [(None, 1, "e"), (9, 2, None), (3, None, "d")]
    )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize(
    ("tolerance", "expected"),
    [(None, [None, "a", "a", "c"]), (9, [None, "a", "a", None])],
)
def test_asof_join_is_inclusive_and_breaks_ties_by_highest_id(
    spark, tolerance, expected
):
    probes = spark.sql("VALUES (5), (10), (19), (40) AS probes(asked_at)")
    history = spark.sql(
        "VALUES (10, 1, 'a'), (20, 3, 'c'), (20, 2, 'b') AS h(set_at, id, value)"
    )
    joined = asof_join(probes, history, [], ["asked_at"], ["set_at", "id"], tolerance)
    assert [row.value for row in joined.orderBy("asked_at").collect()] == expected


def test_asof_join_rejects_ambiguous_columns(facts):
    with pytest.raises(ValueError, match="'v'"):
        asof_join(facts, facts, ["k"], ["v"], ["v"])


@pytest.mark.parametrize("seconds", [0, 7])
def test_interval_join_returns_each_pair_once(spark, seconds):
    rng = Random(3)
    left_rows, right_rows = (
        [(rng.randrange(2), rng.randrange(-30, 30)) for _ in range(60)]
        for _ in range(2)
    )
    left = spark.createDataFrame(left_rows, "k INT, a INT").withColumn(
        "x", F.timestamp_seconds("a")
    )
    right = spark.createDataFrame(right_rows, "k INT, b INT").withColumn(
        "y", F.timestamp_seconds("b")
    )
    pairs = interval_join(left, right, ["k"], "x", "y", timedelta(seconds=seconds))
    assert row_multiset(pairs.select("k", "a", "b")) == Counter(
        (k, a, b)
        for k, a in left_rows
        for right_k, b in right_rows
        if k == right_k and 0 <= b - a <= seconds
    )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("max_broadcast_items", [0, 1000])
def test_count_at_most_matches_aggregated_cross_join(spark, max_broadcast_items):
    rng = Random(5)
    amounts = [None, *range(9)]
    budgets = spark.createDataFrame(
        enumerate(rng.choices(amounts, k=40)), "id INT, budget INT"
    )
    item_rows = [
        (rng.choice(["a", "b", None]), rng.choice(amounts[:7])) for _ in range(50)
    ]
    items = spark.createDataFrame(
        [*item_rows, ("unpriced", None)], "kind STRING, price INT"
    )
    price_within_budget = F.when(F.col("price") <= F.col("budget"), F.col("price"))
    grouped = budgets.crossJoin(items).groupBy("id", "budget", "kind")
    expected = grouped.agg(F.count(price_within_budget), F.max(price_within_budget))
    with_duplicates = budgets.union(budgets.where("id < 5"))
    actual = count_at_most(
        with_duplicates, "budget", items, "kind", "price", max_broadcast_items
    )
    assert row_multiset(actual) == row_multiset(expected) + row_multiset(
        expected.where("id < 5")
    )
