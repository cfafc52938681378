"""Tests for frequent pairs, row repetition, quantiles, sketches and user-defined aggregates."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywick.operators.baskets import frequent_pairs
from tallywick.operators.quantiles import exact_quantiles
from tallywick.operators.sets import repeat_rows
from tallywick.operators.sketches import frequent_values
from tallywick.operators.user_functions import Aggregate, aggregate_groups, expand_rows
from tests.comparison import row_multiset


@pytest.mark.parametrize(
    ("min_baskets", "chunk_size"), [(3, 512), (3, 4), (3, 35), (1, 4)]
)
def test_frequent_pairs_are_exact_for_any_chunk_size(spark, min_baskets, chunk_size):
    rng = Random(4)
    sizes = [40, 30, 30, 12, 9] + [rng.randrange(1, 5) for _ in range(40)]
    baskets = [sorted(rng.sample(range(45), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = spark.createDataFrame(rows + rows[:50], "basket INT, item INT")
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))

    pairs = frequent_pairs(df, "basket", "item", min_baskets, chunk_size)

    assert row_multiset(pairs.select("item_a", "item_b", "both_count")) == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    """Enumerating the basket's 5 billion pairs would far exceed this test's time budget."""
    items = spark.range(100_000).select(F.col("id").alias("item"))
    pair_id = F.shiftright("item", 1)
    basket_ids = F.array(F.lit(-1), pair_id, pair_id + 100_000)
    pairs = frequent_pairs(
        items.withColumn("basket", F.explode(basket_ids)), "basket", "item", 3
    )
    assert row_multiset(pairs.selectExpr("item_b - item_a", "both_count")) == {
        (1, 3): 50_000
    }


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = spark.sql(
        "VALUES ('a', 0L), ('b', 3L), ('c', 10L), (NULL, 1005L) AS t(name, copies)"
    )
    repeated = repeat_rows(counts, "copies", chunk_size=10)
    assert row_multiset(repeated) == {("b",): 3, ("c",): 10, (None,): 1005}
    assert max(row_multiset(repeated.select(F.spark_partition_id())).values()) < 500


@pytest.mark.usefixtures("either_scale")
def test_exact_quantiles_match_numpy(spark):
    values = Random(6).choices(range(-50, 50), k=333)
    histogram = spark.createDataFrame(Counter(values).items(), "value INT, n BIGINT")
    probabilities = {"lowest": 0.0, "third": 1 / 3, "high": 0.99, "highest": 1.0}
    actual = exact_quantiles(histogram, [], "value", "n", probabilities).first()
    assert list(actual) == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


def test_user_aggregate_processes_all_hot_group_rows_in_batches(spark):
    def summarize(batch):
        return batch.num_rows, batch.num_rows, max(batch["id"].to_pylist())

    def merge(left, right):
        return left[0] + right[0], max(left[1], right[1]), max(left[2], right[2])

    group_key = F.when(F.col("id") % 10_000 > 0, "hot")
    df = spark.range(40_000, numPartitions=2).withColumn("g", group_key)
    aggregate = Aggregate(
        summarize, merge, tuple, "seen INT, most_at_once INT, greatest BIGINT"
    )
    actual = {
        row.g: row[1:] for row in aggregate_groups(df, ["g"], aggregate).collect()
    }
    assert actual == {"hot": (39_996, 10_000, 39_999), None: (4, 2, 30_000)}


def test_single_row_can_expand_into_multiple_batches(spark):
    sizes = spark.sql("VALUES (0), (25000) AS t(size)")
    expanded = expand_rows(sizes, lambda size: ((n,) for n in range(size)), "n BIGINT")
    assert expanded.agg(F.count("*"), F.count_distinct("n")).first() == (25_000, 25_000)


def test_frequent_values_stay_within_error_bounds_at_high_cardinality(spark):
    bucket = F.col("id") % 1000
    label = (
        F.when(bucket < 5, "just frequent")
        .when(bucket < 8, "too rare")
        .when(bucket < 300, "hot")
    )
    df = spark.range(400_000, numPartitions=6).select(
        F.coalesce(label, F.col("id").cast("string")).alias("url")
    )
    actual = {
        row.url: row for row in frequent_values(df, "url", 0.005, 0.001).collect()
    }
    assert {url: row.estimate for url, row in actual.items()} == pytest.approx(
        {"just frequent": 2_000, "hot": 116_800}, abs=400
    )
    assert actual["hot"].total_rows == 400_000
