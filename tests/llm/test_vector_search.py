import random

import pytest
from pyspark.sql import functions as F

from tallywick.llm.vector_search import quantize, top_inner_products
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns


def search(spark, rows, k, **options):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    matches = top_inner_products(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), k, **options
    ).collect()
    assert len(set(matches)) == len(matches)
    return set(map(tuple, matches))


@pytest.mark.parametrize(("slices", "spread"), [(2, 1000), (3, 2)])
def test_top_k_matches_brute_force(spark, at_scale, slices, spread):
    rng = random.Random(slices)
    vectors = {n: [rng.randint(-spread, spread) for _ in range(7)] for n in range(200)}
    vectors |= {n: vectors[0] for n in range(200, 300)} | {
        10: [0] * 7,
        20: [],
        30: [1, -1],
    }
    ignored_rows = [
        (None, [9] * 7),
        (400, None),
        (410, [1, None]),
        (1, vectors[1]),
        (2, [-5000]),
    ]
    actual = search(
        spark, [*vectors.items(), *ignored_rows], 5, slices=slices, tile_rows=16
    )
    assert actual == brute_force.top_k_matches(vectors, range(0, 300, 10), 5)


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    large = 2**29 + 1
    vectors = {
        0: [large, large],
        1: [large, -large],
        2: [-large, -large],
        3: [large, large - 2],
    }
    assert search(spark, list(vectors.items()), 10) == brute_force.top_k_matches(
        vectors, [0], 10
    )


def test_returns_no_matches_without_candidates(spark):
    assert search(spark, [], 3) == search(spark, [(0, [1])], 3) == set()


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        search(spark, [(0, [2**40]), (1, [2**40])], 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.0001], [1.0, None], [float("nan")], [float("-inf")], None]
    vectors_df = spark.createDataFrame([(row,) for row in rows], "v array<float>")
    quantized = [
        row[0] for row in vectors_df.select(quantize(F.col("v"), 1024)).collect()
    ]
    assert quantized == [[512, -1], None, None, None, None]
