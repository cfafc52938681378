"""Test that sliced windows match native Spark windows and split hot groups."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallywick.operators import measures
from tallywick.operators.ranking import get_page, top_k, with_distribution, with_ranks
from tallywick.operators.slicing import SLICE, SortKey, descending
from tallywick.operators.windows import frame_rows, order_groups
from tallywick.session import session_settings
from tests.comparison import row_multiset, physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(7)
    groups = ["hot"] * 6 + [None] * 3 + ["warm"]
    data = [
        (rng.choice(groups), rng.choice([None, "a", "a", "b", "c"]), row_id, value)
        for row_id, value in enumerate(rng.choices([None, None, -2, 1, 5], k=300))
    ]
    data.append(("lone", "a", 300, 1))
    return spark.createDataFrame(data, "g STRING, k STRING, id INT, v INT")


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("by", [["g"], []])
@pytest.mark.parametrize("is_descending", [False, True])
def test_measures_match_native_windows(rows, by, is_descending):
    v = F.col("v")
    sort_order, reverse_order = (F.desc, F.asc) if is_descending else (F.asc, F.desc)
    window = Window.partitionBy(*by).orderBy(sort_order("k"), "id")
    reverse_window = Window.partitionBy(*by).orderBy(reverse_order("k"), F.desc("id"))
    cases = {
        "number": (measures.row_number(), F.row_number().over(window)),
        "sum": (measures.running_sum(v), F.sum(v).over(window)),
        "rest": (measures.running_sum(v, from_end=True), F.sum(v).over(reverse_window)),
        "min": (
            measures.running_min(F.col("id") * v),
            F.min(F.col("id") * v).over(window),
        ),
        "max": (
            measures.running_max(F.col("id") * v),
            F.max(F.col("id") * v).over(window),
        ),
        "total": (measures.group_sum(v), F.sum(v).over(Window.partitionBy(*by))),
        "latest": (measures.latest_value(v), F.last(v, True).over(window)),
        "previous": (measures.previous_value(v), F.lag(v).over(window)),
        "next": (measures.next_value(v), F.lead(v).over(window)),
    }
    groups = order_groups(rows, by, [SortKey("k", is_descending), "id"])
    actual = groups.with_measures(
        **{name: measure for name, (measure, _) in cases.items()}
    ).to_frame()
    expected = rows.withColumns({name: native for name, (_, native) in cases.items()})
    assert row_multiset(actual) == row_multiset(expected)


@pytest.mark.usefixtures("either_scale")
def test_window_frames_span_slices_and_deduplicate_rows(rows):
    def build_columns(window):
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "behind": F.lag("id", 4).over(window),
            "ahead": F.lead("id", 4).over(window),
            "around": F.sum("id").over(window.rowsBetween(-4, 2)),
            "fourth": F.nth_value("id", 4).over(unbounded),
            "last": F.last_value("id").over(unbounded),
        }

    actual = frame_rows(
        rows.union(rows), ["g"], ["k", "id"], build_columns, reach=4
    ).to_frame()
    assert row_multiset(actual) == row_multiset(
        rows.withColumns(build_columns(Window.partitionBy("g").orderBy("k", "id")))
    )


@pytest.mark.usefixtures("either_scale")
def test_ranks_when_ties_span_several_slices(rows):
    rank_window = Window.partitionBy("g").orderBy(F.desc("k"))
    expected = rows.select(
        "*",
        F.row_number().over(Window.partitionBy("g").orderBy(F.desc("k"), "id")),
        F.rank().over(rank_window),
        F.dense_rank().over(rank_window),
    )
    assert row_multiset(with_ranks(rows, ["g"], descending("k"), "id")) == row_multiset(
        expected
    )


@pytest.mark.usefixtures("either_scale")
def test_distribution_when_ties_span_several_slices(rows):
    rank_window = Window.partitionBy("g").orderBy("v")
    expected = rows.select(
        "*",
        F.ntile(7).over(Window.partitionBy("g").orderBy("v", "id")),
        F.percent_rank().over(rank_window),
        F.cume_dist().over(rank_window),
    )
    assert row_multiset(
        with_distribution(rows, ["g"], "v", "id", buckets=7)
    ) == row_multiset(expected)


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("k", [3, 5000])
def test_top_k_deduplicates_rows(rows, k):
    duplicated_df = rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.pmod("id", F.lit(3)) + 1))
    )
    hot_row_df = rows.where("id = 300").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(400)))
    )
    rank = F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), "id"))
    actual = top_k(
        duplicated_df.union(hot_row_df).drop("copy"), ["g"], [descending("v"), "id"], k
    )
    assert row_multiset(actual) == row_multiset(
        rows.withColumn("place", rank).where(F.col("place") <= k)
    )


@pytest.mark.parametrize("k", [1000, 1001])
def test_top_k_keeps_distinct_tied_rows(spark, k):
    tied_df = spark.sql(
        "VALUES (1, 'a'), (1, 'b'), (1, 'b'), (2, 'c') AS t(score, name)"
    )
    actual = top_k(tied_df, [], ["score"], k)
    assert sorted(actual.collect()) == [(1, "a", 1), (1, "b", 1), (2, "c", 2)]


@pytest.mark.parametrize("offset", [20, 50_000])
def test_get_page_returns_rows_in_order(spark, offset):
    df = spark.range(offset + 5, numPartitions=4)
    last_page = get_page(df, [descending("id")], offset, limit=10).collect()
    assert last_page == [(offset + position, 5 - position) for position in range(1, 6)]


def test_hot_group_is_split_into_small_slices(spark):
    is_hot = F.col("id") < 100_000
    skewed_df = spark.range(300_000).withColumn(
        "key", F.when(is_hot, -1).otherwise(F.col("id"))
    )
    slice_counts = (
        order_groups(skewed_df, ["key"], ["id"]).rows.groupBy("key", SLICE).count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 50_000


def test_single_shuffle_and_sort_without_hot_groups(spark):
    uniform_df = spark.range(100_000).withColumn("key", F.xxhash64("id"))
    chained = (
        order_groups(uniform_df, ["key"], ["id"], drop_copies=True)
        .with_measures(previous=measures.previous_value(F.col("id")))
        .with_measures(total=measures.running_sum(F.col("previous")))
    )
    plan = physical_plan(chained.to_frame())
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.usefixtures("at_scale")
def test_row_number_scales_to_thousands_of_slices(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        groups = order_groups(
            spark.range(20_000).withColumn("key", F.lit("a")), ["key"], ["id"]
        )
    numbered = groups.with_measures(number=measures.row_number())
    assert groups.rows.select(SLICE).distinct().count() > 2_000
    assert numbered.to_frame().where("number = id + 1").count() == 20_000
