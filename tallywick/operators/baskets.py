"""Market basket analysis: frequent item pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.operators.joins import lookup
from tallywick.sizing import parallelism
from tallywick.sources.scratch import materialize, materialize_with_count

ITEMS_PER_CHUNK = 512


def frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    chunk_size: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Return the pairs `item_a < item_b` that occur together in at least `min_support` baskets.

    Includes exact `both_count`, `a_count` and `b_count`, `confidence` (of b given a) and `lift`.

    Three optimisations keep large baskets from causing quadratic work in a single task. Items in
    fewer than `min_support` baskets are pruned first. The `min_support - 1` largest baskets cannot
    make a pair frequent on their own, so they only add to the counts of candidate pairs from other
    baskets. Any other basket with more than `chunk_size` items is split into chunks counted by
    different tasks. Pairs are aggregated map-side, so only partial counts are shuffled.
    """
    basket_items = materialize(
        df.select(basket_col, item_col).toDF("basket", "item").distinct()
    )
    item_support = materialize(
        basket_items.groupBy("item").count().where(F.col("count") >= min_support)
    )
    with_support = lookup(basket_items, item_support, ["item"])
    frequent_items = with_support.where(F.col("count").isNotNull()).drop("count")
    is_large = F.col("size") > chunk_size
    basket_sizes, large_count = materialize_with_count(
        with_support.groupBy("basket").agg(F.count("count").alias("size")), is_large
    )
    if not large_count:
        pair_counts = _count_pairs(_whole_basket_blocks(frequent_items))
    else:
        large_baskets = basket_sizes.where(is_large)
        with_size = lookup(
            frequent_items, large_baskets, ["basket"], distributed_like=basket_items
        )
        largest = (
            large_baskets.orderBy(F.desc("size"), "basket")
            .limit(min_support - 1)
            .collect()
        )
        pair_counts = _count_with_large_baskets(
            with_size, [row.basket for row in largest], chunk_size
        )

    pairs = materialize(pair_counts.where(F.col("both_count") >= min_support))
    return (
        _join_item_values(pairs, item_support, "count")
        .withColumn("confidence", F.col("both_count") / F.col("a_count"))
        .withColumn(
            "lift", F.col("confidence") * basket_sizes.count() / F.col("b_count")
        )
    )


def _count_with_large_baskets(
    basket_items: DataFrame, largest_ids: list, chunk_size: int
) -> DataFrame:
    """Count item pairs when some baskets exceed `chunk_size`.

    `size` in `basket_items` is non-null only for large baskets. Baskets in `largest_ids` add to the
    counts of existing candidate pairs but generate no new ones.
    """
    is_largest = F.col("basket").isin(largest_ids)
    is_small = F.col("size").isNull()
    blocks = _whole_basket_blocks(basket_items.where(is_small)).unionByName(
        _chunk_pair_blocks(basket_items.where(~is_small & ~is_largest), chunk_size)
    )
    candidate_pairs = materialize(_count_pairs(blocks))
    baskets_by_item = (
        basket_items.where(is_largest).groupBy("item").agg(F.collect_list("basket"))
    )
    extra_support = F.zeroifnull(F.array_size(F.array_intersect("a_in", "b_in")))
    return _join_item_values(candidate_pairs, baskets_by_item, "in").select(
        "item_a", "item_b", (F.col("both_count") + extra_support).alias("both_count")
    )


def _join_item_values(
    pairs: DataFrame, item_values: DataFrame, suffix: str
) -> DataFrame:
    """Add `a_<suffix>` and `b_<suffix>` from a two-column (item, value) lookup table."""
    a_values = item_values.toDF("item_a", f"a_{suffix}")
    b_values = item_values.toDF("item_b", f"b_{suffix}")
    joined = lookup(
        lookup(pairs, a_values, ["item_a"]),
        b_values,
        ["item_b"],
        distributed_like=pairs,
    )
    return joined.select(*pairs.columns, f"a_{suffix}", f"b_{suffix}")


def _whole_basket_blocks(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(F.collect_list("item").alias("items"))
    return baskets.select(*_block_columns(F.col("items"), F.col("items"), F.lit(True)))


def _chunk_pair_blocks(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Build one block for each pair of chunks in a basket, including self-pairs."""
    chunk = F.col("chunk")
    last_chunk = F.col("chunks") - 1
    chunks = (
        basket_items.withColumn("chunks", F.ceil(F.col("size") / chunk_size))
        .groupBy(
            "basket",
            "chunks",
            F.pmod(F.xxhash64("item"), F.col("chunks")).alias("chunk"),
        )
        .agg(F.collect_list("item").alias("items"))
    )
    join_keys = ["basket", "low", "high"]
    num_partitions = parallelism(basket_items.sparkSession)
    low_chunks = chunks.select(
        "basket", chunk, F.explode(F.sequence(chunk, last_chunk)), "items"
    )
    high_chunks = chunks.select(
        "basket", F.explode(F.sequence(F.lit(0), chunk)), chunk, "items"
    )
    return (
        low_chunks.toDF(*join_keys, "low_items")
        .repartition(num_partitions, *join_keys)
        .join(high_chunks.toDF(*join_keys, "high_items").hint("merge"), join_keys)
        .select(
            *_block_columns(
                F.col("low_items"), F.col("high_items"), F.col("low") == F.col("high")
            )
        )
    )


def _block_columns(
    left_items: Column, right_items: Column, is_same_chunk: Column
) -> list[Column]:
    return [
        left_items.alias("xs"),
        right_items.alias("ys"),
        is_same_chunk.alias("is_same_chunk"),
    ]


def _count_pairs(blocks: DataFrame) -> DataFrame:
    return (
        blocks.withColumn("x", F.explode("xs"))
        .withColumn("y", F.explode("ys"))
        .where(~F.col("is_same_chunk") | (F.col("x") < F.col("y")))
        .groupBy(
            F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")
        )
        .agg(F.count("*").alias("both_count"))
    )
