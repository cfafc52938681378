"""Split a table into equal-sized shards by range partitioning, using only DataFrame functions.

Rows are sampled with probability proportional to size, and quantiles of the sampled keys become
*splitters*, which divide the key space into ranges of roughly equal size. Oversized ranges are
resampled and split again. A shard consists of consecutive ranges, and a range that crosses a shard
boundary is split at that boundary. Sorting happens only within ranges, so no task holds an entire
shard, however few shards there are. The result does not depend on which rows were sampled.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywick.operators.search import count_leading
from tallywick.sizing import parallelism
from tallywick.sources.scratch import materialize, temporary_folder

# Per-record overhead for storing the id and length alongside the text.
_HEADER_BYTES = 16
_RANGES_PER_TASK = 4
_MAX_RANGE_SIZE_FACTOR = 2


def record_bytes() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text (0 if null) plus a header."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _HEADER_BYTES


def assign_shards(
    documents: DataFrame, num_shards: int, *columns: Column | str
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within it, both zero-based.

    Each shard's total `record_bytes` is within one row of an even split. Rows are ordered by text
    hash and then id hash, which interleaves sources deterministically. Identical texts are
    therefore adjacent, and are separated only by a shard boundary.

    The result has `columns` (all input columns by default), with any existing `shard` or `slot`
    overwritten. All rows are kept, including duplicates and those with a null id or text. Some
    shards stay empty if there are fewer rows than shards, or rows exceed the target shard size.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = documents.sparkSession
    payload = F.struct(*(columns or ["*"])).alias("row")
    records = documents.select(
        _sort_key().alias("key"), record_bytes().alias("size"), payload
    )
    with temporary_folder(spark, "sharding") as temp_dir:
        keys = materialize(records.drop("row"), temp_dir)
        total_size = keys.agg(F.sum("size")).first()[0] or 1
        range_size = total_size / (_RANGES_PER_TASK * parallelism(spark))
        splitters = choose_splitters(keys, range_size)
        if splitters.has_overfull_repeats(range_size):
            # Salt duplicate keys with a unique id. It is nondeterministic, so materialize it.
            salted_key = F.col("key").withField(
                "repeat", F.monotonically_increasing_id()
            )
            records = materialize(records.withColumn("key", salted_key))
            keys = records.drop("row")
            splitters = choose_splitters(keys, range_size)
        shard_starts = materialize(
            splitters.place(keys, num_shards, total_size)
            .groupBy("shard")
            .agg(F.min("place").alias("first"))
        )
    assigned = splitters.place(records, num_shards, total_size).join(
        F.broadcast(shard_starts), "shard"
    )
    slot = F.col("place") - F.col("first")
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return assigned.select(output_row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class Splitters:
    """Sorted boundary keys, stored as an array in the single row of `keys`, and range statistics.

    Both DataFrames scale with the session's parallelism rather than the data, so can be broadcast.
    `ranges` has the `size` and `rows` of each `range`, and cumulative totals of preceding ranges.
    """

    keys: DataFrame
    length: int
    ranges: DataFrame

    def has_overfull_repeats(self, range_size: float) -> bool:
        """Return whether duplicate rows (same id and text) alone make any range oversized."""
        is_oversized = F.col("size") > _MAX_RANGE_SIZE_FACTOR * range_size
        return not self.ranges.where(is_oversized & (F.col("rows") > 1)).isEmpty()

    def place(self, records: DataFrame, num_shards: int, total_size: int) -> DataFrame:
        """Add each record's row number by key (`place`) and the `shard` of its middle byte."""
        with_ranges = _with_range(records, self.keys, self.length)
        range_offsets = F.broadcast(
            self.ranges.select("range", "size_before", "rows_before")
        )
        window = Window.partitionBy("range").orderBy("key")
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        midpoint = F.col("size_before") + F.sum("size").over(window) - F.col("size") / 2
        return with_ranges.join(range_offsets, "range").withColumns(
            {
                "place": F.col("rows_before") + F.count("*").over(window),
                "shard": F.floor(midpoint / total_size * num_shards).cast("int"),
            }
        )


def choose_splitters(
    keys: DataFrame, range_size: float, draws_per_range: int = 32
) -> Splitters:
    """Choose boundaries that split rows with a `key` and `size` into ranges of about `range_size`.

    Any resulting range larger than twice that size contains a single distinct key.
    """
    bounds = keys.select("key").limit(0)
    keys_to_split = keys.withColumn("range", F.lit(0))
    for seed in count():
        new_bounds = _quantile_keys(
            keys_to_split, range_size, range_size / draws_per_range, seed
        )
        bounds = materialize(bounds.union(new_bounds).distinct())
        sorted_bounds = materialize(
            bounds.agg(F.sort_array(F.collect_list("key")).alias("keys"))
        )
        num_bounds = bounds.count()
        with_ranges = _with_range(keys, sorted_bounds, num_bounds)
        stats = materialize(_compute_range_stats(with_ranges))
        oversized = stats.where(
            F.col("has_many_keys")
            & (F.col("size") > _MAX_RANGE_SIZE_FACTOR * range_size)
        )
        if oversized.isEmpty():
            return Splitters(sorted_bounds, num_bounds, stats)
        keys_to_split = with_ranges.join(F.broadcast(oversized), "range", "left_semi")


def _sort_key() -> Column:
    return F.struct(
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64("doc_id").alias("id_hash"),
        F.lit(0).cast("bigint").alias("repeat"),
    )


def _quantile_keys(
    records: DataFrame, range_size: float, size_per_sample: float, seed: int
) -> DataFrame:
    """Return the keys where each range's size-weighted sample passes a multiple of `range_size`."""
    key = F.col("key")
    weight = F.col("weight")
    cum_weight = F.col("through")
    successor = key.withField("repeat", key["repeat"] + 1)
    # Isolate a hot key in its own range by adding a boundary on each side.
    bounds = F.when(weight >= range_size / 2, F.array(key, successor)).otherwise(
        F.array(key)
    )
    return (
        records.where(F.rand(seed) * size_per_sample < F.col("size"))
        .groupBy("range", "key")
        .agg(F.sum(F.greatest("size", F.lit(size_per_sample))).alias("weight"))
        .withColumn(
            "through", F.sum(weight).over(Window.partitionBy("range").orderBy("key"))
        )
        .where(
            F.floor(cum_weight / range_size)
            > F.floor((cum_weight - weight) / range_size)
        )
        .select(F.explode(bounds).alias("key"))
    )


def _with_range(
    records: DataFrame, sorted_bounds: DataFrame, num_bounds: int
) -> DataFrame:
    with_bounds = records.withColumn("splitters", sorted_bounds.scalar())
    with_ranges = count_leading(
        with_bounds,
        "splitters",
        lambda bound: bound <= F.col("key"),
        num_bounds,
        "range",
    )
    return with_ranges.drop("splitters")


def _compute_range_stats(records: DataFrame) -> DataFrame:
    window = Window.orderBy("range")
    return (
        records.groupBy("range")
        .agg(
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
            (F.min("key") < F.max("key")).alias("has_many_keys"),
        )
        .withColumn("size_before", F.sum("size").over(window) - F.col("size"))
        .withColumn("rows_before", F.sum("rows").over(window) - F.col("rows"))
    )
