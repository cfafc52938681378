import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallywick.llm.sharding import assign_shards, choose_splitters, write_shards
from tallywick.session import session_settings
from tests.comparison import row_multiset, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def document_size_bytes(text):
    return len((text or "").encode()) + 16


def test_shards_are_balanced_and_contiguous_with_many_duplicate_texts(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(n, rng.randrange(40)) if n % 3 else "copy " * 20)
        for n in range(1500)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS), *rows[:50], (None, "no id"), (None, None)]
    documents_df = make_documents_df(spark, rows)
    sharded_df = assign_shards(documents_df, 7)
    assert sharded_df.columns == documents_df.columns
    assert "Python" not in physical_plan(sharded_df)
    assignments = row_multiset(sharded_df.select("doc_id", "text", "shard", "slot"))
    assert Counter(row[:2] for row in assignments.elements()) == Counter(rows)

    slots, sizes = defaultdict(list), Counter()
    for _, text, shard, slot in assignments.elements():
        slots[shard].append(slot)
        sizes[shard] += document_size_bytes(text)
    assert sorted(slots) == list(range(7))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    max_document_size = max(document_size_bytes(text) for _, text in rows)
    assert all(
        abs(size - sizes.total() / 7) <= max_document_size for size in sizes.values()
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert (
            row_multiset(
                assign_shards(documents_df.repartition(3), 7, "doc_id", "text")
            )
            == assignments
        )


def test_splits_ranges_until_only_single_key_ranges_are_oversized(spark):
    is_hot_key = F.col("id") % 3 == 0
    key = F.struct(
        F.when(is_hot_key, 0).otherwise(F.xxhash64("id")).alias("text_hash"),
        F.lit(0).cast("bigint").alias("repeat"),
    )
    keys_df = spark.range(9000).select(key.alias("key"), F.lit(10).alias("size"))
    ranges = choose_splitters(
        keys_df, range_size=500, draws_per_range=1
    ).ranges.collect()
    assert sum(row.rows for row in ranges) == 9000
    assert [row.size for row in ranges if row.size > 1000] == [30_000]


def test_distributes_duplicate_rows_across_partitions_and_shards(spark):
    documents_df = make_documents_df(spark, [(1, "again")] * 1200)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = assign_shards(documents_df, 3, "doc_id")
        assert (
            max(
                row_multiset(
                    sharded_df.select(F.spark_partition_id(), F.col("slot") >= 0)
                ).values()
            )
            < 900
        )
    assert row_multiset(sharded_df) == Counter(
        (1, shard, slot) for shard in range(3) for slot in range(400)
    )


def test_round_trips_large_document_with_more_shards_than_rows(spark, tmp_path):
    documents_df = make_documents_df(spark, {1: "x" * 2_000_000, 2: "short", 3: None})
    sharded_df = assign_shards(documents_df, 40, "doc_id")
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert row_multiset(stored_df) == row_multiset(sharded_df)
    assert sorted(row.doc_id for row in stored_df.collect() if 0 <= row.shard < 40) == [
        1,
        2,
        3,
    ]


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, {}), 3).isEmpty()
