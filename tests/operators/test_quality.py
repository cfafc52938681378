"""Tests for data quality rules on tables with too many keys for a single task."""

from pyspark.sql import functions as F

from tallywick.operators.quality import AuditedTable


def test_unique_key_check_distributes_keys_across_partitions(spark):
    duplicated_df = spark.range(2_000_000).selectExpr("id div 2 AS id")
    violations = (
        AuditedTable("twice", duplicated_df, ["id"]).unique_key("repeated").offences
    )
    partition_counts = (
        violations.groupBy(F.spark_partition_id()).agg(F.sum("failed_rows")).collect()
    )
    assert sum(count for _, count in partition_counts) == 1_000_000
    assert max(count for _, count in partition_counts) < 150_000


def test_hot_and_null_keys_are_counted_exactly(spark):
    key_expr = "CASE WHEN id < 100000 THEN NULL WHEN id < 250000 THEN 7 ELSE least(id, 299998) END AS id"
    table = AuditedTable("skewed", spark.range(300_000).selectExpr(key_expr), ["id"])
    violations = (
        table.unique_key("repeated").offences.select("row_key", "failed_rows").collect()
    )
    assert sorted(violations) == [
        ('{"id":299998}', 1),
        ('{"id":7}', 149_999),
        ("{}", 99_999),
    ]


def test_foreign_key_check_against_large_parent_table(spark):
    parents = spark.range(300_000).selectExpr("nullif(id, 5) AS parent")
    rows = [(1, 4), (2, 5), (2, 5), (3, None), (4, 300_000), (5, 4)]
    children = AuditedTable(
        "children", spark.createDataFrame(rows, "id int, parent long"), ["id"]
    )
    rule = children.found_in(
        "orphan", "parent", AuditedTable("parents", parents, ["parent"])
    )
    violations = rule.offences.select("row_key", "failed_rows").collect()
    assert sorted(violations) == [('{"id":2}', 1), ('{"id":2}', 1), ('{"id":4}', 1)]
