"""Tests for the output of table compaction, purging and diffing."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallywick.operators.differences import diff_tables
from tallywick.plans.warehouse.maintenance import (
    compact_event_table,
    purge_deleted_accounts,
)
from tallywick.sources.tables import SchemaMismatch, read_table
from tests.comparison import row_multiset


def ids_in_file_order(file):
    rows = pq.ParquetFile(file).read().to_pylist()
    return [(row["account_id"] or 0, row["event_id"]) for row in rows]


@pytest.mark.usefixtures("either_scale")
def test_compacted_files_are_sorted_bounded_and_match_report(
    spark, awkward_tables, tmp_path
):
    for target_rows in (500, 40):
        report = compact_event_table(
            spark, awkward_tables, target_rows=target_rows, output_dir=str(tmp_path)
        )
    source = read_table(spark, awkward_tables, "activity_log")
    compacted = read_table(spark, f"{tmp_path}/compacted", "activity_log")
    assert row_multiset(compacted.select(source.columns)) == row_multiset(source)

    file_stats = []
    for partition_dir in tmp_path.glob("compacted/activity_log.parquet/event_month=*"):
        files = sorted(map(ids_in_file_order, partition_dir.glob("*.parquet")))
        assert all(rows == sorted(rows) for rows in files)
        assert all(previous[-1] < current[0] for previous, current in pairwise(files))
        *full_file_counts, last_file_count = (len(set(rows)) for rows in files)
        assert set(full_file_counts) <= {40} and 0 < last_file_count <= 40
        file_stats += [
            (i, *rows[0], *rows[-1], len(rows)) for i, rows in enumerate(files, 1)
        ]
    assert sorted(report.drop("event_month").fillna(0).collect()) == sorted(file_stats)


def test_compacting_empty_log_reports_no_files(spark, empty_tables):
    assert compact_event_table(spark, empty_tables).isEmpty()


def test_purge_preserves_schema_and_is_idempotent(spark, awkward_tables, tmp_path):
    first_report = row_multiset(
        purge_deleted_accounts(spark, awkward_tables, output_dir=str(tmp_path))
    )
    assert (
        row_multiset(
            purge_deleted_accounts(spark, awkward_tables, output_dir=str(tmp_path))
        )
        == first_report
    )
    for name, _, retained_count, unlinked_count, _ in first_report:
        source = read_table(spark, awkward_tables, name)
        purged = read_table(spark, f"{tmp_path}/purged", name)
        assert (purged.dtypes, purged.count()) == (source.dtypes, retained_count)
        assert purged.exceptAll(source).count() == unlinked_count


def test_diff_tables_handles_null_keys_and_nested_maps(spark):
    def make_snapshot(*rows):
        return spark.createDataFrame(
            rows, "a INT, b INT, z ARRAY<STRUCT<m: MAP<STRING, INT>>>"
        )

    old = make_snapshot(
        (1, None, [({"x": 1, "y": 2},)]), (2, 2, [None]), (3, 3, None), (4, 4, [])
    )
    new = make_snapshot(
        (1, None, [({"y": 2, "x": 1},)]), (2, 2, [(None,)]), (3, 3, []), (4, 5, [])
    )
    assert sorted(diff_tables(old, new, ["a", "b"]).collect()) == [
        (2, 2, "changed", "z"),
        (3, 3, "changed", "z"),
        (4, 4, "removed", None),
        (4, 5, "added", None),
    ]
    with pytest.raises(SchemaMismatch):
        diff_tables(old, new.withColumn("extra", F.lit(1)), ["a"])
