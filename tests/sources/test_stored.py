from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallywick.operators.incremental import MergeOnReadTable, append_new_rows
from tallywick.session import session_settings
from tallywick.sources.scratch import materialize, temporary_folder
from tallywick.sources.stored import StoredTable, publish
from tallywick.sources.tables import SchemaMismatch
from tests.comparison import row_multiset, rows_per_scan


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/table", partition_by="part")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "part STRING, id INT, version INT")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_and_replace(table, frame):
    table.append(frame(("a", 1, 1)), {"load": 1})
    table.append(frame(("a", 2, 1)))
    snapshot = table.read()
    table.replace(snapshot.where("id > 5"))
    assert row_multiset(snapshot) == Counter([("a", 1, 1), ("a", 2, 1)])
    assert table.read().collect() == []
    assert table.read().dtypes == snapshot.dtypes
    assert table.progress() == {"load": 1}


def test_progress_reflects_latest_commit(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table")
    for commit_number in range(9):
        table.replace(spark.range(0), {"number": commit_number})
        assert table.progress() == {"number": commit_number}


def test_append_rejects_missing_column(table, frame):
    table.append(frame(("a", 1, 1)))
    with pytest.raises(SchemaMismatch, match="version is missing"):
        table.append(frame(("a", 2, 1)).drop("version"))


def test_replace_partitions_preserves_other_partition_files(table, frame):
    table.replace(frame(("a/b", 1, 1), (None, 2, 1), ("007", 3, 1), ("{x}*", 4, 1)))
    files_before = set(table.read().inputFiles())
    table.replace_partitions(frame(("a/b", 5, 1), (None, 6, 1)))
    assert row_multiset(table.read().select("part", "id")) == Counter(
        [("a/b", 5), (None, 6), ("007", 3), ("{x}*", 4)]
    )
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_read_prunes_partitions(table, frame):
    table.replace(frame(("a", 1, 1), ("b", 2, 1), ("b", 3, 1)))
    assert rows_per_scan(table.read({"part=a"})) == [1]
    assert rows_per_scan(table.read().where("part = 'b'")) == [2]


def test_failed_write_leaves_table_unchanged(table, frame):
    table.replace(frame(("a", 1, 1)))
    failing_df = frame(("a", 2, 1)).withColumn(
        "version", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, {"load": 2})
    assert table.read().collect() == [("a", 1, 1)]
    assert table.progress() == {}


def test_append_new_rows_is_idempotent(table, frame):
    append_new_rows(table, frame(("a", 1, 1), ("a", 1, 1), (None, 2, 1)), ["id"])
    for _ in range(2):
        append_new_rows(table, frame((None, 2, 1), ("b", 3, 1)), ["id"])
    assert row_multiset(table.read().select("id")) == Counter([(1,), (2,), (3,)])


def test_upsert_keeps_highest_version_and_preserves_existing_files(table, frame):
    target = MergeOnReadTable(table, ["id"], ["version"])
    target.upsert(frame(("a", 1, 2), ("a", 2, 1), ("b", 3, 1)))
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        target.upsert(frame(("a", 1, 1), ("a", 2, 3), ("c", 4, 1)))
    assert row_multiset(target.read().select("id", "version")) == Counter(
        [(1, 2), (2, 3), (3, 1), (4, 1)]
    )
    assert files_before < set(table.read().inputFiles())


def test_compaction_drops_stale_rows_once_table_size_doubles(table, frame):
    target = MergeOnReadTable(table, ["id"], ["version"], min_compaction_bytes=0)
    row_counts = []
    for version in range(5):
        target.upsert(frame(("a", 1, version)))
        row_counts.append(table.read().count())
    assert row_counts == [1, 2, 3, 1, 2]
    assert target.read().collect() == [("a", 1, 4)]


def test_repeated_appends_are_compacted_into_few_directories(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/table")
    for row_id in range(100):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert sorted(row.id for row in table.read().collect()) == list(range(100))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 12


def test_direct_parquet_read_has_no_duplicates_after_archiving_old_versions(
    spark, table, frame
):
    for _ in range(2):
        publish(frame(("a/b", 1, 1), (None, 2, 1)), table.path, "part")
    assert spark.read.parquet(f"{table.path}/data").count() == 2
    table.replace_partitions(frame(("a/b", 3, 1)))
    table.set_aside_old_versions()
    assert row_multiset(
        spark.read.parquet(f"{table.path}/data").select("id")
    ) == Counter([(2,), (3,)])
    assert table.read().count() == 2
    assert len(list(Path(table.path, "replaced").rglob("*.parquet"))) == 3


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_settings(spark, settings):
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_temporary_folder_cleanup_preserves_parent(spark):
    with temporary_folder(spark, "test") as temp_dir:
        path = Path(temp_dir.removeprefix("file:"))
        assert materialize(spark.range(3), temp_dir).count() == 3
    assert not path.exists()
    assert path.parent.exists()
