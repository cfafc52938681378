"""Output tables with atomic commits, which stay readable during rewrites and after failed writes.

Spark writes each change as plain Parquet into a new folder. A small commit file, written last,
lists the folders that make up the new table version:

    <path>/data/write=<tier>-<id>/[<partition column>=<value>/]*.parquet
    <path>/commits/<number>.json

Files are never overwritten, so a job can read a table while computing its replacement. They are
never deleted either: `set_aside_old_versions` archives unreferenced folders to `<path>/replaced`,
which the table's owner may purge. Commit files must be retained. Concurrent writers are not
supported.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallywick.session import session_settings
from tallywick.sizing import estimated_bytes, parallelism
from tallywick.sources.folders import Folder
from tallywick.sources.tables import require_schema

_WRITE_ID_COLUMN = "write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDERS_PER_TIER = 12
_TASKS_PER_WRITER = 8
_MIN_BYTES_PER_WRITER = 32 * 2**20
# Opening a file has a fixed cost regardless of its size, so even small writes use every core.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}

Progress = Mapping[str, Any]


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at `path`, optionally partitioned by the `partition_by` column.

    Every write accepts `progress`, JSON metadata that is committed atomically with the rows, so
    that a restarted job knows exactly which loads or batches have already been committed.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def exists(self) -> bool:
        return self._has_commit(1)

    def progress(self) -> Progress:
        """Return the progress metadata as of the latest commit."""
        return self._latest_commit()["progress"]

    def partitions(self) -> set[str]:
        """Return the table's partition names, such as `day=3`."""
        return {
            _parse_partition_value(folder)
            for folder in self._latest_commit()["folders"]
        }

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that `rows` belong to."""
        column = F.col(self.partition_by)
        values = rows.select(column).distinct().select(column.cast("string")).collect()
        return {
            f"{self.partition_by}={value or _NULL_PARTITION}" for (value,) in values
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot as of the latest commit; later writes do not affect the result.

        Pass `partitions`, as returned by `partitions_of`, to prune all others before file listing.
        """
        commit = self._latest_commit()
        if commit["schema"] is None:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        folders = commit["folders"]
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._read_folders(folders, StructType.fromJson(commit["schema"]))

    def replace(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Replace the entire table with `rows`."""
        base = self._latest_commit()
        self._commit(base, rows, self._write(rows), progress)

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append `rows`, which must contain all of the table's columns.

        Once a partition has `_FOLDERS_PER_TIER` folders in a tier, they are compacted into one in
        the next tier, so folder count and write amplification grow only logarithmically.
        """
        base = self._commit_to_extend(rows)
        folders = self._merge_full_tiers(
            base["folders"] + self._write(rows), rows.schema
        )
        self._commit(base, rows, folders, progress)

    def replace_partitions(
        self, rows: DataFrame, progress: Progress | None = None
    ) -> None:
        """Replace only the partitions present in `rows` (dynamic partition overwrite)."""
        if self.partition_by is None:
            raise ValueError(f"The table at {self.path} has no partitions")
        base = self._commit_to_extend(rows)
        new_folders = self._write(rows)
        replaced = {_parse_partition_value(folder) for folder in new_folders}
        retained = [
            folder
            for folder in base["folders"]
            if _parse_partition_value(folder) not in replaced
        ]
        self._commit(base, rows, retained + new_folders, progress)

    def set_aside_old_versions(self) -> None:
        """Archive unreferenced folders from `<path>/data`. Readers of older versions will fail."""
        active_folders = set(self._latest_commit()["folders"])
        active_write_dirs = {folder.partition("/")[0] for folder in active_folders}
        data_dir = Folder(self.spark, f"{self.path}/data")
        for write_dir in data_dir.names():
            folders = [write_dir]
            if write_dir in active_write_dirs - active_folders:
                partitions = Folder(self.spark, f"{data_dir.path}/{write_dir}").names()
                folders = [f"{write_dir}/{partition}" for partition in partitions]
            for folder in set(folders) - active_folders:
                data_dir.set_aside(folder, f"{self.path}/replaced")

    @property
    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/commits")

    def _has_commit(self, version: int) -> bool:
        return self._commits.has(_commit_file_name(version))

    def _latest_commit(self) -> dict[str, Any]:
        # Streams create too many commits to list. Versions are contiguous: use exponential search.
        upper_bound = 1
        while self._has_commit(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has_commit(n)
        )
        if not version:
            return {"number": 0, "schema": None, "folders": [], "progress": {}}
        return json.loads(self._commits.read_text(_commit_file_name(version)))

    def _commit_to_extend(self, rows: DataFrame) -> dict[str, Any]:
        base = self._latest_commit()
        if base["schema"] is not None:
            require_schema(
                rows, f"to add to {self.path}", StructType.fromJson(base["schema"])
            )
        return base

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(columns)
        return (
            self.spark.read.schema(
                StructType([*schema, StructField(_WRITE_ID_COLUMN, StringType())])
            )
            .option("basePath", f"{self.path}/data")
            .parquet(*(f"{self.path}/data/{folder}" for folder in folders))
            .select(schema.names)
        )

    def _merge_full_tiers(
        self, folders: list[str], schema: StructType, tier: int = 0
    ) -> list[str]:
        tier_folders = [
            folder
            for folder in folders
            if folder.startswith(f"{_WRITE_ID_COLUMN}={tier}-")
        ]
        counts = Counter(map(_parse_partition_value, tier_folders))
        to_compact = [
            folder
            for folder in tier_folders
            if counts[_parse_partition_value(folder)] >= _FOLDERS_PER_TIER
        ]
        if not to_compact:
            return folders
        compacted = self._write(self._read_folders(to_compact, schema), tier + 1)
        return self._merge_full_tiers(
            sorted({*folders, *compacted} - set(to_compact)), schema, tier + 1
        )

    def _write(self, rows: DataFrame, tier: int = 0) -> list[str]:
        write_dir = f"{_WRITE_ID_COLUMN}={tier}-{uuid4().hex}"
        target = f"{self.path}/data/{write_dir}"
        if self.partition_by is None:
            rows.write.parquet(target)
            return [write_dir]
        rebalanced = _repartition_for_write(rows, self.partition_by)
        with session_settings(rows.sparkSession, _PARALLEL_WRITE_SETTINGS):
            rebalanced.write.partitionBy(self.partition_by).parquet(target)
        return [
            f"{write_dir}/{partition}"
            for partition in Folder(self.spark, target).names()
        ]

    def _commit(
        self,
        base: dict[str, Any],
        rows: DataFrame,
        folders: list[str],
        progress: Progress | None,
    ) -> None:
        commit = {
            "number": base["number"] + 1,
            "schema": rows.schema.jsonValue(),
            "folders": folders,
            "progress": {**base["progress"], **(progress or {})},
        }
        self._commits.add_text(_commit_file_name(commit["number"]), json.dumps(commit))


def publish(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace the stored table at `path` with `rows` and read it back.

    Earlier versions are archived, so a plain Parquet reader of `<path>/data` sees the same rows.
    """
    table = StoredTable(rows.sparkSession, path, partition_by)
    table.replace(rows)
    table.set_aside_old_versions()
    return table.read()


def _repartition_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance each partition over a subset of tasks to limit both file count and write skew."""
    max_writers = parallelism(rows.sparkSession) // _TASKS_PER_WRITER
    num_writers = max(
        1, min(max_writers, estimated_bytes(rows) // _MIN_BYTES_PER_WRITER)
    )
    salted = rows.withColumn("_writer", F.spark_partition_id() % num_writers)
    return salted.hint("rebalance", partition_by, "_writer").drop("_writer")


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2])
