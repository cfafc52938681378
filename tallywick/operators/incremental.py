"""Incremental loads whose cost scales with the batch size rather than the table size.

Both operations are idempotent: replaying a batch does not change the table's contents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallywick.operators.ranking import latest_per_key
from tallywick.sizing import estimated_bytes
from tallywick.sources.stored import Progress, StoredTable


def append_new_rows(
    table: StoredTable,
    df: DataFrame,
    key_cols: Sequence[str],
    progress: Progress | None = None,
) -> set[str]:
    """Deduplicate the batch, append rows with new keys and return the batch's partitions.

    Rows that share a key must be exact duplicates. A duplicate lands in the same partition as the
    original, so it is detected however late it arrives, and only those partitions' keys are read.
    """
    partitions = table.partitions_of(df)
    new_rows = df.distinct()
    if table.exists():
        new_rows = new_rows.join(
            table.read(partitions), list(key_cols), "left_anti"
        ).select(df.columns)
    table.append(new_rows, progress)
    return partitions


@dataclass(frozen=True)
class MergeOnReadTable:
    """A stored table that resolves each `key` to its highest `version` at read time.

    Upserts are appended regardless of key. Compaction drops superseded rows once the table has
    doubled in size and exceeds `min_compaction_bytes`, so the total data rewritten is at most twice
    the data appended.
    """

    table: StoredTable
    key: Sequence[str]
    version: Sequence[str]
    min_compaction_bytes: int = 64 * 2**20

    def upsert(self, df: DataFrame, progress: Progress | None = None) -> None:
        current_bytes = estimated_bytes(self.table.read()) if self.table.exists() else 0
        compacted_bytes = self.table.progress().get("compact_bytes") or current_bytes
        if current_bytes > max(2 * compacted_bytes, self.min_compaction_bytes):
            merged = self._latest(self.table.read().unionByName(df))
            self.table.replace(merged, {**(progress or {}), "compact_bytes": None})
        else:
            self.table.append(
                df, {**(progress or {}), "compact_bytes": compacted_bytes}
            )

    def read(self) -> DataFrame:
        return self._latest(self.table.read())

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.version)
