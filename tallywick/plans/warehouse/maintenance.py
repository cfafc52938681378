"""Table maintenance: comparing versions, compacting files and purging deleted accounts.

These jobs write plain Parquet tables that `read_table` can load from `output_dir`. A rerun replaces
each table and leaves the previous version under `_replaced` for manual cleanup.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywick.functions.times import month_start
from tallywick.operators.differences import diff_tables
from tallywick.operators.joins import lookup
from tallywick.operators.measures import row_number
from tallywick.operators.ranking import latest_per_key
from tallywick.operators.thresholds import count_at_most
from tallywick.operators.windows import order_groups
from tallywick.plans.shared import effective_changes
from tallywick.sources.folders import Folder
from tallywick.sources.scratch import materialize, resolve_output_folder
from tallywick.sources.tables import read_table

# Tables to purge, mapped to the key columns that link their rows to an account.
_OWNER_KEY_COLUMNS = {
    "accounts": ["account_id"],
    "members": ["account_id"],
    "subscriptions": ["account_id"],
    "invoices": ["account_id"],
    "activity_log": ["account_id", "member_id"],
    "tickets": ["account_id", "member_id"],
    "invoice_lines": ["invoice_id"],
    "payments": ["invoice_id"],
}
_EVENT_SORT_COLUMNS = ["event_month", "account_id", "event_id"]


def compare_table_versions(
    spark: SparkSession,
    sf_dir: str,
    *,
    old: str = "tickets",
    new: str = "tickets_later",
    key: Sequence[str] = ("ticket_id",),
) -> DataFrame:
    """Return the keys that were added, removed or changed between two versions of a table.

    Each changed row lists the columns that differ. Values are compared exactly.
    """
    return diff_tables(
        read_table(spark, sf_dir, old), read_table(spark, sf_dir, new), key
    )


def purge_deleted_accounts(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Copy eight tables to `purged`, excluding deleted accounts and their dependent rows.

    An account is deleted if its latest change is a delete. The delete cascades to its members and
    invoices, and to their events, tickets, lines and payments. Child accounts get a null
    `parent_id`. Each table is read back to report its removed, kept and unlinked row counts, with
    the sum of the kept rows' first column as a checksum.
    """
    tables = {name: read_table(spark, sf_dir, name) for name in _OWNER_KEY_COLUMNS}
    deleted_ids = _ids_to_delete(read_table(spark, sf_dir, "account_updates"), tables)
    deleted_parents = deleted_ids["account_id"].toDF("parent_id")
    target = Folder(spark, resolve_output_folder(spark, output_dir, "purged"))

    def purge_table(name: str) -> DataFrame:
        retained = source = tables[name]
        for join_key in _OWNER_KEY_COLUMNS[name]:
            retained = lookup(
                retained,
                deleted_ids[join_key],
                [join_key],
                "left_anti",
                distributed_like=source,
            )
        unlinked_count = 0
        if name == "accounts":
            retained = lookup(
                retained,
                deleted_parents.withColumn("lost", F.col("parent_id")),
                ["parent_id"],
            )
            unlinked_count = retained.where(F.col("lost").isNotNull()).count()
            retained = retained.withColumn("parent_id", F.nullif("parent_id", "lost"))
        with target.replacing(f"{name}.parquet") as staging_dir:
            retained.select(source.columns).write.parquet(staging_dir)
        first_column = F.col(source.columns[0]).cast("decimal(38,0)")
        return read_table(spark, target.path, name).agg(
            F.lit(name).alias("table_name"),
            (source.count() - F.count("*")).alias("removed_rows"),
            F.count("*").alias("kept_rows"),
            F.lit(unlinked_count).cast("bigint").alias("unlinked_rows"),
            F.zeroifnull(F.sum(first_column)).alias("kept_id_sum"),
        )

    # Purge concurrently so that small tables use the cores that large ones leave idle.
    with ThreadPoolExecutor() as pool:
        return reduce(DataFrame.union, pool.map(purge_table, tables))


def compact_event_table(
    spark: SparkSession,
    sf_dir: str,
    *,
    target_rows: int = 100_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Rewrite the event log to `compacted` as sorted, evenly sized files, and return file stats.

    The output is partitioned by month of `event_time` and sorted by account and event id to enable
    file skipping by account. A new file starts after every `target_rows` distinct events. Only the
    keys are sorted to find the file boundaries; full rows are then shuffled directly to their file.
    """
    events = read_table(spark, sf_dir, "activity_log")
    events = events.withColumn("event_month", month_start("event_time"))
    sort_key = F.struct(*_EVENT_SORT_COLUMNS)
    partition_col, *sort_cols = _EVENT_SORT_COLUMNS
    file_boundaries = materialize(
        order_groups(
            events.select(_EVENT_SORT_COLUMNS),
            [partition_col],
            sort_cols,
            drop_copies=True,
        )
        .with_measures(place=row_number())
        .to_frame()
        .where((F.col("place") - 1) % target_rows == 0)
        .select(F.lit("activity_log").alias("table"), sort_key.alias("start"))
    )
    keyed_events = events.withColumn("position", sort_key)
    target = Folder(spark, resolve_output_folder(spark, output_dir, "compacted"))
    with target.replacing("activity_log.parquet") as staging_dir:
        (
            count_at_most(keyed_events, "position", file_boundaries, "table", "start")
            .repartitionById(
                max(1, file_boundaries.count()), F.col("item_count").cast("int") - 1
            )
            .select(events.columns)
            .sortWithinPartitions(_EVENT_SORT_COLUMNS)
            .write.parquet(staging_dir, partitionBy="event_month")
        )
    compacted = spark.read.schema(events.schema).parquet(
        f"{target.path}/activity_log.parquet"
    )
    return _describe_files(compacted)


def _ids_to_delete(
    account_updates: DataFrame, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return a mapping from each join key column to the ids to delete."""
    changes = effective_changes(account_updates)
    latest_changes = latest_per_key(
        changes, ["account_id"], ["changed_at", "change_id"]
    )
    deleted_accounts = materialize(
        latest_changes.where(F.col("change_type") == "delete").select("account_id")
    )
    deleted_ids = {"account_id": deleted_accounts}
    for name, join_key in (("members", "member_id"), ("invoices", "invoice_id")):
        dependent_rows = lookup(
            tables[name], deleted_accounts, ["account_id"], "left_semi"
        )
        deleted_ids[join_key] = materialize(dependent_rows.select(join_key))
    return deleted_ids


def _describe_files(events: DataFrame) -> DataFrame:
    sort_key = F.struct("account_id", "event_id")
    # This window runs after aggregation, over just one row per file.
    file_no = F.row_number().over(Window.partitionBy("event_month").orderBy("first"))
    return (
        events.groupBy("event_month", F.col("_metadata.file_path"))
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("row_count"),
        )
        .select(
            "event_month",
            file_no.alias("file_no"),
            *(
                F.col(bound)[name].alias(f"{bound}_{name}")
                for bound in ("first", "last")
                for name in ("account_id", "event_id")
            ),
            "row_count",
        )
    )
