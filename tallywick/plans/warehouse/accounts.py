"""Current and historical account tables, built from a snapshot and its CDC feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.measures import next_value, previous_value, running_sum
from tallywick.operators.ranking import latest_per_key
from tallywick.operators.windows import order_groups
from tallywick.plans.shared import account_timeline, effective_changes
from tallywick.sources.scratch import (
    materialize,
    resolve_output_folder,
    temporary_folder,
)
from tallywick.sources.stored import StoredTable, publish
from tallywick.sources.tables import read_table

CHANGING_COLUMNS = ("account_name", "country", "segment", "plan_code", "seats")


def merge_account_changes(
    spark: SparkSession,
    sf_dir: str,
    *,
    buckets: int = 16,
    output_dir: str | None = None
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the stored table `accounts`.

    The table is initialised from the snapshot and hash-partitioned by id into `buckets` partitions.
    A merge rewrites only partitions with a changed account and applies each account's latest change.
    `outcome` indicates whether it was `kept`, `updated` or `inserted` relative to the snapshot.
    """
    target = StoredTable(
        spark, resolve_output_folder(spark, output_dir, "accounts"), "bucket"
    )
    buckets = target.progress().get("buckets", buckets)
    bucket = F.pmod(F.xxhash64("account_id"), F.lit(buckets))
    if not target.exists():
        snapshot = initial_accounts(read_table(spark, sf_dir, "accounts"))
        target.replace(snapshot.withColumn("bucket", bucket), {"buckets": buckets})
    changes = effective_changes(read_table(spark, sf_dir, "account_updates"))
    latest_changes = latest_per_key(
        changes, ["account_id"], ["changed_at", "change_id"]
    )
    applied_ids = target.read().select(F.col("last_change_id").alias("change_id"))
    with temporary_folder(spark, "changes") as staging_dir:
        new_changes = materialize(
            latest_changes.join(applied_ids, "change_id", "left_anti"), staging_dir
        )
        affected_rows = target.read(
            target.partitions_of(new_changes.withColumn("bucket", bucket))
        )
        target.replace_partitions(
            apply_changes(affected_rows, new_changes).withColumn("bucket", bucket)
        )
    outcome = (
        F.when(F.col("last_change_id").isNull(), "kept")
        .when(F.col("in_snapshot"), "updated")
        .otherwise("inserted")
    )
    return (
        target.read()
        .where(~F.col("is_deleted"))
        .select(
            "account_id", *CHANGING_COLUMNS, "last_change_id", outcome.alias("outcome")
        )
    )


def build_account_history(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write `account_history`, an SCD Type 2 table of each account's plan and seats.

    A version is valid from `valid_from` (inclusive, null for the snapshot version) to `valid_to`
    (exclusive, null for the current version). A delete closes a version without opening a new one.
    """
    timeline = account_timeline(
        read_table(spark, sf_dir, "accounts"),
        read_table(spark, sf_dir, "account_updates"),
        "plan_code",
        "seats",
    )
    path = resolve_output_folder(spark, output_dir, "account_history")
    return publish(account_versions(timeline), path)


def initial_accounts(snapshot: DataFrame) -> DataFrame:
    """Add the CDC metadata columns required by `apply_changes` to the snapshot."""
    return snapshot.withColumns(
        {
            "in_snapshot": F.lit(True),
            "is_deleted": F.lit(False),
            "last_changed_at": F.lit(None).cast("timestamp_ntz"),
            "last_change_id": F.lit(None).cast("bigint"),
        }
    )


def apply_changes(accounts: DataFrame, account_updates: DataFrame) -> DataFrame:
    """Apply a batch of changes to `accounts`. Batches may be replayed or arrive out of order.

    A deleted account is kept as a tombstone so that an older change cannot restore it.
    """
    new_values = F.struct(
        F.col("changed_at").alias("last_changed_at"),
        F.col("change_id").alias("last_change_id"),
        (F.col("change_type") == "delete").alias("is_deleted"),
        *CHANGING_COLUMNS,
    )
    latest_changes = latest_per_key(
        effective_changes(account_updates), ["account_id"], ["changed_at", "change_id"]
    ).select("account_id", new_values.alias("change"))
    change = F.col("change")
    version_cols = ("last_changed_at", "last_change_id")
    is_newer = F.struct(
        *(change[name].alias(name) for name in version_cols)
    ) > F.struct(*version_cols)
    merged_cols = {
        name: F.when(is_newer, change[name]).otherwise(F.col(name))
        for name in latest_changes.schema["change"].dataType.names
    }
    return (
        accounts.join(latest_changes, "account_id", "full")
        .withColumns(merged_cols)
        .drop("change")
    )


def account_versions(timeline: DataFrame) -> DataFrame:
    """Convert an `account_timeline` of plan and seats into numbered SCD Type 2 versions."""
    changed_at = F.col("changed_at")
    is_active = ~F.col("is_deleted")
    state = F.when(is_active, F.struct("plan_code", "seats"))
    latest_per_timestamp = latest_per_key(
        timeline, ["account_id", "changed_at"], ["change_id"]
    )
    return (
        order_groups(
            latest_per_timestamp,
            ["account_id"],
            ["changed_at"],
            distributed_like=timeline,
        )
        .with_measures(previous_state=previous_value(state))
        .where(~state.eqNullSafe(F.col("previous_state")))
        .with_measures(
            version_no=running_sum(is_active.cast("int")),
            valid_to=next_value(changed_at),
        )
        .to_frame()
        .where(is_active)
        .select(
            "account_id",
            F.col("version_no").cast("int"),
            "plan_code",
            "seats",
            changed_at.alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
