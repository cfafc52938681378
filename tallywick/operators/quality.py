"""Data quality rules, violation reports and column profiling."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField

from tallywick.operators.joins import HotKeys, join_null_safe, lookup
from tallywick.operators.sketches import distinct_sketch, coalesce_partitions
from tallywick.sizing import parallelism
from tallywick.sources.scratch import materialize

_KEYS_PER_TASK = 2**18


@dataclass(frozen=True)
class AuditedTable:
    """A rule builder for one table, whose `key` columns identify failing rows."""

    name: str
    rows: DataFrame
    key: Sequence[str]

    def unique_key(self, rule_name: str) -> "Rule":
        """Build a uniqueness rule: every row after the first for a key fails."""
        counts = _sum_counts_by_key(
            self.rows.select(*self.key, F.lit(1).alias("_count")), self.key
        )
        return self._rule(
            rule_name, counts.where(F.col("_count") > 1), F.col("_count") - 1
        )

    def never(self, rule_name: str, condition: Column) -> "Rule":
        """Build a rule that fails rows where `condition` is true. A null condition passes."""
        return self._rule(rule_name, self.rows.where(condition), F.lit(1))

    def found_in(
        self, rule_name: str, column: str, reference: "AuditedTable"
    ) -> "Rule":
        """Build a foreign key rule: each non-null `column` value must exist in `reference`."""
        non_null_rows = self.rows.where(F.col(column).isNotNull())
        projected = non_null_rows.select(*dict.fromkeys([*self.key, column]))
        return self._rule(
            rule_name, _find_unmatched_rows(projected, reference.rows, column), F.lit(1)
        )

    def _rule(
        self, rule_name: str, invalid_df: DataFrame, failed_count: Column
    ) -> "Rule":
        violations = invalid_df.select(
            F.lit(rule_name).alias("rule_name"),
            F.lit(self.name).alias("table_name"),
            F.to_json(F.struct(*self.key)).alias("row_key"),
            failed_count.cast("bigint").alias("failed_rows"),
        )
        return Rule(rule_name, self, violations)


@dataclass(frozen=True)
class Rule:
    name: str
    table: AuditedTable
    offences: DataFrame


def list_violations(rules: Sequence[Rule]) -> DataFrame:
    """Return all violations as `rule_name`, `table_name`, `row_key` (JSON) and `failed_rows`."""
    return reduce(DataFrame.unionByName, (rule.offences for rule in rules))


def build_rule_report(
    rules: Sequence[Rule], violations: DataFrame, max_failed_percent: int
) -> DataFrame:
    """Report `checked_rows`, `failed_rows` and `passed` per rule, even if it has no violations."""
    tables = {rule.table.name: rule.table for rule in rules}
    checked_counts = (
        table.rows.agg(F.count("*").alias("checked_rows")).withColumn(
            "rule_name",
            F.explode(F.lit([rule.name for rule in rules if rule.table.name == name])),
        )
        for name, table in tables.items()
    )
    failed_counts = violations.groupBy("rule_name").agg(
        F.sum("failed_rows").alias("failed_rows")
    )
    passed = F.col("failed_rows") * 100 <= F.col("checked_rows") * max_failed_percent
    return (
        reduce(DataFrame.unionByName, checked_counts)
        .join(failed_counts, "rule_name", "left")
        .fillna({"failed_rows": 0})
        .withColumn("passed", passed)
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, approximate distinct count and range.

    `least` and `greatest` are cast to strings. For string columns they hold lengths, to avoid
    exposing user text. For nested columns they are null.
    """
    column_profiles = F.array(*(_column_profile(field) for field in df.schema))
    return (
        coalesce_partitions(df)
        .agg(column_profiles.alias("columns"))
        .select(F.inline("columns"))
    )


def _find_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Return rows whose `column` value, which must be non-null, is missing from `reference_df`."""
    if reference_df.count() <= _KEYS_PER_TASK:
        return lookup(df, reference_df.select(column).distinct(), [column], "left_anti")
    source_keys = df.select(column, F.lit(0).alias("_count"))
    counts = _sum_counts_by_key(
        source_keys.union(reference_df.select(column, F.lit(1))), [column]
    )
    missing_keys = materialize(counts.where(F.col("_count") == 0).select(column))
    return lookup(df, missing_keys, [column], "left_semi")


def _sum_counts_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sum `_count` by key with bounded memory per task.

    Spark sizes tasks by compressed bytes, but keys that compress well take many times more space
    in a hash table. Rows are therefore repartitioned based on row count before hash aggregation.
    Only the few hot keys are pre-aggregated map-side.
    """
    total = F.sum("_count").alias("_count")
    num_partitions = ceil(df.count() / _KEYS_PER_TASK)
    if num_partitions <= 1:
        return df.groupBy(*key_cols).agg(total)
    hot_keys = HotKeys.find(df, key_cols)
    if hot_keys is not None:
        hot_keys_df = F.broadcast(hot_keys.table.select(*key_cols))
        hot_totals = (
            join_null_safe(df, hot_keys_df, key_cols, "left_semi")
            .groupBy(*key_cols)
            .agg(total)
        )
        df = join_null_safe(df, hot_keys_df, key_cols, "left_anti").unionByName(
            hot_totals
        )
    repartitioned = df.repartition(
        max(num_partitions, parallelism(df.sparkSession)), *key_cols
    )
    return repartitioned.groupBy(*key_cols).agg(total)


def _column_profile(field: StructField) -> Column:
    value = hash_input = range_input = F.col(field.name)
    if isinstance(field.dataType, StringType):
        range_input = F.length(value)
    elif not isinstance(field.dataType, AtomicType):
        # Hash the JSON form because Spark's hash skips nested nulls and does not support maps.
        hash_input = F.to_json(value)
        range_input = F.lit(None)
    sketch = distinct_sketch(F.when(value.isNotNull(), F.xxhash64(hash_input)))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        F.min(range_input).cast("string").alias("least"),
        F.max(range_input).cast("string").alias("greatest"),
    )
