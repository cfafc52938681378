"""Null-safe equi-joins and salted joins for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tallywick.operators.skew import find_hot_groups
from tallywick.sizing import fits_broadcast
from tallywick.sources.scratch import materialize

SALT = "_salt"
_SALT_COUNT = "_salt_count"


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, on, how)`, but with null-safe equality on the join keys."""
    key_aliases = {name: f"_right_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(key_aliases), condition, how)
    if how.startswith(("right", "full", "outer")):
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their salt counts, with one salt per slice of a key's rows.

    There are fewer hot keys than slices, so `table` is small enough to broadcast at any scale.
    Applying `scatter` to one side and `replicate` to the other, then joining on the key and `SALT`,
    produces every match exactly once.
    """

    key: Sequence[str]
    table: DataFrame

    @classmethod
    def find(cls, df: DataFrame, key_cols: Sequence[str]) -> Self | None:
        """Detect hot keys in `df`, including null keys. Return `None` if there are none."""

        def compute_salt_counts(sample: DataFrame, stride: int) -> DataFrame:
            salt_count = (F.count("*") / stride).cast("int").alias(_SALT_COUNT)
            return materialize(
                sample.groupBy(*key_cols).agg(salt_count).where(F.col(_SALT_COUNT) > 1)
            )

        salt_counts = find_hot_groups(
            df.select(*key_cols), key_cols, compute_salt_counts
        )
        return None if salt_counts is None else cls(key_cols, salt_counts)

    @classmethod
    def heavier_than(
        cls, df: DataFrame, key_cols: Sequence[str], weight_col: str, threshold: int
    ) -> Self:
        """Find keys whose total `weight_col` exceeds `threshold`, which is also the slice size."""
        salt_count = (
            F.ceil(F.sum(weight_col) / threshold).cast("int").alias(_SALT_COUNT)
        )
        salt_counts = (
            df.groupBy(*key_cols).agg(salt_count).where(F.col(_SALT_COUNT) > 1)
        )
        return cls(key_cols, materialize(salt_counts))

    def scatter(self, df: DataFrame, *hash_cols: Column | str) -> DataFrame:
        """Assign each row one of its key's salts by hashing `hash_cols`."""
        return self._salted(
            df, F.pmod(F.xxhash64(*hash_cols), F.col(_SALT_COUNT)).cast("int")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._salted(df, F.explode(F.sequence(F.lit(0), F.col(_SALT_COUNT) - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = join_null_safe(df, F.broadcast(self.table), self.key, "left")
        return (
            with_salt_count.fillna({_SALT_COUNT: 1})
            .withColumn(SALT, salt)
            .drop(_SALT_COUNT)
        )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    distributed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to a `dimension` with few rows per key.

    The dimension is broadcast if it fits the session's broadcast threshold. Otherwise a shuffle
    join is used, with the hot keys of `facts` salted. Adaptive query execution alone is not enough:
    it does not split a skewed join when the other side is the output of an aggregation.
    `facts` is never broadcast based on a size estimate.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. If `facts` is expensive to compute, pass a
    cheaper DataFrame with the same hot keys as `distributed_like` to sample it instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    join = join_null_safe if null_safe else type(facts).join
    if fits_broadcast(dimension):
        return join(facts, F.broadcast(dimension), list(on), how)
    hot_keys = HotKeys.find(facts if distributed_like is None else distributed_like, on)
    if hot_keys is None:
        return join(_prevent_left_broadcast(facts, how), dimension, list(on), how)
    # Hashing the partition id spreads even exact duplicates. Unlike a random salt, it is stable
    # when a task is retried after executor loss. Floating-point columns are excluded because their
    # sums can differ between attempts.
    exact_types = (IntegralType, DecimalType)
    hash_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, exact_types)
    ]
    salted = hot_keys.scatter(facts, F.spark_partition_id(), *hash_cols)
    return join(
        _prevent_left_broadcast(salted, how),
        hot_keys.replicate(dimension),
        [*on, SALT],
        how,
    ).drop(SALT)


def _prevent_left_broadcast(facts: DataFrame, how: str) -> DataFrame:
    """Hint a sort-merge join if Spark might otherwise broadcast the left side of an inner join.

    Spark's size estimate ignores the rows added by `explode`, so it can be arbitrarily low.
    """
    return facts.hint("merge") if how == "inner" and fits_broadcast(facts) else facts
