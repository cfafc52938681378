"""Column-level diffs between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tallywick.operators.joins import join_null_safe
from tallywick.sources.tables import require_schema


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the key, `change_kind` and `changed_columns` of each row that differs.

    The key must be unique in both versions. `change_kind` is "added", "removed" or "changed".
    `changed_columns` is a sorted, comma-separated list, set only for changed rows. Values are
    compared directly rather than by hash, with null-safe equality at every nesting level.
    """
    require_schema(new_df, "in its new version", old_df.schema)
    require_schema(old_df, "in its old version", new_df.schema)
    value_cols = sorted(set(old_df.columns) - set(key_cols))

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        values = (
            _to_comparable(df[name], df.schema[name].dataType).alias(name)
            for name in value_cols
        )
        return df.select(*key_cols, F.struct(*values).alias(struct_name))

    before, after = F.col("_old"), F.col("_new")
    changed_cols = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in value_cols
    )
    kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        join_null_safe(
            pack_values(old_df, "_old"), pack_values(new_df, "_new"), key_cols, "full"
        )
        .select(
            *key_cols,
            kind.alias("change_kind"),
            F.when(kind == "changed", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
        .where(~F.col("changed_columns").eqNullSafe(""))
    )


def _to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays, since Spark cannot compare maps."""
    if "map<" not in data_type.simpleString():
        return value
    match data_type:
        case MapType(valueType=inner_type):
            converted = F.transform_values(
                value, lambda _, item: _to_comparable(item, inner_type)
            )
            return F.sort_array(F.map_entries(converted))
        case ArrayType(elementType=inner_type):
            return F.transform(value, lambda item: _to_comparable(item, inner_type))
        case StructType(fields=fields):
            field_values = (
                _to_comparable(value[field.name], field.dataType) for field in fields
            )
            return F.when(value.isNotNull(), F.struct(*field_values))
