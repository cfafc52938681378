"""Array and map functions that operate within a row to avoid a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_labels(labels: Column) -> Column:
    """Trim, lowercase and deduplicate labels, preserving order and dropping empty ones."""
    cleaned = F.transform(labels, lambda label: F.lower(F.trim(label)))
    return F.coalesce(
        F.array_distinct(F.filter(cleaned, lambda label: label != "")), F.array()
    )


def total_length(texts: Column) -> Column:
    return F.aggregate(texts, F.lit(0), lambda acc, text: acc + F.length(text))


def map_from_entries_keep_last(
    entries: Column, key_field: str, value_field: str
) -> Column:
    """Build a map from a struct array, skipping null keys and keeping the last value per key."""
    indexed_entries = F.transform(
        F.filter(entries, lambda entry: entry[key_field].isNotNull()),
        lambda entry, index: F.struct(
            entry[key_field].alias("key"),
            index.alias("place"),
            entry[value_field].alias("value"),
        ),
    )
    sorted_entries = F.sort_array(indexed_entries)
    last_per_key = F.zip_with(
        sorted_entries,
        F.slice(sorted_entries, 2, F.array_size(entries)),
        lambda entry, next_entry: F.when(
            ~entry["key"].eqNullSafe(next_entry["key"]),
            F.struct(entry["key"], entry["value"]),
        ),
    )
    return F.map_from_entries(F.array_compact(last_per_key))
