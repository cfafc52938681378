"""User-defined Python functions (UDFs), always executed on Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000
_STATE_SCHEMA = "_state BINARY"


@dataclass(frozen=True)
class Aggregate:
    """A user-defined aggregate function that supports partial aggregation.

    `partial` reduces a subset of a group's rows to a state, which must be picklable. `merge`
    combines two states and must be associative and commutative. `finish` converts the final state
    to a tuple that matches the DDL `schema`.
    """

    partial: Callable[[pa.Table], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    schema: str


def register_scalar(
    spark: SparkSession, name: str, func: Callable[..., pd.Series], return_type: str
) -> Callable[..., Column]:
    """Register a scalar pandas UDF as `name` in SQL, and return it for the DataFrame API."""
    return spark.udf.register(name, F.pandas_udf(func, return_type))


def aggregate_groups(
    df: DataFrame, by: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Return one row per group with the `by` columns and the result of `aggregate`.

    Rows are aggregated map-side and only partial states are shuffled. No task has to hold a whole
    group, so skewed groups need no special handling.
    """
    schema = _keyed_schema(df, by, aggregate.schema)

    def merge_states(table: pa.Table) -> Any:
        return reduce(aggregate.merge, map(pickle.loads, table["_state"].to_pylist()))

    def finalize_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = _reduce_by_key(batches, by, merge_states, aggregate.merge)
        return _as_batches(
            ((*key, *aggregate.finish(state)) for key, state in states), schema
        )

    states_df = _partial_states(df.sortWithinPartitions(*by), by, aggregate)
    return (
        states_df.repartition(*by)
        .sortWithinPartitions(*by)
        .mapInArrow(finalize_groups, schema)
    )


def aggregate_stream(
    stream_df: DataFrame, by: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Emit the running `aggregate_groups` result for each group that a micro-batch updates.

    The result is a stream in update mode. The task that holds a group's state receives one partial
    state per input Arrow batch instead of the group's raw rows.
    """
    schema = _keyed_schema(stream_df, by, aggregate.schema)

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_state = group_state.get if group_state.exists else ()
        new_states = chain.from_iterable(batch["_state"] for batch in batches)
        state = reduce(
            aggregate.merge, map(pickle.loads, chain(previous_state, new_states))
        )
        group_state.update((pickle.dumps(state),))
        yield pd.DataFrame([(*key, *aggregate.finish(state))], columns=schema.names)

    groups = _partial_states(stream_df, by, aggregate).groupBy(*by)
    return groups.applyInPandasWithState(
        update_state, schema, _STATE_SCHEMA, "update", "NoTimeout"
    )


def expand_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over `df`, passing each row's values; output rows match the DDL `schema`.

    Output is emitted in fixed-size batches, so one input row may yield any number of rows.
    """
    output_schema = StructType.fromDDL(schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row
            for batch in batches
            for values in _as_tuples(batch)
            for row in func(*values)
        )
        return _as_batches(output_rows, output_schema)

    return df.mapInArrow(expand_batches, output_schema)


def _keyed_schema(df: DataFrame, by: Sequence[str], value_schema: str) -> StructType:
    return StructType([*df.select(*by).schema, *StructType.fromDDL(value_schema)])


def _partial_states(
    df: DataFrame, by: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Compute a pickled `_state` per run of consecutive rows with equal keys, without a shuffle."""
    schema = _keyed_schema(df, by, _STATE_SCHEMA)
    is_streaming = df.isStreaming

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if is_streaming:
            # Spark cannot sort a stream, so each batch is sorted here.
            batches = (
                batch.sort_by([(name, "ascending") for name in by]) for batch in batches
            )
        states = _reduce_by_key(batches, by, aggregate.partial, aggregate.merge)
        return _as_batches(
            ((*key, pickle.dumps(state)) for key, state in states), schema
        )

    return df.mapInArrow(aggregate_partition, schema)


def _reduce_by_key(
    batches: Iterator[pa.RecordBatch],
    by: Sequence[str],
    create_state: Callable,
    merge: Callable,
) -> Iterator[tuple[tuple, Any]]:
    for key, chunks in groupby(_split_batches_by_key(batches, by), itemgetter(0)):
        yield key, reduce(merge, (create_state(chunk) for _, chunk in chunks))


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Split each batch into one `(key, table)` pair per key. Batches must be sorted on `by`."""
    for batch in batches:
        table = pa.table(batch)
        indexed_keys = table.select(by).append_column(
            "_row", pa.arange(0, table.num_rows)
        )
        row_ranges = indexed_keys.group_by(by, use_threads=False).aggregate(
            [("_row", "min_max")]
        )
        for *key, row_range in sorted(
            _as_tuples(row_ranges), key=lambda row: row[-1]["min"]
        ):
            yield tuple(key), table[row_range["min"] : row_range["max"] + 1]


def _as_tuples(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _as_batches(rows: Iterable[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=arrow_schema
        )
