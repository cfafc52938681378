"""Look up n-grams in an arbitrarily large table and aggregate their values per document.

A document needs about one lookup per token, so one row per lookup would be several times the size
of the corpus. Instead, the table is sharded by hash and lookups are batched. Each chunk of texts
produces one *request* row per shard, and each shard returns one row of partial sums per document
bucket. Requests are shuffled to their shard, so the table is shuffled only once even if it is
queried repeatedly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.arrays import mix64, lengths_to_offsets, run_offsets
from tallywick.llm.grams import (
    gram_hashes,
    pack_grams,
    pack_by_shard,
    hashes_to_shards,
    unpack_grams,
)
from tallywick.operators.joins import SALT, HotKeys
from tallywick.sizing import parallelism
from tallywick.sources.scratch import materialize_bucketed

REQUEST_SCHEMA = "shard bigint, n_grams bigint, grams binary, doc_ids array<bigint>, sizes array<int>"

# A worker holds one shard and one group of requests in memory at a time.
_ENTRIES_PER_SHARD = 2**18
_REQUESTED_GRAMS_PER_GROUP = 2**19
_TEXT_BYTES_PER_SHARD = 3 * 2**20
_SUM_COLUMNS = ("known", "counted", "weight")
_RESPONSE_SCHEMA = (
    "bucket bigint, doc_id array<bigint>, "
    "known array<bigint>, counted array<double>, weight array<double>"
)


@dataclass(frozen=True)
class GramTable:
    """A lookup table of n-gram counts and weights, stored as packed `rows` bucketed by shard."""

    rows: DataFrame
    shards: int

    @classmethod
    def of(cls, entries: DataFrame, text_bytes: int) -> Self:
        """Build a table from the `gram`, `count` and `weight` columns of `entries`.

        Null values are treated as 0, and entries for the same n-gram are summed. The shard count is
        chosen so that `text_bytes` of typical text can be looked up at once without salting.
        """
        n_shards = max(
            entries.sparkSession.sparkContext.defaultParallelism,
            ceil(entries.count() / _ENTRIES_PER_SHARD),
            ceil(text_bytes / _TEXT_BYTES_PER_SHARD),
        )

        def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard_ids = hashes_to_shards(gram_hashes(batch["gram"]), n_shards)
                order = np.argsort(shard_ids)
                sorted_batch = batch.take(order)
                counts = sorted_batch["count"].to_numpy()
                weights = sorted_batch["weight"].to_numpy()
                yield pack_by_shard(
                    sorted_batch["gram"],
                    shard_ids[order],
                    counts=counts,
                    weights=weights,
                )

        schema = (
            "shard bigint, grams binary, counts array<bigint>, weights array<double>"
        )
        packed = entries.fillna(0).mapInArrow(pack_entries, schema)
        n_buckets = max(n_shards, parallelism(entries.sparkSession))
        return cls(materialize_bucketed(packed, "shard", n_buckets), n_shards)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up the n-grams in the materialized `requests` and aggregate them per `doc_id`.

        Returns `known` (the number of n-grams with a positive count), `counted` (the sum of
        log10(count + 1)) and the total `weight`. Documents with no matches are omitted. Hot shards
        are salted: salt 0 is processed in place, and each other salt uses a replica of the shard.
        """
        hot_shards = HotKeys.heavier_than(
            requests, ["shard"], "n_grams", _REQUESTED_GRAMS_PER_GROUP
        )
        salted = hot_shards.scatter(requests, "doc_ids")
        is_replica = F.col(SALT) > 0
        responses = self._answer_groups(salted.where(~is_replica), self.rows, "shard")
        if not hot_shards.table.isEmpty():
            replicas = hot_shards.replicate(self.rows).where(is_replica)
            replica_responses = self._answer_groups(
                salted.where(is_replica), replicas, "shard", SALT
            )
            responses = responses.union(replica_responses)
        schema = "doc_id bigint, known bigint, counted double, weight double"
        return responses.groupBy("bucket").applyInArrow(_sum_by_document, schema)

    def _answer_groups(
        self, requests: DataFrame, shard_rows: DataFrame, *group_keys: str
    ) -> DataFrame:
        n_buckets = self.shards
        return (
            requests.groupBy(*group_keys)
            .cogroup(shard_rows.groupBy(*group_keys))
            .applyInArrow(
                lambda group, entries: _process_requests(group, entries, n_buckets),
                _RESPONSE_SCHEMA,
            )
        )


def build_shard_requests(
    grams: pa.Array, shard_ids: np.ndarray, doc_indices: np.ndarray, doc_ids: pa.Array
) -> pa.StructArray:
    """Build one `REQUEST_SCHEMA` row per shard. `doc_indices` maps each n-gram into `doc_ids`."""
    sort_keys = shard_ids * len(doc_ids) + doc_indices
    order = np.argsort(sort_keys)
    runs = run_offsets(sort_keys[order])
    first_indices = order[runs[:-1]]
    offsets = run_offsets(shard_ids[first_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "shard": shard_ids[first_indices[offsets[:-1]]],
            "n_grams": np.diff(runs[offsets]),
            "grams": pack_grams(grams.take(order), runs[offsets]),
            "doc_ids": pa.ListArray.from_arrays(
                offsets, doc_ids.take(doc_indices[first_indices])
            ),
            "sizes": pa.ListArray.from_arrays(offsets, np.diff(runs).astype(np.int32)),
        }
    ).to_struct_array()


def _process_requests(
    requests: pa.Table, entries: pa.Table, n_buckets: int
) -> pa.Table:
    entry_grams = unpack_grams(entries["grams"])
    request_grams = unpack_grams(requests["grams"])
    all_grams = pa.chunked_array(
        entry_grams.chunks + request_grams.chunks, request_grams.type
    )
    encoded = all_grams.combine_chunks().dictionary_encode()
    entry_codes, request_codes = np.split(
        encoded.indices.to_numpy().astype(np.int64), [len(entry_grams)]
    )
    counts, weights = (
        np.bincount(
            entry_codes, _flatten_to_numpy(entries[name]), len(encoded.dictionary)
        ).astype(float, copy=False)
        for name in ("counts", "weights")
    )
    starts = lengths_to_offsets(_flatten_to_numpy(requests["sizes"]))[:-1]
    metrics = {"known": counts > 0, "counted": np.log10(counts + 1), "weight": weights}
    sums = {
        name: np.add.reduceat(values[request_codes], starts)
        for name, values in metrics.items()
    }
    columns = {"doc_id": _flatten_to_numpy(requests["doc_ids"]), **sums}
    bucket_ids = hashes_to_shards(mix64(columns["doc_id"].view(np.uint64)), n_buckets)
    matched = np.flatnonzero((sums["known"] > 0) | (sums["weight"] != 0))
    matched = matched[np.argsort(bucket_ids[matched], kind="stable")]
    offsets = run_offsets(bucket_ids[matched]).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[matched])
        for name, values in columns.items()
    }
    return pa.table({"bucket": bucket_ids[matched[offsets[:-1]]], **list_columns})


def _sum_by_document(answers: pa.Table) -> pa.Table:
    flattened = pa.table(
        {name: _flatten_to_numpy(answers[name]) for name in ("doc_id", *_SUM_COLUMNS)}
    )
    sums = flattened.group_by("doc_id", use_threads=False).aggregate(
        [(name, "sum") for name in _SUM_COLUMNS]
    )
    return pa.table(
        {
            "doc_id": sums["doc_id"],
            **{name: sums[f"{name}_sum"] for name in _SUM_COLUMNS},
        }
    )


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()
