"""A corpus stored in fixed blocks of whole documents, with batched key count lookups.

Deduplication needs a lookup for every position of every text, and one row per position would be
many times larger than the corpus. Instead, each block sends its distinct keys, packed into one
binary request per shard of the key space, and receives a one-byte response per key. Blocks are
materialized once, so each block can recompute which positions a response refers to, and positions
are never shuffled. A key costs one entry per block, regardless of how often it occurs.

A shard holds as many keys as a few blocks, and a task processes one block or shard at a time, so
the block size bounds memory usage. Larger blocks pack more keys into each request, which is more
efficient on a large corpus.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.arrays import Texts, run_offsets, segment_sums, text_chunks
from tallywick.llm.documents import document_texts
from tallywick.sizing import parallelism
from tallywick.sources.scratch import materialize

RESPONSE_SCHEMA = "block_id bigint, shard bigint, data binary"

_REQUEST_SCHEMA = "block_id bigint, shard bigint, codes binary, counts binary"
_BLOCKS_PER_SHARD = 4
_COUNT_DTYPE = np.dtype(np.uint16)
_DOCUMENTS_TOPIC = ""


@dataclass(frozen=True)
class Block:
    """Documents sorted by id, with their lookup responses (`answers`) keyed by topic."""

    doc_ids: np.ndarray
    texts: Texts
    answers: Mapping[str, np.ndarray]

    @property
    def id(self) -> int:
        return int(self.doc_ids[0])


@dataclass(frozen=True)
class KeyCounts:
    """A block's distinct keys and their counts. `entries` maps each occurrence to its key index.

    `hashes` are sorted ascending and determine the shard; `codes` are the encoded keys sent to it.
    """

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        codes: Sequence[np.ndarray],
        weights: np.ndarray | None = None,
    ) -> Self:
        """Count occurrences or sum `weights` per key. A code has one element per `codes` array."""
        order = np.argsort(hashes)
        columns = [column[order] for column in (hashes, *codes)]
        offsets = run_offsets(*columns)
        run_lengths = np.diff(offsets)
        key_indices = np.empty(len(order), np.int64)
        key_indices[order] = np.repeat(np.arange(len(run_lengths)), run_lengths)
        counts = (
            run_lengths if weights is None else segment_sums(weights[order], offsets)
        )
        capped_counts = np.minimum(counts, np.iinfo(_COUNT_DTYPE).max).astype(
            _COUNT_DTYPE
        )
        distinct_hashes, *distinct_codes = (column[offsets[:-1]] for column in columns)
        return cls(
            distinct_hashes, np.column_stack(distinct_codes), capped_counts, key_indices
        )


class Counter(Protocol):
    """Tracks key counts for one shard. Each code is passed as a row of bytes."""

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None: ...

    def totals(self, codes: np.ndarray) -> np.ndarray: ...


class ExactCounter:
    """A `Counter` that keeps an exact total for each distinct code."""

    def __init__(self) -> None:
        self._known: list[pa.Table] = []

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        new_counts = pa.table(
            {"code": self._column(codes), "total": counts.astype(np.int64)}
        )
        groups = pa.concat_tables([*self._known, new_counts]).group_by(
            "code", use_threads=False
        )
        self._known = [
            groups.aggregate([("total", "sum")]).rename_columns(["code", "total"])
        ]

    def totals(self, codes: np.ndarray) -> np.ndarray:
        (counts,) = self._known
        return (
            counts["total"]
            .take(pc.index_in(self._column(codes), counts["code"]))
            .to_numpy()
        )

    @staticmethod
    def _column(codes: np.ndarray) -> pa.Array:
        num_rows, byte_width = codes.shape
        return pa.Array.from_buffers(
            pa.binary(byte_width), num_rows, [None, pa.py_buffer(codes)]
        )


@dataclass(frozen=True)
class Corpus:
    """A materialized table of compressed blocks, with a shard count based on its size."""

    blocks: DataFrame
    text_bytes: int
    shards: int

    @classmethod
    def pack(cls, documents: DataFrame, block_bytes: int) -> Self:
        """Store `document_texts` in blocks of about `block_bytes`, never splitting a document."""

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(_serialize_block, text_chunks(batches, block_bytes))

        schema = "block_id bigint, text_bytes bigint, data binary"
        blocks_df = materialize(
            document_texts(documents).mapInArrow(pack_blocks, schema)
        )
        text_bytes = blocks_df.agg(F.sum("text_bytes")).first()[0] or 0
        min_shards = ceil(text_bytes / (_BLOCKS_PER_SHARD * block_bytes))
        num_shards = max(parallelism(documents.sparkSession), min_shards)
        return cls(blocks_df.drop("text_bytes"), text_bytes, num_shards)

    def visit(
        self, func: Callable[[Block], pa.Table], schema: str, **responses: DataFrame
    ) -> DataFrame:
        """Apply `func` to each block, along with its rows from each `RESPONSE_SCHEMA` table."""

        def apply_without_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data in batch["data"]:
                    yield from func(
                        _deserialize_block(data.as_buffer(), {})
                    ).to_batches()

        topics = [_DOCUMENTS_TOPIC, *responses]

        def apply_with_responses(group: pa.Table) -> pa.Table:
            ordered = group.sort_by("shard")
            payloads = {
                topic: Texts.of(
                    ordered.filter(pc.equal(ordered["topic"], topic))["data"]
                ).data
                for topic in topics
            }
            return func(
                _deserialize_block(
                    pa.py_buffer(payloads.pop(_DOCUMENTS_TOPIC)), payloads
                )
            )

        if not responses:
            return self.blocks.mapInArrow(apply_without_responses, schema)
        dfs_by_topic = {
            _DOCUMENTS_TOPIC: self.blocks.withColumn("shard", F.lit(0)),
            **responses,
        }
        tagged_dfs = (
            df.withColumn("topic", F.lit(topic)) for topic, df in dfs_by_topic.items()
        )
        combined_df = reduce(DataFrame.unionByName, tagged_dfs)
        return combined_df.groupBy("block_id").applyInArrow(
            apply_with_responses, schema
        )

    def tally(
        self,
        extract_keys: Callable[[Block], KeyCounts],
        counter_factory: Callable[[], Counter],
        thresholds: Sequence[int],
        **responses: DataFrame,
    ) -> DataFrame:
        """Count keys across all blocks and return how many `thresholds` each key's total reaches.

        Each shard reads its requests twice from Spark's sorter, first to count and then to respond.
        Only its counter is held in memory, regardless of how many blocks request the same key.
        """
        num_shards = self.shards

        def build_requests(block: Block) -> pa.Table:
            return _build_count_requests(block.id, extract_keys(block), num_shards)

        def process_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _process_count_requests(batches, counter_factory, thresholds)

        return materialize(
            self.visit(build_requests, _REQUEST_SCHEMA, **responses)
            .repartitionById(
                parallelism(self.blocks.sparkSession), F.col("shard").cast("int")
            )
            .withColumn("reading", F.explode(F.lit([1, 2])))
            .sortWithinPartitions("shard", "reading")
            .mapInArrow(process_requests, RESPONSE_SCHEMA)
        )


def pack_binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the rows of `values` between consecutive offsets into one binary value per slice."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    return Texts(values.reshape(-1).view(np.uint8), offsets * row_bytes).to_arrow()


def _serialize_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    sorted_docs = documents.sort_by("doc_id")
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, sorted_docs.schema, options=options) as writer:
        writer.write_batch(sorted_docs)
    return pa.record_batch(
        {
            "block_id": sorted_docs["doc_id"][:1],
            "text_bytes": [len(Texts.of(sorted_docs["text"]).data)],
            "data": [sink.getvalue().to_pybytes()],
        }
    )


def _deserialize_block(data: pa.Buffer, responses: Mapping[str, np.ndarray]) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    documents = pa.ipc.open_stream(data, options=options).read_next_batch()
    return Block(documents["doc_id"].to_numpy(), Texts.of(documents["text"]), responses)


def _build_count_requests(block_id: int, keys: KeyCounts, num_shards: int) -> pa.Table:
    shard_ids = ((keys.hashes >> 32) * num_shards >> 32).astype(np.int64)
    offsets = run_offsets(shard_ids)
    return pa.table(
        {
            "block_id": np.full(len(offsets) - 1, block_id),
            "shard": shard_ids[offsets[:-1]],
            "codes": pack_binary_slices(keys.codes, offsets),
            "counts": pack_binary_slices(keys.counts, offsets),
        }
    )


def _process_count_requests(
    batches: Iterator[pa.RecordBatch],
    counter_factory: Callable[[], Counter],
    thresholds: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    current_shard, counter = None, None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        pass_numbers = batch["reading"].to_numpy()
        for start, end in pairwise(run_offsets(shard_ids, pass_numbers)):
            requests = batch.slice(start, end - start)
            packed_counts = Texts.of(requests["counts"])
            counts = packed_counts.data.view(_COUNT_DTYPE)
            codes = Texts.of(requests["codes"]).data.reshape(len(counts), -1)
            if shard_ids[start] != current_shard:
                current_shard = shard_ids[start]
                counter = counter_factory()
            if pass_numbers[start] == 1:
                counter.add(codes, counts)
                continue
            buckets = np.searchsorted(
                thresholds, counter.totals(codes), "right"
            ).astype(np.uint8)
            data = pack_binary_slices(
                buckets, packed_counts.offsets // _COUNT_DTYPE.itemsize
            )
            yield requests.select(["block_id", "shard"]).append_column("data", data)
