"""Group near-duplicate documents using tensored MinHash LSH and exact Jaccard verification.

Documents with identical shingle sets are first deduplicated to one representative, and the
representatives are hashed into LSH buckets. Buckets with the same minimum document id are merged
into a *neighbourhood*, so candidates are compared once rather than once per hash table. Comparisons
run in *tiles*: bounded groups of texts, each processed by one task that returns a spanning forest
of their similarity graph. Candidate pairs are never materialized as rows.

A neighbourhood is *oversized* if it does not fit in one tile. Its members are first assigned to two
random tiles each, which connects any dense cluster of near-duplicates at linear cost. Members still
unconnected are then compared block by block, except where unshared shingle counts rule out a match.
No candidate edge is lost, regardless of bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.llm.arrays import Texts, text_chunks
from tallywick.llm.documents import document_texts, exclude_documents
from tallywick.llm.minhash import ShingleSets, TensoredBanding, label_components
from tallywick.operators.graphs import connected_components
from tallywick.operators.joins import lookup
from tallywick.sizing import parallelism
from tallywick.sources.scratch import materialize, temporary_folder

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SIGNATURE_SCHEMA = """doc_id bigint, n_shingles bigint, load bigint,
    digest_high bigint, digest_low bigint, halves array<bigint>"""
# Overhead added to each text's byte size, so a tile's load also bounds its document count.
_LOAD_PER_DOCUMENT = 2048


def group_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    banding: TensoredBanding = TensoredBanding(),
    tile_bytes: int = 2**20,
) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates.

    Shingles are the distinct n-grams of `shingle_words` words, after splitting on ASCII whitespace
    and lowercasing A to Z; a shorter text is a single shingle. Two documents share an edge if the
    Jaccard similarity of their full shingle sets is at least `threshold` (inclusive). An edge is
    missed only with `banding.miss_probability`, so a lower threshold needs a wider banding.

    The result has `doc_id`, `n_shingles` and `component_id`. A null or blank text has no shingles
    and matches nothing. Documents are deduplicated with `deduplicate_by_id`, and their other
    columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and shingles need a word"
        )
    texts = document_texts(documents)
    shingler = _Shingler(shingle_words, Fraction(threshold).limit_denominator(10**6))
    with temporary_folder(documents.sparkSession, "minhash") as temp_dir:
        signatures = materialize(shingler.signatures(texts, banding), temp_dir)
        deduped = materialize(
            signatures.where(F.col("n_shingles") > 0)
            .groupBy(*_DIGEST_COLUMNS)
            .agg(
                F.min(F.struct("doc_id", "n_shingles", "load", "halves")).alias("first")
            )
            .select(*_DIGEST_COLUMNS, "first.*"),
            temp_dir,
        )
        members = materialize(
            _find_candidate_neighbourhoods(deduped, temp_dir), temp_dir
        )
        candidate_ids = materialize(members.select("doc_id").distinct(), temp_dir)
        candidates = materialize(
            texts.join(candidate_ids, "doc_id", "left_semi"), temp_dir
        )
        components = _CandidateVerifier(
            shingler, candidates, tile_bytes, temp_dir
        ).components(members)
        labelled = _with_component(deduped, components).select(
            *_DIGEST_COLUMNS, "component"
        )
        labels = lookup(
            signatures.drop("halves"), materialize(labelled, temp_dir), _DIGEST_COLUMNS
        )
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        return materialize(labels.select("doc_id", "n_shingles", component_id))


def keep_first_per_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the lowest-id document of each `group_near_duplicates` group, with all its columns."""
    return exclude_documents(
        documents, groups.where(F.col("doc_id") != F.col("component_id"))
    )


@dataclass(frozen=True)
class _Shingler:
    """DataFrame transformations that operate on the shingle sets of texts."""

    shingle_words: int
    threshold: Fraction

    def signatures(self, texts: DataFrame, banding: TensoredBanding) -> DataFrame:
        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                sets = self._of(chunk)
                halves = banding.halves(sets)
                digests = sets.digests().view(np.int64)
                key_lists = pa.FixedSizeListArray.from_arrays(
                    halves.reshape(-1), halves.shape[1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_shingles": sets.sizes,
                        "load": Texts.of(chunk["text"]).lengths + _LOAD_PER_DOCUMENT,
                        **dict(zip(_DIGEST_COLUMNS, digests.T)),
                        "halves": key_lists.cast(pa.list_(pa.int64())),
                    }
                )

        return texts.mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)

    def links_within(self, tiles: DataFrame) -> DataFrame:
        """Return a spanning forest of the similarity graph within each `tile`."""

        def find_edges(tile: pa.Table) -> pa.Table:
            ordered = tile.sort_by("doc_id")
            ids = ordered["doc_id"].to_numpy()
            root_ids = ids[label_components(self._of(ordered).similar(self.threshold))]
            return pa.table({"node": ids, "component": root_ids}).filter(
                ids != root_ids
            )

        # Set the partition count explicitly: tiles are more expensive than their size suggests.
        partitioned = tiles.repartition(parallelism(tiles.sparkSession), "tile")
        return partitioned.groupBy("tile").applyInArrow(
            find_edges, "node bigint, component bigint"
        )

    def unshared_counts(self, texts: DataFrame) -> DataFrame:
        """Count the shingles unique to each document as `unshared`, omitting zero counts."""

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                sets = self._of(chunk)
                ids = np.repeat(chunk["doc_id"].to_numpy(), sets.sizes)
                yield pa.record_batch(
                    {"doc_id": ids, "shingle": sets.hashes.view(np.int64)}
                )

        return (
            texts.mapInArrow(explode_shingles, "doc_id bigint, shingle bigint")
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
            .where(F.col("holders") == 1)
            .groupBy("doc_id")
            .agg(F.count("*").alias("unshared"))
        )

    def _of(self, batch: pa.RecordBatch | pa.Table) -> ShingleSets:
        return ShingleSets.of(Texts.of(batch["text"]), self.shingle_words)


def _find_candidate_neighbourhoods(signatures: DataFrame, temp_dir: str) -> DataFrame:
    """Return documents that share an LSH bucket, once per `leader` (the bucket's minimum id).

    Bucket keys collide only if both half keys do, so only shared half keys are paired. Half keys
    that occur in exactly the same documents would produce identical buckets and are paired once.
    """
    halves = signatures.select("doc_id", F.explode("halves").alias("half"))
    shared_halves = (
        halves.groupBy("half")
        .agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("holders")
        )
        .where(F.col("size") > 1)
        .drop("size")
    )
    is_left = F.col("half").bitwiseAND(1) == 0
    halves_by_doc = (
        lookup(halves, materialize(shared_halves, temp_dir), ["half"], "inner")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(is_left, F.col("holders"))).alias("left"),
            F.collect_set(F.when(~is_left, F.col("holders"))).alias("right"),
        )
    )
    bucket_keys = (
        materialize(halves_by_doc, temp_dir)
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
    )
    leaders = (
        bucket_keys.groupBy("left", "right")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("leader"))
        .where(F.col("size") > 1)
        .drop("size")
    )
    with_leaders = lookup(
        bucket_keys, materialize(leaders, temp_dir), ["left", "right"], "inner"
    )
    members = with_leaders.select("leader", "doc_id").distinct()
    return members.join(signatures.select("doc_id", "n_shingles", "load"), "doc_id")


@dataclass(frozen=True)
class _CandidateVerifier:
    """Builds connected components from neighbourhoods by comparing candidate `texts` in tiles."""

    sets: _Shingler
    texts: DataFrame
    tile_bytes: int
    work: str

    def components(self, members: DataFrame) -> DataFrame:
        tile_counts = materialize(
            members.groupBy("leader").agg(self._parts()), self.work
        )
        oversized_leaders = tile_counts.where(F.col("parts") > 1)
        members = lookup(members, oversized_leaders, ["leader"])
        is_oversized = F.col("parts").isNotNull()
        tiles = members.where(~is_oversized).select(
            "doc_id", F.xxhash64("leader").alias("tile")
        )
        if oversized_leaders.isEmpty():
            return connected_components(self._links(tiles))
        oversized = materialize(members.where(is_oversized), self.work)
        components = connected_components(
            self._links(tiles.union(_assign_overlapping_tiles(oversized)))
        )
        components = materialize(components, self.work)
        remaining = materialize(
            self._tiles_across(oversized.drop("parts"), components), self.work
        )
        if remaining.isEmpty():
            return components
        return connected_components(components.union(self._links(remaining)))

    def _links(self, tiles: DataFrame) -> DataFrame:
        return self.sets.links_within(tiles.join(self.texts, "doc_id"))

    def _parts(self) -> Column:
        return F.ceil(F.sum("load") / self.tile_bytes).alias("parts")

    def _tiles_across(self, oversized: DataFrame, components: DataFrame) -> DataFrame:
        """Build tiles for possible matches in oversized neighbourhoods that remain unconnected."""
        doc_blocks = materialize(self._in_blocks(oversized, components), self.work)
        blocks = materialize(doc_blocks.drop("doc_id").distinct(), self.work)
        left, right = F.col("one"), F.col("other")
        is_connected = F.coalesce(left["component"] == right["component"], F.lit(False))
        block_pairs = (
            blocks.select("leader", F.struct("*").alias("one"))
            .where(left["is_core"])
            .join(blocks.select("leader", F.struct("*").alias("other")), "leader")
            .where(
                ~is_connected & (~right["is_core"] | (left["block"] <= right["block"]))
            )
            .select(
                F.explode(
                    F.array_distinct(F.array(left["block"], right["block"]))
                ).alias("block"),
                F.xxhash64(left["block"], right["block"]).alias("tile"),
            )
        )
        return doc_blocks.join(block_pairs, "block").select("doc_id", "tile")

    def _in_blocks(self, oversized: DataFrame, components: DataFrame) -> DataFrame:
        """Hash-partition the members that could match into tile-sized blocks.

        A block holds members of one large `component`, or pools small ones with a null `component`.
        """
        members = materialize(
            _with_component(self._linkable(oversized), components), self.work
        )
        large_components = (
            members.groupBy("leader", "component")
            .agg(F.sum("load").alias("component_load"))
            .where(F.col("component_load") > self.tile_bytes / 2)
        )
        pooled = lookup(members, large_components, ["leader", "component"]).withColumn(
            "component", F.when(F.col("component_load").isNotNull(), F.col("component"))
        )
        pooled = materialize(pooled, self.work)
        key_cols = ["leader", "component", "is_core"]
        block = F.xxhash64(*key_cols, F.pmod(F.xxhash64("doc_id"), "parts")).alias(
            "block"
        )
        block_counts = pooled.groupBy(*key_cols).agg(self._parts())
        return lookup(pooled, block_counts, key_cols, null_safe=True).select(
            *key_cols, block, "doc_id"
        )

    def _linkable(self, oversized: DataFrame) -> DataFrame:
        """Prune members that cannot reach the threshold, and add an `is_core` flag.

        Shingles unique to a member count towards every union but no intersection. A member is core
        if it could reach the threshold with a document that has equally many unshared shingles. In
        any matching pair, the member with fewer unshared shingles is therefore core.
        """
        counts = self.sets.unshared_counts(
            self.texts.join(oversized, "doc_id", "left_semi")
        )
        size = F.col("n_shingles")
        unshared = F.zeroifnull("unshared")
        numerator, denominator = self.sets.threshold.as_integer_ratio()
        return (
            oversized.join(counts, "doc_id", "left")
            .where((size - unshared) * denominator >= size * numerator)
            .withColumn(
                "is_core",
                (size - unshared) * denominator >= (size + unshared) * numerator,
            )
        )


def _assign_overlapping_tiles(oversized: DataFrame) -> DataFrame:
    """Hash each member to two tiles of its first oversized neighbourhood, so that tiles overlap."""
    group = F.col("crowd")
    indices = (
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), group["parts"]) for seed in (1, 2)
    )
    tiles = F.array_distinct(
        F.array(*(F.xxhash64(group["leader"], index) for index in indices))
    )
    doc_groups = oversized.groupBy("doc_id").agg(
        F.min(F.struct("leader", "parts")).alias("crowd")
    )
    return doc_groups.select("doc_id", F.explode(tiles).alias("tile"))


def _with_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    joined = documents.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
