"""Edit-distance similarity join that avoids comparing all pairs of strings.

Each string is split into three segments per allowed edit. An edit affects at most one segment, so
two thirds of the segments appear unchanged in any match, shifted by a small, bounded offset.
Strings are joined on those unchanged parts, and the candidate pairs are verified by Levenshtein
distance. The number of join keys per string is independent of its length, but it is large.

Keys are therefore generated after the shuffle. Segments are grouped into `max_distance + 1`
*blocks*, so at least one block is unchanged. Strings are partitioned by the hash of that block, the
*anchor*, which co-locates all keys that contain the block. The keys themselves are shuffled only
for hot anchors that are too large for one task. Large tables are joined in several passes, each
covering a subset of the blocks.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, product
from math import ceil, comb

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.operators.joins import HotKeys, lookup
from tallywick.session import session_settings
from tallywick.sizing import parallelism, repartition_small_input
from tallywick.sources.scratch import materialize, temporary_folder

_SEGMENTS_PER_EDIT = 3
_KEYS_PER_PASS = 2**25
_KEYS_PER_TASK = 2**19
# By default, Spark reshuffles data that is partitioned by only a subset of the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Segments [`first`, `beyond`) of a matching string, offset by `shift` characters in `text`.
_SPAN_TYPE = "struct<first int, beyond int, shift int>"
_LAYOUTS_TYPE = (
    f"array<struct<growth int, block {_SPAN_TYPE}, keys array<array<{_SPAN_TYPE}>>>>"
)


def similar_pairs(df: DataFrame, max_distance: int) -> DataFrame:
    """Return `text`, `other` and their Levenshtein `distance` for all pairs within `max_distance`.

    Each pair is returned in both directions. `df` must have one column of distinct, non-null
    strings. Edits apply to single code points.
    """
    if max_distance < 1:
        raise ValueError("Distinct texts are at least one edit apart")
    length_deltas = [d for d in product((-1, 0, 1), repeat=max_distance) if sum(d) >= 0]
    blocks = list(range(max_distance + 1))
    n_combinations = comb(_SEGMENTS_PER_EDIT * max_distance, max_distance)
    n_keys = df.count() * n_combinations * (len(length_deltas) + 1)
    n_passes = min(max(1, ceil(n_keys / _KEYS_PER_PASS)), len(blocks))
    n_partitions = max(
        parallelism(df.sparkSession), ceil(n_keys / n_passes / _KEYS_PER_TASK)
    )
    df = repartition_small_input(df.toDF("text"))
    pair_dfs = []
    for i in range(n_passes):
        pair_dfs += _find_pairs_for_blocks(
            df, length_deltas, blocks[i::n_passes], n_partitions
        )
    symmetric_pairs = F.stack(F.lit(2), "text", "other", "other", "text").alias(
        "text", "other"
    )
    return (
        reduce(DataFrame.union, pair_dfs).distinct().select(symmetric_pairs, "distance")
    )


def _find_pairs_for_blocks(
    df: DataFrame,
    length_deltas: list[tuple[int, ...]],
    blocks: list[int],
    n_partitions: int,
) -> Iterator[DataFrame]:
    """Yield DataFrames of the similar pairs, in one direction, that match on any of `blocks`."""
    n_edits = len(length_deltas[0])
    shifted = _build_layouts(length_deltas, blocks)
    base = _build_layouts([(0,) * n_edits], blocks)
    longer = _with_anchors(df, shifted, n_edits)
    shorter = _hash_unchanged_parts(_with_anchors(df, base, n_edits), base, n_edits)
    if hot_keys := HotKeys.find(longer, ["anchor"]):
        anchors = F.broadcast(hot_keys.table)
        hot_longer, hot_shorter = (
            side.join(anchors, "anchor", "left_semi") for side in (longer, shorter)
        )
        yield _verify_candidate_pairs(
            _hash_unchanged_parts(hot_longer, shifted, n_edits), hot_shorter, n_edits
        )
        longer, shorter = (
            side.join(anchors, "anchor", "left_anti") for side in (longer, shorter)
        )
    # Persist to avoid shuffling twice, because `lookup` samples these rows before joining them.
    partitioned_df = longer.repartition(n_partitions, "anchor").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        with session_settings(df.sparkSession, _COPARTITIONED_JOIN_CONF):
            pairs_df = _verify_candidate_pairs(
                _hash_unchanged_parts(partitioned_df, shifted, n_edits),
                shorter,
                n_edits,
            )
    finally:
        partitioned_df.unpersist()
    yield pairs_df


def _verify_candidate_pairs(
    longer: DataFrame, shorter: DataFrame, max_distance: int
) -> DataFrame:
    """Join on `parts` and `anchor`, and materialize the pairs that are within `max_distance`."""
    text, other = F.col("text"), F.col("other")
    with temporary_folder(longer.sparkSession, "spelling") as temp_dir:
        other_df = materialize(shorter.withColumnRenamed("text", "other"), temp_dir)
        return materialize(
            lookup(longer, other_df, ["parts", "anchor"], "inner")
            .where((F.length(text) > F.length(other)) | (text > other))
            .select(
                text, other, F.levenshtein(text, other, max_distance).alias("distance")
            )
            .where(F.col("distance") > 0)
        )


def _build_layouts(length_deltas: list[tuple[int, ...]], blocks: list[int]) -> Column:
    """Build a constant array of the possible alignments of `blocks`, each with its join `keys`.

    Each tuple in `length_deltas` gives the length of each edited segment minus its length in the
    matching string. A key lists the unchanged spans for one combination of edited segments.
    """

    def make_span(start: int, end: int, shift: int) -> dict[str, int]:
        return {"first": start, "beyond": end, "shift": shift if start < end else 0}

    n_edits = len(length_deltas[0])
    n_segments = _SEGMENTS_PER_EDIT * n_edits
    bounds = [block * n_segments // (n_edits + 1) for block in range(n_edits + 2)]
    keys_by_alignment = defaultdict(list)
    for edited, deltas in product(
        combinations(range(n_segments), n_edits), length_deltas
    ):
        shifts = list(accumulate(deltas, initial=0))
        key = list(
            map(make_span, [0, *(i + 1 for i in edited)], [*edited, n_segments], shifts)
        )
        # There is always an unchanged block b that is preceded by exactly b edited segments.
        block = next((i for i in range(n_edits) if edited[i] >= bounds[i + 1]), n_edits)
        alignment = sum(deltas), block, shifts[block]
        if block in blocks and key not in keys_by_alignment[alignment]:
            keys_by_alignment[alignment].append(key)
    layouts = [
        {
            "growth": delta,
            "block": make_span(bounds[block], bounds[block + 1], shift),
            "keys": keys,
        }
        for (delta, block, shift), keys in keys_by_alignment.items()
    ]
    return F.from_json(F.lit(json.dumps(layouts)), _LAYOUTS_TYPE)


def _with_anchors(df: DataFrame, layouts: Column, n_edits: int) -> DataFrame:
    """Return one row per string and layout, with the hash of the layout's block as `anchor`."""
    return (
        df.select("text", F.posexplode(layouts).alias("layout_no", "layout"))
        .withColumn("partner_length", F.length("text") - F.col("layout.growth"))
        .select(
            "text",
            "layout_no",
            _hash_spans([F.col("layout.block")], n_edits).alias("anchor"),
        )
    )


def _hash_unchanged_parts(
    anchored_df: DataFrame, layouts: Column, n_edits: int
) -> DataFrame:
    """Explode the keys of each row's layout, and hash each key's unchanged spans as `parts`."""
    layout = layouts[F.col("layout_no")]
    spans = [F.col("key")[i] for i in range(n_edits + 1)]
    return (
        anchored_df.withColumn("partner_length", F.length("text") - layout["growth"])
        .withColumn("key", F.explode(layout["keys"]))
        .select("text", "anchor", _hash_spans(spans, n_edits).alias("parts"))
    )


def _hash_spans(spans: list[Column], n_edits: int) -> Column:
    """Hash the `spans` of `text` with their positions in a match of length `partner_length`."""
    n_segments = _SEGMENTS_PER_EDIT * n_edits
    match_length = F.col("partner_length")
    hash_inputs = [match_length]
    for span in spans:
        bounds = span["first"], span["beyond"]
        start, end = (
            (bound * match_length / n_segments).cast("int") for bound in bounds
        )
        hash_inputs += [
            span["first"],
            F.substring("text", start + span["shift"] + 1, end - start),
        ]
    return F.hash(*hash_inputs)
