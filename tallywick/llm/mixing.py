"""Mix sources to target weights by sampling whole documents with pivotal dependent rounding.

A source's target implies a fractional number of copies of each of its documents. Rounding these
independently would miss the target by a random error that grows with the source. Instead, documents
are paired and probability is transferred within each pair until one of them reaches 0 or 1. This
preserves each document's expected copies and the pair's total word count (Deville and Tillé,
"Unequal probability sampling without replacement through a splitting method", 1998). Each leaf of a
reduction tree rounds all but one of its documents and passes that residual to its parent.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.arrays import mix64, ranges, run_offsets
from tallywick.llm.documents import count_words, deduplicate_by_id, repartition_if_small
from tallywick.operators.joins import lookup
from tallywick.operators.measures import row_number, running_sum
from tallywick.operators.windows import order_groups
from tallywick.sources.scratch import materialize, temporary_folder

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_FAN_IN = 256
_ROUNDING_ERROR = 1e-9
_UNIT_SCHEMA = "doc_id bigint, size bigint, tree bigint, node bigint, chance double"


def named_weights(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. `None` matches a null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a function that cycles `pattern` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_unnamed", F.col("source").isNull())
        ordered = order_groups(flagged, [], ["is_unnamed", "source"])
        pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
        weight = F.lit([float(weight) for weight in pattern])[pattern_index].alias(
            "weight"
        )
        return (
            ordered.with_measures(place=row_number())
            .to_frame()
            .select(*sources.columns, weight)
        )

    return add_weights


def plan_mixture(
    documents: DataFrame,
    weight_fn: WeightFunction,
    *,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mixture. Requires a `source` column.

    A budget of `volume` times the total word count is allocated to the sources by weight. Each
    source is capped at `max_copies` times its own word count, and any excess is redistributed to
    the others. The words sampled from a source are within half a document of its target, and
    depend only on the documents and `seed`.

    The result has `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies`. A null
    source is treated as a source of its own. Documents with no words (including null texts) and
    sources with weight 0 get no copies. Documents are deduplicated with `deduplicate_by_id`, and
    their other columns are ignored.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "The volume cannot be negative, and at least one copy must be allowed"
        )
    deduped = deduplicate_by_id(documents).select(
        F.col("doc_id").cast("bigint"), "source", "text"
    )
    doc_sizes = materialize(
        repartition_if_small(deduped).select(
            "doc_id", "source", count_words(F.col("text")).alias("size")
        )
    )
    with temporary_folder(documents.sparkSession, "mixing") as temp_dir:
        source_stats = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.min("doc_id").alias("tree"),
            F.ceil(F.count("*") / _FAN_IN).alias("leaves"),
        )
        weighted_sources = materialize(
            weight_fn(materialize(source_stats, temp_dir)), temp_dir
        )
        targets = materialize(
            _allocate_by_water_filling(weighted_sources, volume, max_copies)
        )
        doc_targets = lookup(doc_sizes, targets, ["source"], "inner", null_safe=True)
        rate = F.try_divide("target", "source_size")
        units = doc_targets.where((F.col("size") > 0) & (rate > F.floor(rate))).select(
            "doc_id",
            "size",
            "tree",
            F.pmod(F.xxhash64("doc_id", F.lit(seed)), "leaves").alias("node"),
            (rate - F.floor(rate)).alias("chance"),
        )
        max_leaves = targets.agg(F.max("leaves")).first()[0] or 1
        rounded_up = materialize(
            _apply_dependent_rounding(units, max_leaves, seed, temp_dir)
        )
    copies = F.when(F.col("size") > 0, F.floor(rate) + F.zeroifnull("extra")).otherwise(
        0
    )
    return doc_targets.join(
        rounded_up.withColumn("extra", F.lit(1)), "doc_id", "left"
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, by its `copies` from `plan_mixture`."""
    repeated_ids = F.explode(F.array_repeat("doc_id", F.col("copies")))
    sampled = plan.select(repeated_ids.alias("taken_id"))
    deduped = deduplicate_by_id(documents)
    return deduped.join(sampled, deduped["doc_id"] == sampled["taken_id"]).drop(
        sampled["taken_id"]
    )


def _allocate_by_water_filling(
    sources: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Add a `target` column: the source's weight times a common water level, up to its cap.

    Sources saturate in order of cap-to-weight ratio. Each source gives a candidate level by
    assuming that exactly the preceding ones are capped. No candidate exceeds the true level and
    one equals it, so the maximum is used.
    """
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight").cast("double")
    budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active_sources = sources.where(weight > 0).withColumn("capped_at", cap / weight)
    totals = order_groups(active_sources, [], ["capped_at", "source"]).with_measures(
        caps_through=running_sum(cap), weights_from=running_sum(weight, from_end=True)
    )
    candidate_levels = (budget - (F.col("caps_through") - cap)) / F.col("weights_from")
    level = totals.to_frame().agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.when(weight > 0, F.least(cap, weight * level)).otherwise(0.0)
    return sources.withColumn("target", target)


def _apply_dependent_rounding(
    units: DataFrame, num_nodes: int, seed: int, temp_dir: str
) -> DataFrame:
    """Return each `doc_id` whose `chance` rounds up, using trees of up to `num_nodes` leaves."""
    prob, rounded_up = F.col("chance"), []
    while num_nodes:
        random_key = F.xxhash64("doc_id", F.lit(seed), F.lit(len(rounded_up)))
        level_result = materialize(
            units.withColumn("luck", random_key)
            .repartition("tree", "node")
            .sortWithinPartitions("tree", "node", "luck", "doc_id")
            .mapInArrow(_round_node_batches, _UNIT_SCHEMA),
            temp_dir,
        )
        rounded_up.append(level_result.where(prob == 1))
        parent = F.call_function("div", F.col("node"), F.lit(_FAN_IN))
        units = level_result.where((prob > 0) & (prob < 1)).withColumn("node", parent)
        num_nodes = -(-num_nodes // _FAN_IN) if num_nodes > 1 else 0
    # The last residual in each tree cannot be paired, so round it to the nearest integer.
    return reduce(DataFrame.union, rounded_up, units.where(prob >= 0.5)).select(
        "doc_id"
    )


def _round_node_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer and round complete nodes, so the result does not depend on batch boundaries."""
    pending = []
    for batch in batches:
        units = pa.concat_batches([*pending, batch])
        last_node_start = _node_offsets(units)[-2]
        yield _round_within_nodes(units.slice(0, last_node_start))
        pending = [units.slice(last_node_start)]
    yield from map(_round_within_nodes, pending)


def _node_offsets(units: pa.RecordBatch) -> np.ndarray:
    return run_offsets(units["tree"].to_numpy(), units["node"].to_numpy())


def _round_within_nodes(units: pa.RecordBatch) -> pa.RecordBatch:
    """Apply pairwise pivotal steps until each node has at most one fractional probability."""
    node_sizes = np.diff(_node_offsets(units))
    node_indices = np.repeat(np.arange(len(node_sizes)), node_sizes)
    sizes = units["size"].to_numpy()
    probs = units["chance"].to_numpy().copy()
    rng_state = units["luck"].to_numpy().view(np.uint64)
    while True:
        fractional_units = np.flatnonzero((probs > 0) & (probs < 1))
        offsets = run_offsets(node_indices[fractional_units])
        pairs = fractional_units[
            ranges(offsets[:-1], np.diff(offsets) // 2 * 2)
        ].reshape(-1, 2)
        if not len(pairs):
            return units.drop_columns(["chance", "luck"]).append_column(
                "chance", pa.array(probs)
            )
        rng_state = mix64(rng_state + 1)
        probs[pairs] = apply_pivotal_step(
            probs[pairs], sizes[pairs], rng_state[pairs[:, 0]] / 2.0**64
        )


def apply_pivotal_step(
    probs: np.ndarray, sizes: np.ndarray, uniform_draws: np.ndarray
) -> np.ndarray:
    """Transfer expected words within each pair (row) until one probability reaches 0 or 1.

    `uniform_draws`, between 0 and 1, select the direction of the transfer, with odds that preserve
    the expected value of both probabilities.
    """
    mass = probs * sizes
    headroom = (1 - probs) * sizes
    gain = np.minimum(headroom[:, 0], mass[:, 1])
    loss = np.minimum(mass[:, 0], headroom[:, 1])
    transfer = np.where(uniform_draws * (gain + loss) < loss, gain, -loss)
    new_probs = (mass + np.outer(transfer, [1, -1])) / sizes
    rounded = np.round(new_probs)
    return np.where(np.abs(new_probs - rounded) < _ROUNDING_ERROR, rounded, new_probs)
