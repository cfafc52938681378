"""Hierarchy resolution and connected components in O(log depth) iterations.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor only
requires recomputing the current iteration.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.operators.joins import lookup
from tallywick.sources.scratch import (
    materialize,
    materialize_with_count,
    temporary_folder,
)


def resolve_hierarchy(
    nodes: DataFrame, node_col: str, parent_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute each node's `root` and `depth`, and sum `sum_cols` over its subtree.

    A node whose parent is null or unknown is a root. A node in or descended from a cycle has no
    root and gets null in all these columns.

    Uses pointer jumping: after iteration k, a node points 2^k levels up and has summed everything
    less than 2^k levels below it. A node becomes inactive once its root is resolved and no other
    node points to it.
    """
    parent_lookup = nodes.select(
        F.col(node_col).alias(parent_col), F.col(node_col).alias("_ancestor")
    )
    is_unresolved = F.col("_ancestor").isNotNull()
    initial_state = lookup(nodes, parent_lookup, [parent_col]).select(
        node_col,
        "_ancestor",
        F.when(~is_unresolved, F.col(node_col)).alias("root"),
        is_unresolved.cast("bigint").alias("depth"),
        *sum_cols,
    )
    active, unresolved_count = materialize_with_count(initial_state, is_unresolved)
    finished = []
    while unresolved_count:
        state, remaining_count = materialize_with_count(
            _pointer_jump(active, node_col, sum_cols), is_unresolved
        )
        finished.append(state.where(~F.col("_is_active")).drop("_is_active"))
        active = state.where("_is_active").drop("_is_active")
        # Depths are contiguous, so if an iteration resolves no nodes, the rest lead into cycles.
        unresolved_count = remaining_count if remaining_count < unresolved_count else 0
    return reduce(DataFrame.unionByName, finished, active).select(
        node_col,
        "root",
        *(
            F.when(~is_unresolved, F.col(name)).alias(name)
            for name in ("depth", *sum_cols)
        ),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as a two-column edge list.

    Returns `node` and `component`, the smallest node id in its component. That smallest node is
    omitted from the result, as are isolated nodes.

    Most nodes in real-world graphs are leaves. They are pruned up front and assigned their
    neighbour's label at the end, so the iterations only process the remaining nodes.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    with temporary_folder(edges.sparkSession, "links") as temp_dir:
        valid_edges = materialize(
            oriented_edges.where(F.col("high") != F.col("low")), temp_dir
        )
        leaves = materialize(_leaf_edges(valid_edges))
        core_edges = materialize(
            lookup(valid_edges, leaves, ["high"], "left_anti"), temp_dir
        )
        if core_edges.isEmpty():
            return leaves.toDF("node", "component")
        core_labels = _contract_to_stars(core_edges)
    leaf_labels = lookup(leaves, core_labels.toDF("low", "component"), ["low"]).select(
        "high", F.coalesce("component", "low")
    )
    return core_labels.union(leaf_labels).toDF("node", "component")


def link_by_shared_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Build edges from nodes that share a key to the smallest of them, avoiding all-pairs edges."""
    hubs = df.groupBy(key_col).agg(
        F.min(node_col).alias("hub"), F.count("*").alias("_nodes")
    )
    shared_hubs = hubs.where(F.col("_nodes") > 1)
    return lookup(df, shared_hubs, [key_col], "inner").select(node_col, "hub")


def _pointer_jump(
    state: DataFrame, node_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    is_unresolved = F.col("_ancestor").isNotNull()
    ancestors = state.select(
        F.col(node_col).alias("_ancestor"),
        F.struct("_ancestor", "root", "depth").alias("_above"),
    )
    ancestor_state = F.col("_above")
    advanced = lookup(
        state.where(is_unresolved), ancestors, ["_ancestor"], "inner"
    ).select(
        node_col,
        ancestor_state["_ancestor"].alias("_ancestor"),
        ancestor_state["root"].alias("root"),
        (F.col("depth") + ancestor_state["depth"]).alias("depth"),
        *sum_cols,
    )
    sums_by_ancestor = (
        state.where(is_unresolved)
        .groupBy(F.col("_ancestor").alias(node_col))
        .agg(F.struct(*(F.sum(name).alias(name) for name in sum_cols)).alias("_below"))
    )
    descendant_sums = F.col("_below")
    return (
        advanced.unionByName(state.where(~is_unresolved))
        .join(sums_by_ancestor, node_col, "left")
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(descendant_sums[name])
                for name in sum_cols
            }
        )
        .withColumn("_is_active", is_unresolved | descendant_sums.isNotNull())
        .drop("_below")
    )


def _leaf_edges(edges: DataFrame) -> DataFrame:
    """Return the edges whose `high` endpoint has no other neighbour."""
    both_directions = F.stack(F.lit(2), "high", "low", "low", "high").alias(
        "high", "neighbour"
    )
    return (
        edges.select(both_directions)
        .groupBy("high")
        .agg(F.min("neighbour").alias("low"), F.max("neighbour").alias("_greatest"))
        .where((F.col("low") == F.col("_greatest")) & (F.col("low") < F.col("high")))
        .drop("_greatest")
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract each component to a star centred on its smallest node.

    Alternates the large-star and small-star steps from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014).
    """
    spark = edges.sparkSession
    with ExitStack() as previous_iteration:
        while True:
            with ExitStack() as current_iteration:
                temp_dir = current_iteration.enter_context(
                    temporary_folder(spark, "stars")
                )
                large_star_edges = materialize(_large_star(edges), temp_dir)
                edges, moved_count = materialize_with_count(
                    _small_star(large_star_edges), F.col("moved"), temp_dir
                )
                if not moved_count:
                    return materialize(edges.drop("moved"))
                # Delete the previous iteration's files as soon as the current one is written.
                previous_iteration.close()
                previous_iteration.enter_context(current_iteration.pop_all())


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("_smallest"))
    return lookup(
        edges, min_neighbours.withColumnRenamed("high", "low"), ["low"]
    ).select(
        "high",
        F.coalesce("_smallest", "low").alias("low"),
        F.col("_smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("_smallest"))
    is_non_minimum = F.col("low") != F.col("_smallest")
    return (
        lookup(edges, min_neighbours, ["high"], "inner")
        .select(
            F.when(is_non_minimum, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("_smallest").alias("low"),
            (F.col("moved") | is_non_minimum).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
