from itertools import pairwise
from random import Random

import pytest

from tallywick.operators.graphs import connected_components, resolve_hierarchy


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(300), 300)
    star = [(999, leaf) for leaf in range(500, 600)]
    cycles = [(701, 702), (702, 700), (700, 701), (701, 700), (800, 800)]
    edges = spark.createDataFrame(
        [*pairwise(chain), *star, *cycles], "a BIGINT, b BIGINT"
    )
    assert sorted(connected_components(edges).collect()) == sorted(
        [(node, 0) for node in range(1, 300)]
        + [(node, 500) for node in (*range(501, 600), 999)]
        + [(701, 700), (702, 700)]
    )


@pytest.mark.usefixtures("at_scale")
def test_resolve_hierarchy_matches_naive_ancestor_traversal(spark):
    rng = Random(2)
    deep_chain = {node: node - 1 for node in range(130)}
    wide_tree = {
        node: rng.choice([64, 64, rng.randrange(node)]) for node in range(130, 250)
    }
    cycles = {300: 300, 301: 302, 302: 303, 303: 301, 304: 301, 305: 304}
    parents = deep_chain | wide_tree | cycles | {400: None}

    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            paths[node] = path
    expected = dict.fromkeys(parents, (None, None, None)) | {
        node: (
            path[-1],
            len(path) - 1,
            sum(descendant for descendant in paths if node in paths[descendant]),
        )
        for node, path in paths.items()
    }

    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes = spark.createDataFrame(rows, "id BIGINT, parent BIGINT, weight BIGINT")
    resolved = resolve_hierarchy(nodes, "id", "parent", ["weight"]).collect()
    assert sorted((row.id, row[1:]) for row in resolved) == sorted(expected.items())
