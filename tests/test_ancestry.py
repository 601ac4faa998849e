"""Tests for ancestor and root lookups, checked against a naive parent-pointer traversal."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakesmith.operators import fragments
from lakesmith.operators.ancestry import find_roots, find_ancestors
from tests.support import to_multiset

EDGE_SCHEMA = "tree long, node long, parent long, born long"


def make_random_forest(seed, num_nodes=400):
    """Return the edges and head nodes of a random forest of chains, branching trees and one star.

    Includes dangling and cross-tree parent references and out-of-order creation times.
    """
    rng = random.Random(seed)
    node_ids = rng.sample(range(-(2**61), 2**61), num_nodes)
    edges = []
    nodes_by_tree = {tree: [] for tree in range(4)}
    for index, node in enumerate(node_ids):
        tree = rng.choices(range(4), [5, 3, 1, 1])[0]
        prior_nodes = nodes_by_tree[tree] or [None]
        default_parent = prior_nodes[0] if tree == 1 else prior_nodes[-1]
        edge_case_parents = [
            rng.choice(prior_nodes),
            rng.choice(node_ids[:index] or [None]),
            12345,
        ]
        parent = rng.choices([default_parent, *edge_case_parents], [93, 5, 1, 1])[0]
        edges.append((tree, node, parent, index + rng.randrange(30)))
        nodes_by_tree[tree].append(node)
    return edges, [
        (tree, nodes[-1]) for tree, nodes in nodes_by_tree.items() if tree != 3
    ]


def get_ancestors(parents, tree, node):
    """Return the node and its ancestors that exist in `parents`, nearest first."""
    path = []
    while (tree, node) in parents:
        path.append(node)
        node = parents[tree, node]
    return path


@pytest.mark.parametrize(
    ("seed", "block_rows"),
    [
        pytest.param(1, 1, marks=pytest.mark.exhaustive),
        (2, 25),
        pytest.param(3, 10_000, marks=pytest.mark.exhaustive),
    ],
)
def test_ancestors_and_roots_match_naive_traversal(frame, cramped, seed, block_rows):
    edges, heads = make_random_forest(seed)
    heads.append((9, edges[0][1]))
    parents = {(tree, node): parent for tree, node, parent, _ in edges}

    ancestors_df = find_ancestors(
        frame(edges, EDGE_SCHEMA), frame(heads, "tree long, node long"), block_rows
    )
    assert to_multiset(ancestors_df) == to_multiset(
        (tree, node, steps)
        for tree, head in heads
        for steps, node in enumerate(get_ancestors(parents, tree, head))
    )
    paths_to_root = {key: get_ancestors(parents, *key) for key in parents}
    assert to_multiset(
        find_roots(frame(edges, EDGE_SCHEMA), block_rows)
    ) == to_multiset(
        (tree, node, path[-1], parents[tree, path[-1]], len(path) - 1)
        for (tree, node), path in paths_to_root.items()
    )


def test_finds_ancestors_of_chain_spanning_many_blocks(spark, frame, cramped):
    id_col, length = col("id"), 300_000
    edges_df = (
        spark.range(length)
        .select(id_col * 0, id_col, id_col - 1, id_col)
        .toDF("tree", "node", "parent", "born")
    )
    ancestors_df = find_ancestors(
        edges_df, frame([(0, length - 2)], "tree long, node long"), 40_000
    )
    implied_heads_df = ancestors_df.groupBy(col("node") + col("steps")).count()
    assert to_multiset(implied_heads_df) == to_multiset([(length - 2, length - 1)])


def resolve(parents):
    nodes = list(range(len(parents)))
    columns = [
        pa.array(column, pa.int64()) for column in ([0] * len(nodes), nodes, parents)
    ]
    [block] = fragments.resolve(
        [pa.record_batch(columns, ["tree", "node", "parent"])], 1000
    )
    return block.to_pylist()


@given(st.lists(st.integers(0, 40), min_size=1, max_size=40))
def test_visit_ranges_identify_ancestors_within_block(parent_offsets):
    parents = [
        node - offset if offset else None for node, offset in enumerate(parent_offsets)
    ]
    rows = resolve(parents)
    for row in rows:
        path = get_ancestors(
            {(0, node): parent for node, parent in enumerate(parents)}, 0, row["node"]
        )
        ancestors = [
            other["node"]
            for other in rows
            if other["top"] == row["top"]
            and other["visit"] <= row["visit"] <= other["last_visit"]
        ]
        assert (row["top"], row["depth"], ancestors) == (
            path[-1],
            len(path) - 1,
            sorted(path),
        )


def test_raises_on_cycle():
    with pytest.raises(ValueError, match="loop"):
        resolve([2, 0, 1])
