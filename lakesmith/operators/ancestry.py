"""Ancestor and root lookup in trees of any size and depth.

`links` always has the columns `tree`, `node`, `parent` and `born`. `tree`, `node` and `parent` are
bigints, `node` is unique, and a parent is followed only if it exists as a node of the same tree.
`born` only helps to co-locate related nodes; results never depend on it.

One join per level would take as many jobs as the longest chain has links, and the largest tree
would not fit in a single task. The traversal therefore has two phases:

1. Nodes are range-partitioned by `tree` and `born` and split into blocks of bounded size. Each
   connected component within a block is a *fragment*, which is resolved in memory.
2. Spark joins only the links between fragments. Pointer jumping doubles the distance covered in
   each iteration, so a chain through n fragments takes log2(n) iterations.
"""

from collections.abc import Iterator
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lakesmith.operators import fragments
from lakesmith.operators.joins import lookup_join
from lakesmith.scratch import materialize

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(fragments)

BLOCK_ROWS = 500_000

_NODE_KEY = ["tree", "node"]

# An acyclic chain of bigint ids has fewer than 2**64 links.
_MAX_DOUBLINGS = 64


def find_ancestors(
    links: DataFrame, heads: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each head and its ancestors as `tree`, `node` and `steps` (distance from the head).

    `heads` has `tree` and `node`, with at most one row per tree. A head missing from `links`
    produces no rows.
    """
    nodes = _resolve_fragments(links, block_rows)
    entry_nodes = heads.select(*_NODE_KEY, lit(0).cast("bigint").alias("steps"))
    for jumps in _iter_jump_pointers(nodes, heads):
        next_entry_nodes = entry_nodes.join(jumps, _NODE_KEY).select(
            "tree",
            col("target").alias("node"),
            (col("steps") + col("length")).alias("steps"),
        )
        entry_nodes = materialize(entry_nodes.unionByName(next_entry_nodes))

    # A path enters each fragment once, and includes the entry node's ancestors in that fragment.
    visited_fragments = entry_nodes.join(nodes, _NODE_KEY).select(
        "top",
        col("visit").alias("entry_visit"),
        (col("steps") + col("depth")).alias("steps_to_top"),
    )
    return (
        nodes.join(visited_fragments, "top")
        .filter(col("entry_visit").between(col("visit"), col("last_visit")))
        .select(*_NODE_KEY, (col("steps_to_top") - col("depth")).alias("steps"))
    )


def find_roots(links: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each node's root as `tree`, `node`, `root` and `steps` (distance to the root).

    The root is the node's furthest ancestor in `links`, or the node itself if it has none.
    `root_parent` is the root's dangling parent reference, if any.
    """
    nodes = _resolve_fragments(links, block_rows)
    fragment_roots = nodes.filter(col("depth") == 0)
    frontier = fragment_roots.select(
        "top", *_NODE_KEY, lit(0).cast("bigint").alias("steps")
    )
    for jumps in reversed(list(_iter_jump_pointers(nodes, fragment_roots))):
        frontier = materialize(
            lookup_join(frontier, jumps, _NODE_KEY, "left").select(
                "top",
                "tree",
                coalesce("target", "node").alias("node"),
                (col("steps") + coalesce("length", lit(0))).alias("steps"),
            )
        )

    # Every frontier node is now in the fragment whose `top` is its root.
    root_lookup = nodes.select(
        *_NODE_KEY, "depth", col("top").alias("root"), col("exit").alias("root_parent")
    )
    roots = lookup_join(frontier, root_lookup, _NODE_KEY).select(
        "top",
        "root",
        "root_parent",
        (col("steps") + col("depth")).alias("steps_from_top"),
    )
    return nodes.join(roots, "top").select(
        *_NODE_KEY,
        "root",
        "root_parent",
        (col("depth") + col("steps_from_top")).alias("steps"),
    )


def _resolve_fragments(links: DataFrame, block_rows: int) -> DataFrame:
    sort_keys = ["tree", "born", "node"]
    return materialize(
        links.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("tree", "node", "parent")
        .mapInArrow(partial(fragments.resolve, block_rows=block_rows), fragments.SCHEMA)
    )


def _iter_jump_pointers(
    nodes: DataFrame, start_nodes: DataFrame
) -> Iterator[DataFrame]:
    """Yield jump pointers spanning 1, 2, 4, ... fragments, until none remain.

    Each pointer maps `node` to its ancestor `target`, `length` links away. Pointers are computed
    for `start_nodes` and for entry nodes, which have a child in another fragment.
    """
    exits = nodes.filter((col("depth") == 0) & col("exit").isNotNull())
    entry_nodes = materialize(
        exits.select("tree", col("exit").alias("node"))
        .distinct()
        .join(nodes, _NODE_KEY, "left_semi")
    )
    if entry_nodes.isEmpty():
        return
    exit_jumps = nodes.join(
        entry_nodes.unionByName(start_nodes.select(*_NODE_KEY)), _NODE_KEY, "left_semi"
    ).select(
        *_NODE_KEY, col("exit").alias("target"), (col("depth") + 1).alias("length")
    )
    target_key = ["tree", "target"]
    jumps = materialize(
        lookup_join(exit_jumps, entry_nodes.toDF(*target_key), target_key, "left_semi")
    )
    for _ in range(_MAX_DOUBLINGS):
        if jumps.isEmpty():
            return
        yield jumps
        next_jumps = jumps.select(*_NODE_KEY, "target", "length").toDF(
            *target_key, "beyond", "more"
        )
        jumps = materialize(
            lookup_join(jumps, next_jumps, target_key).select(
                *_NODE_KEY,
                col("beyond").alias("target"),
                (col("length") + col("more")).alias("length"),
            )
        )
    raise ValueError("The parent links form a loop.")
