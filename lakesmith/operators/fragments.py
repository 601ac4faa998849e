"""The in-memory step of `ancestry`: resolve parent links within a single block of rows.

This module is serialized to the executors with the task, so it must not import from the package.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# `top` is the node's local root in the block, `depth` its distance, and `exit` that root's parent.
# `visit` is the DFS preorder index within a fragment; a node's subtree ends at its `last_visit`.
COLUMNS = ("tree", "node", "top", "exit", "depth", "visit", "last_visit")
SCHEMA = ", ".join(f"{name} bigint" for name in COLUMNS)


def resolve(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position of each (`tree`, `node`, `parent`) row in its fragment, block by block."""
    for block in _iter_blocks(batches, block_rows):
        tree, node, parent = (column.combine_chunks() for column in block.columns)
        parent_idx = _find_parent_indices(tree, node, parent)
        root_idx, depth, size = _resolve_local_roots(
            parent_idx, np.ones_like(parent_idx)
        )
        _, preorder, _ = _resolve_local_roots(
            parent_idx, 1 + _sum_preceding_sibling_sizes(parent_idx, size)
        )
        arrays = [
            tree,
            node,
            node.take(root_idx),
            parent.take(root_idx),
            depth,
            preorder,
            preorder + size - 1,
        ]
        yield pa.record_batch(arrays, names=COLUMNS)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        while buffered_rows >= block_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, block_rows)
            buffer = table.slice(block_rows).to_batches()
            buffered_rows = buffered_rows - block_rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _find_parent_indices(
    tree: pa.Array, node: pa.Array, parent: pa.Array
) -> np.ndarray:
    """Return the index of each node's parent, or -1 if it has no parent in the block."""
    trees = tree.to_numpy()
    nodes = node.to_numpy()
    parents = parent.fill_null(0).to_numpy()
    sort_order = np.argsort(nodes)
    candidate_idx = sort_order[
        np.searchsorted(nodes[sort_order], parents).clip(max=len(nodes) - 1)
    ]
    is_parent = (nodes[candidate_idx] == parents) & (trees[candidate_idx] == trees)
    return np.where(
        is_parent & parent.is_valid().to_numpy(zero_copy_only=False), candidate_idx, -1
    )


def _resolve_local_roots(
    parent_idx: np.ndarray, edge_weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each node's root index, path weight to root, and subtree size by pointer jumping."""
    root_idx = np.where(parent_idx < 0, np.arange(len(parent_idx)), parent_idx)
    path_weight = np.where(parent_idx < 0, 0, edge_weight)
    subtree_size = np.ones_like(parent_idx)
    jump_idx = parent_idx.copy()
    for _ in range(len(parent_idx).bit_length() + 1):
        active_idx = np.flatnonzero(jump_idx >= 0)
        if not len(active_idx):
            return root_idx, path_weight, subtree_size
        ancestor_idx = jump_idx[active_idx]
        np.add.at(subtree_size, ancestor_idx, subtree_size[active_idx])
        path_weight[active_idx] += path_weight[ancestor_idx]
        root_idx[active_idx] = root_idx[ancestor_idx]
        jump_idx[active_idx] = jump_idx[ancestor_idx]
    raise ValueError("The parent links form a loop.")


def _sum_preceding_sibling_sizes(
    parent_idx: np.ndarray, size: np.ndarray
) -> np.ndarray:
    sort_order = np.argsort(parent_idx)
    sorted_parents = parent_idx[sort_order]
    sorted_sizes = size[sort_order]
    prefix_sums = np.cumsum(sorted_sizes) - sorted_sizes
    offsets = np.empty_like(size)
    offsets[sort_order] = (
        prefix_sums - prefix_sums[np.searchsorted(sorted_parents, sorted_parents)]
    )
    return offsets
