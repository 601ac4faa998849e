"""Find near-duplicate fingerprints using a byte-level inverted index with count filtering.

Fingerprints within Hamming distance d match in at least 8 - d byte positions. Each fingerprint is
indexed by (position, byte). Shared postings are counted for each pair, and only pairs that reach
this threshold are verified by computing the exact distance.

Two techniques keep posting lists short at any scale. First, prefix filtering: a near-duplicate pair
must match on one of the first d + 1 bytes, so only those lists are shuffled to tasks, which index
the remaining bytes within each list. Second, oversized lists are recursively split on the next
matching byte. A list keyed on 8 - d bytes cannot be split further, but has at most 256^d entries.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64

from lakesmith.llm.arrays import concat_ranges, find_run_starts
from lakesmith.llm.staging import salted_join, write_to_scratch

FINGERPRINT_BYTES = 8
_POSTINGS_PER_BUNDLE = 1 << 15
_MAX_COUNTS_PER_BATCH = 1 << 20


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, max_postings: int = 4096
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint`s into near-duplicate clusters.

    The connected components are the same as for the full set of pairs within `max_distance`.
    Posting lists longer than `max_postings` are split. Each task returns a spanning forest of its
    pairs, so a dense cluster produces no more edges than it has postings.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError("a shared byte is only guaranteed at distances from 0 to 7")
    postings_df = _build_posting_lists(fingerprints_df, max_distance, max_postings)
    num_bundles = max(1, math.ceil(postings_df.count() / _POSTINGS_PER_BUNDLE))

    def build_spanning_forest(bundle: pa.Table) -> pa.Table:
        fingerprints = bundle["fingerprint"].to_numpy()
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _iter_candidate_pairs(bundle):
            distance = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            )
            is_match = distance <= max_distance
            roots = _union_roots(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
        is_non_root = nodes[roots] != nodes
        return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})

    bundled_df = postings_df.withColumn("bundle", pmod("list", lit(num_bundles)))
    return bundled_df.groupBy("bundle").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def _build_posting_lists(
    fingerprints_df: DataFrame, max_distance: int, max_postings: int
) -> DataFrame:
    """Build postings so that every near-duplicate pair shares at least one `list`.

    In that list, the pair also matches on at least `missing` bytes from position `tally_from` on.
    """
    min_matches = FINGERPRINT_BYTES - max_distance
    position, mask = col("position"), col("mask")
    pending_df = fingerprints_df.withColumns(
        {"position": lit(-1), "mask": lit(0).cast("long")}
    )
    completed_dfs = []
    for num_matched in range(1, min_matches + 1):
        next_positions = sequence(position + 1, lit(num_matched - 1 + max_distance))
        postings_df = (
            pending_df.withColumn("position", explode(next_positions))
            .withColumn("mask", mask.bitwiseOR(expr("shiftleft(255L, 8 * position)")))
            .withColumn("list", xxhash64(mask, mask.bitwiseAND(col("fingerprint"))))
        )
        if num_matched == min_matches:
            # All pairs already meet the threshold, so count the list's last key byte to emit them.
            completed_dfs.append(
                postings_df.withColumns({"tally_from": position, "missing": lit(1)})
            )
            break
        oversized_df = write_to_scratch(
            postings_df.groupBy("list").count().filter(col("count") > max_postings)
        )
        within_limit_df, pending_df = (
            salted_join(
                postings_df,
                oversized_df,
                "list",
                how,
                spread_by=["fingerprint"],
                counts=oversized_df,
            )
            for how in ("left_anti", "left_semi")
        )
        count_filter_cols = {
            "tally_from": position + 1,
            "missing": lit(min_matches - num_matched),
        }
        completed_dfs.append(within_limit_df.withColumns(count_filter_cols))
        if oversized_df.isEmpty():
            break
        pending_df = write_to_scratch(pending_df)
    return write_to_scratch(
        reduce(DataFrame.unionByName, completed_dfs).drop("position", "mask")
    )


def _iter_candidate_pairs(bundle: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that share a list and pass the count filter."""
    num_rows = bundle.num_rows
    required_matches = bundle["missing"].to_numpy()
    byte_matrix = (
        bundle["fingerprint"]
        .to_numpy()
        .astype("<i8")
        .view(np.uint8)
        .reshape(num_rows, -1)
    )
    list_ids = np.unique(bundle["list"].to_numpy(), return_inverse=True)[1]
    count_mask = (
        np.arange(FINGERPRINT_BYTES) >= bundle["tally_from"].to_numpy()[:, None]
    )
    row_ids, positions = np.nonzero(count_mask)
    keys = (list_ids[row_ids] * FINGERPRINT_BYTES + positions) * 256 + byte_matrix[
        row_ids, positions
    ]

    # Pair each entry in the sorted index with the subsequent entries that have the same key.
    sort_order = np.argsort(keys, kind="stable")
    sorted_row_ids = row_ids[sort_order]
    ranks = np.argsort(sort_order)
    run_ends = np.append(find_run_starts(keys[sort_order])[1:], len(sort_order))
    pair_counts = run_ends[np.searchsorted(run_ends, ranks, side="right")] - ranks - 1

    # Keep all entries of a row in the same batch so the match counts of its pairs are complete.
    batch_ids = (
        np.cumsum(np.bincount(row_ids, pair_counts, num_rows)).astype(np.int64)
        // _MAX_COUNTS_PER_BATCH
    )
    for entries in np.split(
        np.arange(len(row_ids)), find_run_starts(batch_ids[row_ids])[1:]
    ):
        left = np.repeat(row_ids[entries], pair_counts[entries])
        right = sorted_row_ids[concat_ranges(ranks[entries] + 1, pair_counts[entries])]
        pairs, match_counts = np.unique(left * num_rows + right, return_counts=True)
        yield np.divmod(
            pairs[match_counts >= required_matches[pairs // num_rows]], num_rows
        )


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the node pairs in `a` and `b` and return the updated roots."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
