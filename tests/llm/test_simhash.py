"""Tests for SimHash clustering, its byte index, and union-find."""

import random

import pytest
from pyspark.sql.functions import col

from lakesmith.llm import queries
from lakesmith.llm.byte_index import find_near_duplicate_edges
from lakesmith.llm.components import union_find
from lakesmith.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.llm.brute_force import find_component_roots, simhash
from tests.llm.corpora import (
    documents,
    sort_distinct_documents,
    key_of,
    odd_corpus,
    collect_and_check_passthrough,
    load_sample_corpus,
)
from tests.support import to_multiset, data_dir


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def compute_simhash_groups(rows) -> dict:
    """Map each document to its fingerprint and the first document in its cluster."""
    sorted_docs = sort_distinct_documents(rows)
    fingerprints = [simhash(text) for _, text in sorted_docs]
    roots = find_component_roots(fingerprints, within_hamming_distance(3))
    return {
        doc: (fingerprint, sorted_docs[root])
        for doc, fingerprint, root in zip(sorted_docs, fingerprints, roots)
    }


def test_query_matches_brute_force(spark):
    clusters = compute_simhash_groups(load_sample_corpus()).items()
    expected = [
        (doc[0], f"{fingerprint:016x}", root[0])
        for doc, (fingerprint, root) in clusters
    ]
    assert to_multiset(
        queries.simhash_near_dedup(spark, data_dir("sf0.001"))
    ) == to_multiset(expected)


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    rows = odd_corpus()
    docs_df = documents(spark, rows)
    clusters = compute_simhash_groups(rows)
    expected = [(doc_id, *clusters[doc_id, text or ""]) for doc_id, text, _ in rows]
    actual = cluster_by_simhash(docs_df).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(
        (doc_id, fingerprint, root[0]) for doc_id, fingerprint, root in expected
    )
    deduplicated = collect_and_check_passthrough(drop_near_duplicates(docs_df))
    assert to_multiset(map(key_of, deduplicated)) == to_multiset(
        {root for _, root in clusters.values()}
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("distance", "max_postings"), [(3, 4096), (3, 3), (6, 40)])
def test_index_components_match_all_pairs_comparison(frame, distance, max_postings):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    for _ in range(400):
        bits_to_flip = rng.sample(range(64), rng.randint(distance - 1, distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = sorted({value - 2**64 * (value >> 63) for value in values})
    fingerprints_df = frame([(value,) for value in fingerprints], "fingerprint long")
    edges = set(
        map(
            frozenset,
            find_near_duplicate_edges(
                fingerprints_df, distance, max_postings
            ).collect(),
        )
    )
    assert find_component_roots(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == (find_component_roots(fingerprints, within_hamming_distance(distance)))


def test_index_rejects_distance_too_large_to_guarantee_shared_byte(frame):
    with pytest.raises(ValueError, match="0 to 7"):
        find_near_duplicate_edges(frame([], "fingerprint long"), 8)


def test_union_find_resolves_long_chains_and_resumes_from_existing_roots(frame):
    chain = random.Random(1).sample(range(-150, 150), 300)
    star_edges = [(2000, leaf) for leaf in range(1000, 1100)]
    edges_df = frame(
        [*zip(chain, chain[1:]), *star_edges, *star_edges, (5000, 5000)],
        "a long, b long",
    )
    in_first_batch = col("b") % 7 != 0
    roots_df = union_find(
        edges_df.filter(~in_first_batch), union_find(edges_df.filter(in_first_batch))
    )
    expected = [(node, -150) for node in range(-149, 150)]
    assert to_multiset(roots_df) == to_multiset(
        expected + [(node, 1000) for node in (*range(1001, 1100), 2000)]
    )
