"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before the search, so any number of exact duplicates takes a single
index entry. `byte_index` finds the edges between distinct fingerprints.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct

from lakesmith.llm.byte_index import find_near_duplicate_edges
from lakesmith.llm.components import union_find, attach_roots
from lakesmith.llm.documents import KEY, annotate, select_with_key, text_or_empty
from lakesmith.llm.staging import limit_arrow_batches, salted_join, write_to_scratch

SHINGLE_SEED = 42
_HASHES_PER_BATCH = 1 << 16


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    max_postings: int = 4096
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `fingerprint`, `component_id` and `is_first`.

    Fingerprints within Hamming distance `max_distance` share an edge. `component_id` is the
    smallest id in the connected component, and `is_first` marks its first document. `max_postings`
    only affects how the work is partitioned; see `find_near_duplicate_edges`.

    A text shorter than a shingle is treated as one shingle. A null text or one without words has
    fingerprint 0 and is clustered normally. Tied bits are 0. Duplicate rows get the same result.
    Null ids sort last, so `component_id` is null only if the cluster has no other ids. Empty input
    produces empty output. The document key is also returned; other columns are dropped.
    """
    limit_arrow_batches(docs.sparkSession)
    fingerprinted = write_to_scratch(
        select_with_key(
            docs,
            doc_id=col("doc_id"),
            fingerprint=fingerprint(text_or_empty(), shingle_words),
        )
    )
    document_key = struct(*KEY, "doc_id")
    fingerprints = write_to_scratch(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(document_key).alias("first"), count("*").alias("count")
        )
    )
    roots = union_find(
        find_near_duplicate_edges(
            fingerprints.select("fingerprint"), max_distance, max_postings
        )
    )
    with_roots = write_to_scratch(attach_roots(fingerprints, "fingerprint", roots))
    clusters = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    representatives = salted_join(
        with_roots.drop("first"), clusters, "root", spread_by=["fingerprint"]
    )
    return salted_join(
        fingerprinted,
        representatives,
        "fingerprint",
        spread_by=KEY,
        counts=fingerprints,
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (document_key == col("first")).alias("is_first"),
        *KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the first row of each `cluster_by_simhash` cluster, with all its columns."""
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    representatives = clusters.filter("is_first").select(*KEY).distinct()
    return annotate(
        docs, write_to_scratch(representatives), lambda _: {}, "left_semi", once=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, words are joined by one space, and every shingle occurrence counts.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
