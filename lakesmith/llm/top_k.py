"""Exact top-k inner product search with coarse-to-fine pruning on segment statistics.

When two vectors are split into the same segments, their squared distance is at least the sum, over
segments, of length * ((difference of means)^2 + (difference of standard deviations)^2) (Hwang, Han
and Ahn, 2012). That is the squared distance between two low-dimensional summaries, and finer
segments tighten the bound. Since 2 q.x = |q|^2 + |x|^2 - distance^2, a lower bound on the distance
gives an upper bound on the score.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from lakesmith.llm.staging import write_to_scratch
from lakesmith.operators.ordered import get_top_n_per_group

_SEGMENT_GROWTH = 4
_QUERIES_PER_BATCH = 16
# The bounds are floating point, so they are relaxed by far more than their rounding error.
_BOUND_TOLERANCE = 1e-9
_HIT_COLUMNS = ("query_id", "query_tag", "vec_id", "score")


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `embedding`, with each component x quantized to floor(scale * x).

    Vectors that are null or contain a null, infinite or NaN component are dropped.
    """
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(is_finite).select("vec_id", quantized.alias("embedding"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `embedding`. They are partitioned into blocks of
    about `block_values` components, and a task holds one block of each. Ties are broken by id.

    Candidates with the query's own id are skipped. Rows with a null id, vector or component are
    dropped, and shorter vectors are zero-padded. Duplicate candidates are ranked separately, while
    duplicate queries are searched once per distinct vector. Other columns are ignored, and empty
    input returns no rows. Raises an error if norms are so large that a score could overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_query_blocks = _assign_blocks(queries, block_values)
    candidates, num_candidate_blocks = _assign_blocks(candidates, block_values)
    # At most k copies of a row can be in the top k.
    copies = explode(sequence(lit(1), least("count", lit(k))))
    tile_keys = ["query_block", "candidate_block"]
    queries = queries.withColumn(tile_keys[1], _explode_block_ids(num_candidate_blocks))
    queries = queries.withColumnRenamed("block", tile_keys[0])
    candidates = (
        candidates.withColumn("copy", copies)
        .withColumnRenamed("block", tile_keys[1])
        .withColumn(tile_keys[0], _explode_block_ids(num_query_blocks))
    )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return search_tile(query_rows, candidate_rows, k)

    schema = ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    hits = (
        queries.groupBy(*tile_keys)
        .cogroup(candidates.groupBy(*tile_keys))
        .applyInArrow(search, schema)
    )
    top_hits = get_top_n_per_group(
        hits, ["query_id", "query_tag"], [desc("score"), "vec_id"], k
    )
    return top_hits.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def compute_segment_summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute vector summaries for 1, 4, 16, ... segments of at least two components each.

    A summary holds each segment's mean and standard deviation, scaled by the square root of the
    segment's length.
    """
    dim = vectors.shape[1]
    summaries = []
    num_segments = 1
    while num_segments == 1 or 2 * num_segments <= dim:
        starts = np.arange(num_segments) * dim // num_segments
        lengths = np.diff(starts, append=dim)
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        sum_sq_dev = np.add.reduceat(
            (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
        )
        summaries.append(np.hstack([means * np.sqrt(lengths), np.sqrt(sum_sq_dev)]))
        num_segments *= _SEGMENT_GROWTH
    return summaries


def _assign_blocks(vectors: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with `count`, `tag` and `block`, and the number of blocks."""
    distinct = write_to_scratch(
        vectors.filter(col("vec_id").isNotNull() & forall("embedding", isnotnull))
        .select(col("vec_id").cast("long"), col("embedding").cast("array<long>"))
        .groupBy("vec_id", "embedding")
        .count()
        .withColumn("tag", xxhash64("vec_id", "embedding"))
    )
    num_rows, max_dim = distinct.agg(count("*"), F.max(size("embedding"))).first()
    num_blocks = max(1, math.ceil(num_rows * (max_dim or 1) / block_values))
    return distinct.withColumn("block", pmod("tag", lit(num_blocks))), num_blocks


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))


class _VectorBlock:
    """A zero-padded matrix of vectors, with their squared norms and segment summaries."""

    def __init__(self, rows: pa.Table, dim: int):
        embeddings = rows["embedding"].combine_chunks()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(embeddings), dim), np.int64)
        has_value = np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]
        self.vectors[has_value] = embeddings.flatten().to_numpy()
        self.floats = self.vectors.astype(np.float64)
        self.norms = (self.floats**2).sum(axis=1)
        self.summaries = compute_segment_summaries(self.floats)


def search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    """Return the top `k` hits in one candidate block for each query in one query block."""
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if query_rows.num_rows and candidate_rows.num_rows:
        tables = (query_rows, candidate_rows)
        lengths = (
            rows["embedding"].combine_chunks().value_lengths().to_numpy()
            for rows in tables
        )
        dim = max(1, *map(max, lengths))
        queries = _VectorBlock(query_rows, dim)
        candidates = _VectorBlock(candidate_rows, dim)
        tags = query_rows["tag"].to_numpy()
        for start in range(0, len(tags), _QUERIES_PER_BATCH):
            batch_indices = np.arange(start, min(start + _QUERIES_PER_BATCH, len(tags)))
            query_idx, vec_id, score = _find_top_hits(
                queries, batch_indices, candidates, k
            )
            hits.append(
                np.stack([queries.ids[query_idx], tags[query_idx], vec_id, score])
            )
    return pa.table(dict(zip(_HIT_COLUMNS, np.hstack(hits))))


def _find_top_hits(
    queries: _VectorBlock, chosen: np.ndarray, candidates: _VectorBlock, k: int
) -> tuple:
    """Return the query row indices, candidate ids and scores of the `chosen` queries' top hits.

    At each resolution the candidates with the highest upper bounds are scored exactly, which raises
    the pruning threshold. A candidate is pruned once its bound is below every query's threshold.
    """
    remaining = np.arange(len(candidates.ids))
    is_active = queries.ids[chosen, None] != candidates.ids
    threshold = np.full((len(chosen), 1), -np.inf)
    for query_summary, summary in zip(queries.summaries, candidates.summaries):
        # A summary has the same norm as its vector, so the vector norms can be reused.
        norms = queries.norms[chosen, None] + candidates.norms[remaining]
        min_sq_dist = (
            norms * (1 - _BOUND_TOLERANCE)
            - 2 * query_summary[chosen] @ summary[remaining].T
        )
        upper_bound = np.where(is_active, (norms - min_sq_dist) / 2, -np.inf)
        if len(remaining) > k:
            shortlist = np.unique(np.argpartition(upper_bound, -k, axis=1)[:, -k:])
            scores = _scores(queries, chosen, candidates, remaining[shortlist])
            sorted_scores = np.sort(
                np.where(is_active[:, shortlist], scores, -np.inf), axis=1
            )
            threshold = np.maximum(threshold, sorted_scores[:, [-k]])
        is_active &= upper_bound >= threshold
        keep_mask = is_active.any(axis=0)
        remaining = remaining[keep_mask]
        is_active = is_active[:, keep_mask]

    scores = _scores(queries, chosen, candidates, remaining)
    query_idx, candidate_idx = np.nonzero(is_active & (scores >= threshold))
    vec_id = candidates.ids[remaining[candidate_idx]]
    score = scores[query_idx, candidate_idx]
    order = np.lexsort((vec_id, -score, query_idx))
    top_idx = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return chosen[query_idx[top_idx]], vec_id[top_idx], score[top_idx]


def _scores(
    queries: _VectorBlock,
    chosen: np.ndarray,
    candidates: _VectorBlock,
    rows: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products, using floating point when it causes no rounding."""
    score_bound = math.sqrt(
        queries.norms[chosen].max() * candidates.norms[rows].max(initial=0)
    )
    if score_bound < 2**52:
        return (queries.floats[chosen] @ candidates.floats[rows].T).astype(np.int64)
    if score_bound < 2**62:
        return queries.vectors[chosen] @ candidates.vectors[rows].T
    raise OverflowError(
        "the vectors are too long for 64-bit scores; use a smaller scale"
    )
