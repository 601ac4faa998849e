"""Fuzzy line deduplication with MinHash LSH, using only DataFrame operations.

Each distinct line gets a signature of its character shingles, split into bands. Lines that share a
bucket in any band are candidates, and those whose exact Jaccard similarity meets the threshold are
connected by an edge. Only the first occurrence in the corpus is kept from each resulting cluster.

A bucket's full set of pairs is never materialized. Its lines are first compared with one pivot,
which clusters a group of near-duplicates in linear time. Only lines left outside the pivot's cluster
are then compared with the rest, in a join that prunes pairs by an upper bound on their similarity.
No match within a bucket is lost, regardless of bucket size. The join partitions large buckets into a
grid of tiles, replicating each line a bounded number of times. The similarity bound is still
evaluated for each of those pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from lakesmith.llm.components import union_find, attach_roots
from lakesmith.llm.documents import (
    KEY,
    annotate,
    has_word,
    select_with_key,
    text_or_empty,
    with_struct_fields,
)
from lakesmith.llm.minhash import (
    BITMAP_COLUMNS,
    LineSimilarityConfig,
    compute_lsh_buckets,
    compute_bitmaps,
    may_be_similar,
    filter_similar_pairs,
)
from lakesmith.llm.staging import (
    raised_sort_fallback_threshold,
    salted_join,
    write_to_scratch,
    write_to_scratch_and_clean_shuffle,
)
from lakesmith.operators.sizing import rows_per_task

# Checking the similarity bound on this many pairs costs about as much as shuffling and joining a row.
_PAIRS_PER_ROW = 64
# Hot buckets are detected by sampling documents. The sample is sized to contain this many lines
# from a bucket that fills a task, and is capped at this fraction.
_PROBED_LINES, _PROBED_SHARE = 256, 1 / 64
_TILE_KEY = ["bucket", "row", "column"]


def dedup_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Add `kept_text`, with near-duplicate lines removed, and their indices as `removed_lines`.

    Lines are split on line feeds, indexed from 0 and counted in `n_lines`. Matches are clustered
    transitively, and the first line by document key and line index is kept. Lines and shingles are
    identified by 64-bit hashes.

    Blank lines are always kept. Null or empty text counts as one blank line and is returned
    unchanged. A line shorter than a shingle forms a single shingle; long lines are not truncated.
    Duplicate rows count as one document and get the same result, and null ids sort last. Other
    columns pass through, and empty input produces empty output.
    """
    lines = _get_distinct_lines(docs)
    shared_buckets = _filter_shared_buckets(
        compute_lsh_buckets(lines, config), _find_hot_buckets(docs, config)
    )
    buckets_by_line = shared_buckets.groupBy("line").agg(
        collect_list("bucket").alias("buckets")
    )
    # For lines that share no bucket, only the position of the first occurrence is needed.
    candidate_columns = {
        name: when(isnotnull("buckets"), col(name)) for name in ("line", "content")
    }
    with raised_sort_fallback_threshold(docs.sparkSession):
        # A single query reuses the `lines` shuffle, so neither texts nor bands need materializing.
        lines = write_to_scratch_and_clean_shuffle(
            lines.join(buckets_by_line, "line", "left").withColumns(candidate_columns)
        )
    is_candidate = isnotnull("line")
    candidates = lines.filter(is_candidate)
    clustered = attach_roots(
        candidates, "line", _cluster_similar_lines(candidates, config)
    )
    with raised_sort_fallback_threshold(docs.sparkSession):
        retained_by_doc = write_to_scratch(
            clustered.groupBy("root")
            .agg(F.min("first").alias("first"))
            .select("first.*")
            .union(lines.filter(~is_candidate).select("first.*"))
            # A document's lines are scattered here, so partial aggregation would only add overhead.
            .repartition(*KEY)
            .groupBy(*KEY)
            .agg(collect_list("number").alias("numbers"))
        )
    # Use the much smaller line indices as the build side, so the texts are streamed without a sort.
    retained_by_doc = retained_by_doc.hint("shuffle_hash")
    annotated = annotate(
        docs,
        retained_by_doc,
        lambda matched: {"kept_text": _build_result_struct(matched["numbers"])},
    )
    return with_struct_fields(annotated, col("kept_text"))


def _build_result_struct(line_numbers: Column) -> Column:
    """Build a struct of the output columns, keeping blank lines and the lines at `line_numbers`."""

    def filter_lines(lines: Column) -> Column:
        blank_indices = transform(
            lines, lambda line, index: when(~has_word(line), index)
        )
        retained_indices = sort_array(
            concat(array_compact(blank_indices), coalesce(line_numbers, array()))
        )
        return transform(
            array(retained_indices), lambda indices: build_struct(lines, indices)
        )[0]

    def build_struct(lines: Column, retained_indices: Column) -> Column:
        filtered_text = array_join(
            transform(retained_indices, lambda index: lines[index]), "\n"
        )
        is_unchanged = size(retained_indices) == size(lines)
        return struct(
            size(lines).cast("long").alias("n_lines"),
            array_except(sequence(lit(0), size(lines) - 1), retained_indices).alias(
                "removed_lines"
            ),
            when(is_unchanged, col("text")).otherwise(filtered_text).alias("kept_text"),
        )

    # Bind each array to a lambda argument so that it is evaluated once for all three fields.
    return transform(array(split(text_or_empty(), "\n")), filter_lines)[0]


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank `line` with its `content`, `count` and `first` occurrence."""
    return (
        select_with_key(docs, text=text_or_empty())
        .select(*KEY, posexplode(split("text", "\n")).alias("number", "content"))
        .filter(has_word(col("content")))
        .groupBy(xxhash64("content").alias("line"))
        .agg(
            F.min("content").alias("content"),
            count("*").alias("count"),
            F.min(struct(*KEY, "number")).alias("first"),
        )
        # Always true. Prevents column pruning so that all consumers reuse the same shuffle.
        .filter((col("count") > 0) & isnotnull("first"))
    )


def _find_hot_buckets(docs: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Find buckets known to have multiple lines and estimated to fill at least a quarter of a task.

    These only affect partitioning; the output does not depend on which buckets are detected.
    """
    task_rows = rows_per_task(docs.sparkSession)
    sample_fraction = min(_PROBED_SHARE, _PROBED_LINES / task_rows)
    sampled_buckets = compute_lsh_buckets(
        _get_distinct_lines(docs.sample(sample_fraction, seed=0)), config
    )
    counts = sampled_buckets.groupBy("bucket").count()
    return write_to_scratch(
        counts.filter(col("count") > max(1, sample_fraction * task_rows / 4)).select(
            "bucket"
        )
    )


def _filter_shared_buckets(
    line_buckets: DataFrame, hot_buckets: DataFrame
) -> DataFrame:
    """Keep the rows whose `bucket` has more than one `line`, using a single shuffle.

    Lines in `hot_buckets` need not be counted, so they are partitioned by line to avoid skew.
    """
    hot_lookup = broadcast(hot_buckets.withColumn("crowded", col("bucket")))
    is_hot = isnotnull("crowded")
    partition_key = when(is_hot, col("line")).otherwise(col("bucket"))
    return (
        line_buckets.join(hot_lookup, "bucket", "left")
        .select(partition_key.alias("place"), "line", "crowded")
        .withColumn("count", count("*").over(Window.partitionBy("place")))
        .filter(is_hot | (col("count") > 1))
        .select("line", coalesce("crowded", "place").alias("bucket"))
    )


def _cluster_similar_lines(
    candidates: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Cluster similar lines that share one of their `buckets`, and return the union-find roots."""
    # Pivot on the most frequent line, then the shortest, as it is most likely the original.
    pivot_rank = struct(
        (-col("count")).alias("rarity"), length("content").alias("size"), "line"
    )
    ranked = candidates.withColumn("rank", pivot_rank)
    members = write_to_scratch(
        ranked.select(explode("buckets").alias("bucket"), "rank")
    )
    bucket_size = count("*").alias("count")
    pivots = write_to_scratch(
        members.groupBy("bucket").agg(F.min("rank")["line"].alias("pivot"), bucket_size)
    )
    members = _join_on_bucket(members.select("bucket", "rank.line"), pivots, pivots)
    pivot_pairs = write_to_scratch(_deduplicate_pairs(members.select("line", "pivot")))
    roots = union_find(_verify_pairs(pivot_pairs, candidates, config))

    # All pivot pairs have been checked, so a bucket is resolved if its other lines share a cluster.
    members = write_to_scratch(
        attach_roots(members.filter(col("count") > 2), "line", roots)
    )
    is_pivot = col("line") == col("pivot")
    root = col("root")
    pivot_root = F.max(when(is_pivot, root))
    other_root = when(~is_pivot, root)
    unresolved_buckets = write_to_scratch(
        members.groupBy("bucket")
        .agg(
            when(F.min(other_root) < F.max(other_root), pivot_root).alias("pivot_root")
        )
        .dropna()
    )
    if unresolved_buckets.isEmpty():
        return roots
    members = _join_on_bucket(members.filter(~is_pivot), unresolved_buckets, pivots)
    candidates = write_to_scratch(
        candidates.select("line", "content").join(members, "line", "left_semi")
    )
    with_bitmaps = write_to_scratch(
        members.join(compute_bitmaps(candidates, config), "line")
    )
    pairs = _deduplicate_pairs(_find_cross_cluster_candidates(with_bitmaps, config))
    pairs = write_to_scratch(pairs.join(pivot_pairs, ["a", "b"], "left_anti"))
    return union_find(_verify_pairs(pairs, candidates, config), roots)


def _find_cross_cluster_candidates(
    members: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Find line pairs that share a bucket, span different clusters and pass the similarity bound."""
    root = col("root")
    pivot_root = col("pivot_root")
    other = col("other")
    unmatched_lines = members.filter(root != pivot_root)
    grids = broadcast(_plan_tile_grids(unmatched_lines))
    tiled_unmatched = _assign_tiles(unmatched_lines, grids, "column", "row").select(
        *_TILE_KEY, struct("line", "root", "size", *BITMAP_COLUMNS).alias("other")
    )
    # Emit each pair once: the left side is in the pivot's cluster, or else has the smaller root.
    is_canonical_order = (root == pivot_root) | (root < other["root"])
    pairs = _assign_tiles(members, grids, "row", "column").join(
        tiled_unmatched, _TILE_KEY
    )
    return pairs.filter(is_canonical_order & may_be_similar(other, config)).select(
        "line", "other.line"
    )


def _plan_tile_grids(unmatched_lines: DataFrame) -> DataFrame:
    """Compute the tile grid (`rows` by `columns`) of each `bucket` with too many pairs for one task.

    A bucket's lines are partitioned across grid rows, and its `unmatched_lines` (those outside the
    pivot's cluster) across grid columns, in the shape that minimizes replication. More tiles than
    shuffle partitions would add no parallelism, so the replica count is at most a small multiple of
    the bucket size times the square root of the partition count.
    """
    spark = unmatched_lines.sparkSession
    num_lines = F.max("count")
    num_unmatched = count("*")
    num_tasks = ceil(
        (num_lines + num_lines * num_unmatched / _PAIRS_PER_ROW) / rows_per_task(spark)
    )
    num_tiles = least(
        num_tasks, lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    num_columns = greatest(
        F.round(sqrt(num_tiles * num_unmatched / num_lines)).cast("long"), lit(1)
    )
    return (
        unmatched_lines.groupBy("bucket")
        .agg(ceil(num_tiles / num_columns).alias("rows"), num_columns.alias("columns"))
        .filter(col("rows") * col("columns") > 1)
    )


def _assign_tiles(
    lines: DataFrame, grids: DataFrame, partition_axis: str, replication_axis: str
) -> DataFrame:
    """Hash-partition `lines` along `partition_axis` and replicate them along `replication_axis`."""
    num_partitions, num_replicas = (
        coalesce(f"{axis}s", lit(1)) for axis in (partition_axis, replication_axis)
    )
    return (
        lines.join(grids, "bucket", "left")
        .withColumn(partition_axis, pmod(xxhash64("line"), num_partitions))
        .withColumn(replication_axis, explode(sequence(lit(0), num_replicas - 1)))
    )


def _join_on_bucket(
    lines: DataFrame, lookup: DataFrame, counts: DataFrame
) -> DataFrame:
    return salted_join(lines, lookup, "bucket", spread_by=["line"], counts=counts)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and duplicates, ordering each pair so that `a` > `b`."""
    non_self_pairs = pairs.toDF("a", "b").filter(col("a") != col("b"))
    return non_self_pairs.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Filter the materialized `pairs` (`a`, `b`) to those that meet the Jaccard threshold."""
    endpoints = pairs.withColumn("line", explode(array("a", "b")))
    texts = lines.select("line", "content")
    return filter_similar_pairs(
        salted_join(endpoints, texts, "line", spread_by=["a", "b"]), config
    )
