"""Partition the search for duplicate windows into small, independent shards with no false negatives.

A corpus-wide suffix index does not fit in memory, and comparing its partitions pairwise is
quadratic. All occurrences of a window share a seed, so the search is partitioned by seed instead:

1. Deduplicate identical texts, keeping the first document; the others are full duplicates.
2. Count seeds across all texts. A window with a unique seed cannot be a duplicate.
3. Extract each run of windows with a repeated seed as a *passage*.
4. Hash-partition the passages into *shards* by seed and deduplicate, keeping first occurrences.
   These form the *reference*. A window's first occurrence is then in the shard of its seed.

A *light* shard is deduplicated by the task that searches it, so its passages are shuffled only
once. A *heavy* shard has too many occurrences for that and is deduplicated by a prior aggregation.

Hashes are used only for partitioning, never to decide whether text is equal.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from lakesmith.llm.arrays import is_run_start
from lakesmith.llm.documents import (
    KEY,
    annotate,
    select_with_key,
    text_or_empty,
    with_struct_fields,
)
from lakesmith.llm.staging import (
    limit_arrow_batches,
    salted_join,
    write_to_scratch,
    write_to_scratch_and_clean_shuffle,
)
from lakesmith.llm.windows import SlidingWindows
from lakesmith.operators.joins import lookup_join
from lakesmith.operators.sizing import (
    estimate_partition_count,
    rows_per_task,
    get_conf_bytes,
)

# A shard is heavy above this multiple of its target size, which requires a very frequent seed. It
# is flagged `is_crowded` if it is still oversized after its passages are deduplicated.
OVERSIZED_SHARD_FACTOR = 4

# Duplicate ranges in a table of passages: row indices, and begin and end offsets in units.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

# A corpus has at most one seed per byte. This many values per byte keeps collisions rare (they only
# add passages that match nothing), while a seed's unused bits compress away in shuffles.
_SEED_VALUES_PER_BYTE = 16

_END_OF_TEXT = 2**62
_SEARCH_COLUMNS = ["shard", "seed", "size", "content", *KEY, "starts"]
_MATCH_SCHEMA = "doc long, variant long, starts array<int>, begin long, end long"
_SPAN_TYPE = pa.struct([("begin", pa.int64()), ("end", pa.int64())])


@dataclass(frozen=True)
class Passages:
    """The sharded candidate passages of a corpus.

    Attributes:
        within_documents: Whether an earlier occurrence in the same document also makes a window a
            duplicate. An occurrence in an earlier document always does.
        occurrences: Each passage's `shard`, `content`, `size` in units, and `starts` offsets, by
            document key.
        light: The occurrences in light shards.
        heavy: The occurrences in heavy shards.
        merged: The deduplicated passages (the reference) of the heavy shards.
        shards: Per-shard statistics: `occurrences`, the `count` and `bytes` of its passages in
            `light` or `merged`, and `is_crowded`.
        copies: Keys of the documents whose entire text duplicates an earlier document.
    """

    windows: SlidingWindows
    within_documents: bool
    occurrences: DataFrame
    light: DataFrame
    heavy: DataFrame
    merged: DataFrame
    shards: DataFrame
    copies: DataFrame

    @property
    def reference(self) -> DataFrame:
        """The first occurrence of each distinct passage."""
        return _deduplicate_passages(self.light).unionByName(self.merged)

    def in_shards(self, condition: Column) -> "Passages":
        """Filter to the shards that satisfy `condition`, a predicate on the `shard` column."""
        tables = ("occurrences", "light", "heavy", "merged", "shards")
        return replace(
            self, **{name: getattr(self, name).filter(condition) for name in tables}
        )

    def repeats_by_shard(self, search_fn: Callable[[pa.Table], Matches]) -> DataFrame:
        """Find duplicate spans by applying `search_fn` to each shard's position-sorted reference."""

        def search_shard(shard: pa.Table) -> pa.Table:
            shard = shard.append_column("start", pc.list_element(shard["starts"], 0))
            shard = shard.sort_by([(name, "ascending") for name in (*KEY, "start")])
            contents = shard["content"].combine_chunks()
            is_first = pc.index_in(contents, contents).to_numpy() == np.arange(
                len(contents)
            )
            duplicate_rows = np.flatnonzero(~is_first)
            sizes = shard["size"].to_numpy()
            full_matches = _build_match_table(
                shard,
                (duplicate_rows, np.zeros_like(duplicate_rows), sizes[duplicate_rows]),
            )

            # A passage whose seed no other passage shares can only match its exact duplicates.
            shard = shard.filter(is_first)
            seeds = np.unique_all(shard["seed"].to_numpy())
            shard = shard.filter(seeds.counts[seeds.inverse_indices] > 1)
            search_matches = _build_match_table(
                shard, search_fn(shard) if shard.num_rows else ([], [], [])
            )
            return pa.concat_tables([full_matches, search_matches])

        oversized_shards = self.shards.filter("is_crowded").select("shard", "count")
        regular, oversized = (
            salted_join(
                self.merged,
                oversized_shards,
                "shard",
                how,
                spread_by=KEY,
                counts=oversized_shards,
            )
            for how in ("left_anti", "left_semi")
        )
        if oversized_shards.isEmpty():
            regular = self.merged
            oversized = self.merged.limit(0)
        candidates = self.light.select(_SEARCH_COLUMNS).union(
            regular.select(_SEARCH_COLUMNS)
        )
        by_shard = self._in_enough_tasks(candidates).groupBy("shard")
        matches = write_to_scratch_and_clean_shuffle(
            by_shard.applyInArrow(search_shard, _MATCH_SCHEMA)
        )
        # Use a sort-merge join: `merged` grows with the corpus and is much larger than on disk.
        duplicates = self.heavy.join(
            self.merged.hint("merge"), [*KEY, "start"], "left_anti"
        )
        return _to_document_spans(
            matches.unionByName(_to_full_matches(duplicates))
        ).union(self._repeats_by_window(oversized))

    def repeats_in_place(self, search_fn: Callable[[pa.Table], Matches]) -> DataFrame:
        """Find duplicate spans by applying `search_fn` to arbitrary batches of occurrences."""

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.table, batches):
                yield from _build_match_table(batch, search_fn(batch)).to_batches()

        return _to_document_spans(
            self.occurrences.mapInArrow(search_batches, _MATCH_SCHEMA)
        )

    def remove(self, docs: DataFrame, spans: DataFrame, into: str) -> DataFrame:
        """Add the remaining bytes as `into`, the maximal `removed_spans`, and `n_removed` in units."""
        spans = spans.union(self.copies.select(*KEY, lit(0), lit(_END_OF_TEXT)))
        if self.within_documents:
            duplicate_starts = F.slice("starts", 2, F.size("starts"))
            spans = spans.union(
                _to_document_spans(
                    _to_full_matches(
                        self.occurrences.withColumn("starts", duplicate_starts)
                    )
                )
            )
        spans_by_document = write_to_scratch_and_clean_shuffle(_merge_spans(spans))
        remove_spans_udf = _make_span_removal_udf(self.windows, into)
        annotated = annotate(
            docs, spans_by_document, lambda matched: {"removed_spans": matched["spans"]}
        )
        return with_struct_fields(
            annotated, remove_spans_udf(text_or_empty().cast("binary"), "removed_spans")
        )

    def _in_enough_tasks(self, passages: DataFrame) -> DataFrame:
        """Repartition by shard if the session's partition count would produce oversized tasks."""
        spark = passages.sparkSession
        task_bytes = get_conf_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        estimated_tasks = (
            F.sum("count") / rows_per_task(spark) + F.sum("bytes") / task_bytes
        )
        num_tasks = self.shards.agg(least(ceil(estimated_tasks), count("*"))).first()[0]
        if num_tasks > estimate_partition_count(spark, num_tasks):
            return passages.repartition(num_tasks, "shard")
        return passages

    def _repeats_by_window(self, reference: DataFrame) -> DataFrame:
        """Find duplicate spans by grouping on each distinct window; used for `is_crowded` shards."""
        size, offset = self.windows.size, col("offset")
        num_partitions = int(
            reference.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        windows = (
            # Repartition first: the input has few files, and exploding it multiplies its size.
            reference.repartition(num_partitions, *KEY, "start")
            .withColumn("offset", explode(sequence(lit(0), col("size") - size)))
            .withColumn("window", self.windows.window_at(col("content"), offset))
            .withColumn("start", explode("starts"))
            .select("window", *KEY, (col("start") + offset).cast("long").alias("begin"))
        )
        position_columns = [*KEY, "begin"] if self.within_documents else KEY
        first_occurrences = windows.groupBy("window").agg(
            F.min(struct(*position_columns)).alias("first")
        )
        duplicates = windows.join(
            first_occurrences.select("window", "first.*"),
            ["window", *position_columns],
            "left_anti",
        )
        return duplicates.select(*KEY, "begin", (col("begin") + size).alias("end"))


def find_passages(
    docs: DataFrame,
    windows: SlidingWindows,
    *,
    within_documents: bool,
    shard_bytes: int,
) -> Passages:
    """Extract candidate duplicate passages and partition them into shards of about `shard_bytes`."""
    limit_arrow_batches(docs.sparkSession)
    all_texts = select_with_key(docs, text=text_or_empty().cast("binary"))
    texts = all_texts.groupBy("variant", "text").agg(F.min("doc").alias("doc"))
    texts = write_to_scratch_and_clean_shuffle(
        texts.withColumn("bytes", length("text"))
    )
    windows = replace(
        windows, seed_range=_SEED_VALUES_PER_BYTE * _total_bytes(texts) + 1
    )
    copies = all_texts.select(*KEY).join(texts, KEY, "left_anti").distinct()
    candidates = texts.join(
        _find_repeated_seeds(texts, windows, within_documents), "variant"
    )
    occurrences = write_to_scratch_and_clean_shuffle(
        _extract_passages(candidates, windows).withColumn("bytes", length("content"))
    )
    shard_count = math.ceil(_total_bytes(occurrences) / shard_bytes)
    occurrences = occurrences.withColumns(
        {"shard": pmod(xxhash64("seed"), lit(shard_count)), "start": col("starts")[0]}
    )
    is_oversized = col("bytes") > OVERSIZED_SHARD_FACTOR * shard_bytes
    shard_sizes = write_to_scratch(
        _compute_shard_sizes(occurrences.withColumn("occurrences", lit(1)))
    )
    light, heavy = _split_by_shards(occurrences, shard_sizes.filter(is_oversized))
    heavy = write_to_scratch_and_clean_shuffle(heavy)
    merged = write_to_scratch_and_clean_shuffle(_deduplicate_passages(heavy))
    shards = shard_sizes.filter(~is_oversized).unionByName(_compute_shard_sizes(merged))
    shards = write_to_scratch(shards.withColumn("is_crowded", is_oversized))
    return Passages(
        windows, within_documents, occurrences, light, heavy, merged, shards, copies
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct passage, with its `occurrences` count."""
    first = F.min(struct(*KEY, "starts")).alias("first")
    return (
        passages.groupBy("shard", "seed", "size", "content")
        .agg(first, count("*").alias("occurrences"))
        .select("shard", "seed", "size", "content", "first.*", "occurrences")
        .withColumns({"bytes": length("content"), "start": col("starts")[0]})
    )


def _total_bytes(df: DataFrame) -> int:
    return df.agg(F.sum("bytes")).first()[0] or 1


def _compute_shard_sizes(passages: DataFrame) -> DataFrame:
    return passages.groupBy("shard").agg(
        F.sum("bytes").alias("bytes"),
        count("*").alias("count"),
        F.sum("occurrences").alias("occurrences"),
    )


def _split_by_shards(
    passages: DataFrame, shards: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `passages` into those outside `shards` and those inside, in that order."""
    if shards.isEmpty():
        return passages, passages.limit(0)
    # Materialize the list so Spark has accurate size statistics when deciding to broadcast it.
    shards = write_to_scratch(shards.select("shard").hint("rebalance"))
    return tuple(
        lookup_join(passages, shards, "shard", how)
        for how in ("left_anti", "left_semi")
    )


def _find_repeated_seeds(
    texts: DataFrame, windows: SlidingWindows, within_documents: bool
) -> DataFrame:
    """Return the `seeds` of each text `variant` that occur more than once in the corpus.

    Computing the seeds twice is cheaper than materializing them. Texts whose hashes collide also
    get each other's seeds, which only adds passages that match nothing.
    """

    @arrow_udf("array<long>")
    def compute_seeds_udf(batch: pa.Array) -> pa.Array:
        seeds = [windows.seed_runs(windows.units(text.as_py()))[1] for text in batch]
        if not within_documents:
            seeds = [
                text_seeds[is_run_start(text_seeds)]
                for text_seeds in map(np.sort, seeds)
            ]
        return pa.array(seeds, pa.list_(pa.int64()))

    seeds = texts.select("variant", explode(compute_seeds_udf("text")).alias("seed"))
    repeated_seeds = write_to_scratch_and_clean_shuffle(
        seeds.groupBy("seed").count().filter(col("count") > 1)
    )
    text_key = ["variant"]
    matched = salted_join(
        seeds,
        repeated_seeds,
        "seed",
        "left_semi",
        spread_by=text_key,
        counts=repeated_seeds,
    )
    return write_to_scratch_and_clean_shuffle(
        matched.groupBy(text_key).agg(collect_set("seed").alias("seeds"))
    )


def _extract_passages(candidates: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Return one row per distinct passage in each document, with all its offsets in `starts`."""
    field_types = {"seed": pa.int64(), "size": pa.int32(), "content": pa.binary()}
    passage_type = pa.struct([*field_types.items(), ("starts", pa.list_(pa.int32()))])

    def extract_from_text(text: bytes, repeated_seeds: np.ndarray) -> list[tuple]:
        units = windows.units(text)
        starts, seeds = windows.seed_runs(units)
        ends = np.append(starts[1:] + windows.size - 1, len(units))
        is_repeated = (
            repeated_seeds.take(repeated_seeds.searchsorted(seeds), mode="clip")
            == seeds
        )
        starts_by_passage = defaultdict(list)
        for seed, start, end in zip(
            *(values[is_repeated].tolist() for values in (seeds, starts, ends))
        ):
            starts_by_passage[
                seed, end - start, windows.joined(units[start:end])
            ].append(start)
        return [
            (*key, passage_starts) for key, passage_starts in starts_by_passage.items()
        ]

    @arrow_udf(
        "array<struct<seed: long, size: int, content: binary, starts: array<int>>>"
    )
    def extract_udf(texts: pa.Array, repeated_seeds: pa.Array) -> pa.Array:
        passage_arrays = (
            pa.array(
                [extract_from_text(text.as_py(), np.sort(seeds.values))],
                pa.list_(passage_type),
            )
            for text, seeds in zip(texts, repeated_seeds)
        )
        return pa.concat_arrays(list(passage_arrays))

    # Downstream, the seed is only a partitioning key, so 32 bits are enough.
    return candidates.select(*KEY, inline(extract_udf("text", "seeds"))).withColumn(
        "seed", F.hash("seed")
    )


def _build_match_table(passages: pa.Table, matches: Matches) -> pa.Table:
    rows, begins, ends = (pa.array(values, pa.int64()) for values in matches)
    matched = passages.select([*KEY, "starts"]).take(rows)
    return matched.append_column("begin", begins).append_column("end", ends)


def _to_full_matches(passages: DataFrame) -> DataFrame:
    return passages.select(
        *KEY, "starts", lit(0).alias("begin"), col("size").alias("end")
    )


def _to_document_spans(matches: DataFrame) -> DataFrame:
    """Convert passage-relative ranges to document-relative spans, one per passage occurrence."""
    start = col("start").cast("long")
    return matches.withColumn("start", explode("starts")).select(
        *KEY, (start + col("begin")).alias("begin"), (start + col("end")).alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Sort each document's `spans` and merge those that overlap or are adjacent."""
    bounds = spans.groupBy(*KEY).agg(
        sort_array(collect_list("begin")).alias("begins"),
        sort_array(collect_list("end")).alias("ends"),
    )
    # With both lists sorted, there is a gap wherever an end is less than the next begin.
    begins = F.filter(
        "begins", lambda begin, i: (i == 0) | (get("ends", i - 1) < begin)
    )
    last_index = F.size("ends") - 1
    ends = F.filter(
        "ends", lambda end, i: (i == last_index) | (end < get("begins", i + 1))
    )
    merged = arrays_zip(begins.alias("begin"), ends.alias("end"))
    return bounds.select(*KEY, merged.alias("spans"))


def _make_span_removal_udf(windows: SlidingWindows, into: str) -> Callable[..., Column]:
    schema = f"{into} binary, removed_spans array<struct<begin: long, end: long>>, n_removed long"
    fields = [
        (into, pa.binary()),
        ("removed_spans", pa.list_(_SPAN_TYPE)),
        ("n_removed", pa.int64()),
    ]

    def remove_spans(text: bytes, spans: pa.StructArray | None) -> tuple:
        if spans is None or len(offsets := windows.unit_offsets(text)) <= windows.size:
            return text, [], 0
        begins, ends = (
            np.minimum(values, len(offsets) - 1).tolist() for values in spans.flatten()
        )
        retained_ranges = zip(
            [0, *(offsets[end] for end in ends)],
            [*(offsets[begin] for begin in begins), None],
        )
        retained_bytes = b"".join(text[start:stop] for start, stop in retained_ranges)
        return retained_bytes, list(zip(begins, ends)), sum(ends) - sum(begins)

    @arrow_udf(schema)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [
            remove_spans(text.as_py(), text_spans.values)
            for text, text_spans in zip(texts, spans)
        ]
        return pa.array(rows, pa.struct(fields))

    return remove_spans_udf
