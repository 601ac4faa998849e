"""Weighted source mixing, using only DataFrame operations.

Tokens are words. Each source is packed into fixed-length blocks. For every output shard, the number
of slots per source is sampled, each slot is mapped to a block through a pseudorandom permutation of
that source's block indices, and blocks are joined to slots by index. Only metadata is shuffled until
`build_mixed_blocks` or `build_mixed_documents` joins in the text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lakesmith.llm.documents import (
    KEY,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    annotate,
    select_with_key,
    text_or_empty,
    word_count,
)
from lakesmith.llm.staging import salted_join, write_to_scratch
from lakesmith.operators.ordered import with_running_totals_and_leads

_SHUFFLE_ROUNDS = 32
_DRAWS_PER_ROW = 1 << 16

# Duplicate rows share a document key, but each has its own offset within its source.
_ROW_KEY = [*KEY, "source", "offset"]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    `documents` has one row per input row, with `doc_id`, `size`, `source_size`, the source's
    `target`, the number of words `taken` across all epochs, and `source`. `pieces` maps word ranges
    of each document to their position within a `slot` of a `shard`.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2),
    *,
    total_share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total_share` times the corpus size, allocated across sources by `weights`.

    `weights` is either a mapping by source name, which excludes unlisted sources, or a sequence
    cycled over the sources in code point order, nulls last. No source is read more than `max_epochs`
    times; any shortfall is redistributed to the others by weight. Each source contributes its target
    rounded to whole words. The mix is deterministic for a given input and `seed`.

    Null is treated as a regular source, and duplicate rows count once per occurrence. Null or empty
    text contributes nothing, long text spans blocks, and empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, total_share) < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "weights and total_share must not be negative, and sizes be at least 1"
        )
    doc_sizes = select_with_key(
        docs,
        doc_id=col("doc_id"),
        source=_null_safe_source_key(),
        size=word_count(text_or_empty()),
    )
    packed = with_running_totals_and_leads(
        write_to_scratch(doc_sizes), KEY, ["source"], totals={"end": col("size")}
    )
    packed = write_to_scratch(packed.withColumn("offset", col("end") - col("size")))

    sources = _with_targets(
        _assign_source_weights(packed, weights), total_share, max_epochs
    )
    quotas = _compute_quotas(sources, block_words)
    slots = _assign_blocks_to_slots(
        _sample_shard_counts(quotas, shard_blocks, seed),
        shard_blocks,
        block_words,
        seed,
    )
    remaining_capacity = col("slot_words") - col("at")
    # Spark estimates the size of `slots` from its small pre-explode input and would broadcast it.
    pieces = write_to_scratch(
        slots.hint("merge")
        .join(_split_at_block_boundaries(packed, block_words), ["source", "block"])
        .filter(remaining_capacity > 0)
        .withColumn("n_words", least("n_words", remaining_capacity))
    )

    sampled_counts = pieces.groupBy(*_ROW_KEY).agg(F.sum("n_words").alias("taken"))
    documents = salted_join(
        packed.join(sampled_counts, _ROW_KEY, "left"),
        sources,
        "source",
        spread_by=_ROW_KEY,
        counts=sources,
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        col("source.name").alias("source"),
    )
    return MixPlan(documents, pieces)


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the `words` in each `slot` of each `shard`, with their `source` and `epoch`.

    Only a source's last block in each epoch and its final sampled block may be partial.
    """
    piece = struct("shard", "slot", "epoch", "at", "first_word", "n_words")
    doc_pieces = plan.pieces.groupBy(*_ROW_KEY).agg(collect_list(piece).alias("pieces"))
    joined = _join_documents(
        docs.select("doc_id", "text", "source"),
        doc_pieces,
        lambda matched: {"pieces": matched["pieces"]},
    )
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    sorted_pieces = array_sort(collect_list(struct("at", "words")))
    return (
        joined.select("source", inline(_with_word_slices(col("pieces"), words)))
        .groupBy("shard", "slot", "source", "epoch")
        .agg(flatten(sorted_pieces["words"]).alias("words"))
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per document and `epoch` in which it is sampled, with the sampled `text`.

    Fully sampled documents keep their original text; others keep only the words in sampled blocks.
    """
    doc_pieces = plan.pieces.groupBy(*_ROW_KEY, "epoch").agg(
        array_sort(collect_list(struct("first_word", "n_words"))).alias("pieces"),
        (F.sum("n_words") == F.max("size")).alias("is_whole"),
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        words_with_whitespace = regexp_extract_all(
            "text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        partial_text = array_join(
            flatten(
                _with_word_slices(matched["pieces"], words_with_whitespace)["words"]
            ),
            "",
        )
        text = when(matched["is_whole"], col("text")).otherwise(partial_text)
        return {"text": text, "epoch": matched["epoch"]}

    return _join_documents(docs, doc_pieces, build_output_columns)


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of `range(size)` seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size
    and maps each index independently, so nothing is sorted or materialized.
    """
    key_hash = xxhash64(*key)

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key_hash, round_number), size) - position, size)
        should_swap = xxhash64(key_hash, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct so that nulls sort last and match in joins."""
    return struct(isnull("source").alias("is_null"), col("source").alias("name"))


def _assign_source_weights(
    packed: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    sources = packed.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("count")
    )
    if isinstance(weights, Mapping):
        source_name = col("source.name")
        weight_cases = (
            when(source_name.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return write_to_scratch(
            sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        )
    ranked = with_running_totals_and_leads(sources, ["source"], totals={"rank": lit(1)})
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return write_to_scratch(
        ranked.withColumn("weight", weight_array[(col("rank") - 1) % len(weights)])
    )


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count by weighted water-filling, capped at `max_epochs`."""
    size = col("source_size")
    weight = col("weight")
    cap = (size * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        remaining_budget = F.sum(size) * total_share - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight * (1 + 1e-12):
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_estimate


def _compute_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Compute each source's word `quota`, block count (`draws`) and running total (`draws_end`)."""
    size, quota = col("source_size"), col("quota")
    num_draws = floor(quota / size) * ceil(size / block_words) + ceil(
        quota % size / block_words
    )
    quotas = (
        sources.select("source", size, F.round("target").cast("long").alias("quota"))
        .filter(quota > 0)
        .withColumn("draws", num_draws)
    )
    return write_to_scratch(
        with_running_totals_and_leads(
            quotas, ["source"], totals={"draws_end": col("draws")}
        )
    )


def _sample_shard_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the `count` of slots that each source fills in each shard.

    The counts are multinomial, conditioned on summing to every source's quota. Without that
    condition, a source at its cap would be oversampled half of the time. This is equivalent to
    randomly permuting all draws across all slots.
    """
    total_draws = quotas.agg(F.sum("draws")).first()[0] or 1
    last_draw = col("draws_end") - 1
    chunk_start = col("first")
    chunk_starts = sequence(
        col("draws_end") - col("draws"), last_draw, lit(_DRAWS_PER_ROW)
    )
    slot = permute_index(col("ticket"), lit(total_draws), lit(seed))
    return (
        quotas.withColumn("first", explode(chunk_starts))
        .repartition(quotas.sparkSession.sparkContext.defaultParallelism, chunk_start)
        .withColumn(
            "ticket",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _DRAWS_PER_ROW - 1, last_draw)
                )
            ),
        )
        .groupBy(
            "source", "source_size", "quota", floor(slot / shard_blocks).alias("shard")
        )
        .count()
    )


def _assign_blocks_to_slots(
    shard_counts: DataFrame, shard_blocks: int, block_words: int, seed: int
) -> DataFrame:
    """Assign a block to every slot. Each source is read in shard order and permuted per epoch.

    A trailing partial block stays last, so a draw's word offset can be derived from its index.
    """
    cumulative_counts = with_running_totals_and_leads(
        shard_counts, ["shard"], ["source"], totals={"drawn": col("count")}
    )
    draw_indices = sequence(col("drawn") - col("count"), col("drawn") - 1)
    size, draw, epoch, index = map(col, ("source_size", "draw", "epoch", "index"))
    num_blocks = ceil(size / block_words)
    num_full_blocks = floor(size / block_words)
    source_seed = xxhash64(lit(seed), "source")
    permuted_index = permute_index(
        index, greatest(num_full_blocks, lit(1)), source_seed, epoch
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(source_seed, draw), "source"
    )
    remaining_words = col("quota") - epoch * size - index * block_words
    return (
        cumulative_counts.repartition(
            shard_counts.sparkSession.sparkContext.defaultParallelism, "shard"
        )
        .withColumn("draw", explode(draw_indices))
        .withColumns({"epoch": floor(draw / num_blocks), "index": draw % num_blocks})
        .select(
            "shard",
            (col("shard") * shard_blocks + row_number().over(shard_window) - 1).alias(
                "slot"
            ),
            "source",
            epoch,
            when(index < num_full_blocks, permuted_index)
            .otherwise(index)
            .alias("block"),
            least(remaining_words, lit(block_words)).alias("slot_words"),
        )
    )


def _split_at_block_boundaries(packed: DataFrame, block_words: int) -> DataFrame:
    """Split documents into one piece per `block`: `n_words` from `first_word`, at block offset `at`."""
    offset, end = col("offset"), col("end")
    block_indices = sequence(
        floor(offset / block_words), floor((end - 1) / block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(offset, block_start)
    return (
        packed.filter(col("size") > 0)
        .withColumn("block", explode(block_indices))
        .select(
            *_ROW_KEY,
            "size",
            "block",
            (piece_start - block_start).alias("at"),
            (piece_start - offset).alias("first_word"),
            (least(end, block_start + block_words) - piece_start).alias("n_words"),
        )
    )


def _join_documents(
    docs: DataFrame, doc_pieces: DataFrame, columns: Callable
) -> DataFrame:
    # Join on a hash: Spark would cast a struct key to its stored type and reshuffle the text by it.
    doc_pieces = doc_pieces.withColumn("source", xxhash64("source"))
    return annotate(
        docs,
        doc_pieces,
        columns,
        "inner",
        once=True,
        source=xxhash64(_null_safe_source_key()),
    )


def _with_word_slices(pieces: Column, words: Column) -> Column:
    """Add to each piece its slice of `words`, evaluating `words` only once for all pieces."""

    def slice_pieces(all_words: Column) -> Column:
        def add_slice(piece: Column) -> Column:
            start = piece["first_word"].cast("int") + 1
            length = piece["n_words"].cast("int")
            return piece.withField("words", F.slice(all_words, start, length))

        return transform(pieces, add_slice)

    return transform(array(words), slice_pieces)[0]
