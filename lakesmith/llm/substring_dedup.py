"""Deduplicate word sequences using matching statistics over suffix automata.

A suffix automaton is built for each reference shard (see `passages`). Only a document's passages
are streamed through the automata, since the rest of its text cannot match. Every maximal match with
earlier text that reaches the length threshold is removed.

The automata of the hot shards, those with the most occurrences, are broadcast so their passages can
be matched without a shuffle. Broadcasting all of them would send the whole reference through the
driver, so each remaining shard is indexed and matched in one task, which gives the same result.
"""

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from lakesmith.llm.arrays import concat_ranges
from lakesmith.llm.documents import KEY, text_or_empty
from lakesmith.llm.passages import Matches, Passages, find_passages
from lakesmith.llm.suffix_automaton import build_automaton, matching_statistics
from lakesmith.llm.windows import WordWindows

_POSITION_COLUMNS = [*KEY, "start"]


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 20,
    *,
    shard_bytes: int = 1 << 19,
    broadcast_shards: int = 8
) -> DataFrame:
    """Remove every sequence of `min_words` words that also starts earlier in the corpus.

    The earlier occurrence may be in an earlier document or the same one, and is determined from the
    original input. Adds `n_words`, `n_removed`, the maximal `removed_spans` as word offsets, and
    `kept_text`, which omits each removed word and its trailing whitespace.

    At most `broadcast_shards` automata are broadcast, and none for a shard over 4 * `shard_bytes`.

    Texts shorter than `min_words` are unchanged, and null texts become empty. Null ids sort last,
    and texts sharing an id are ordered by hash. Duplicate rows count as one document: they are not
    deduplicated against each other and get the same result. Other columns pass through, and empty
    input produces empty output.
    """
    windows = WordWindows(min_words)
    passages = find_passages(
        docs, windows, within_documents=True, shard_bytes=shard_bytes
    )
    ranked_shards = passages.shards.filter(~col("is_crowded")).orderBy(
        desc("occurrences"), "shard"
    )
    is_hot = col("shard").isin(
        [row.shard for row in ranked_shards.take(broadcast_shards)]
    )
    hot_passages = passages.in_shards(is_hot)
    other_passages = passages.in_shards(~is_hot)
    indexes = _broadcast_indexes(hot_passages)
    index_cache = {}

    def search_broadcast(batch: pa.Table) -> Matches:
        shards, matches = batch["shard"].to_numpy(), []
        for shard in np.unique(shards):
            if shard not in index_cache:
                index_cache[shard] = pickle.loads(
                    zstandard.decompress(indexes.value[shard])
                )
            rows = np.flatnonzero(shards == shard)
            matched, begins, ends = _find_matches(
                index_cache[shard], batch.take(rows), min_words
            )
            matches.append((rows[matched], begins, ends))
        return tuple(map(np.concatenate, zip(*matches)))

    def search_local(shard: pa.Table) -> Matches:
        return _find_matches(_build_index(shard), shard, min_words)

    spans = hot_passages.repeats_in_place(search_broadcast).union(
        other_passages.repeats_by_shard(search_local)
    )
    deduplicated = passages.remove(docs, spans, into="kept_text")
    indexes.unpersist()
    return deduplicated.withColumns(
        {
            "kept_text": col("kept_text").cast("string"),
            "n_words": windows.unit_count(text_or_empty()),
        }
    )


def _broadcast_indexes(passages: Passages) -> Broadcast:
    """Build each shard's automaton on the executors and broadcast them compressed, keyed by shard."""

    def build_compressed_index(key: tuple, shard: pa.Table) -> pa.Table:
        compressed = zstandard.compress(pickle.dumps(_build_index(shard)))
        return pa.table({"shard": [key[0].as_py()], "packed": [compressed]})

    indexes = passages.reference.groupBy("shard").applyInArrow(
        build_compressed_index, "shard long, packed binary"
    )
    return indexes.sparkSession.sparkContext.broadcast(dict(indexes.collect()))


def _build_index(shard: pa.Table) -> dict:
    """Build a suffix automaton over a shard's passages in corpus order, each ending in a separator."""
    shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    words = _split_words(shard).dictionary_encode()
    ends = np.cumsum(shard["size"].to_numpy())
    symbols = np.insert(words.indices.to_numpy(), ends, len(words.dictionary))
    return {
        "automaton": tuple(build_automaton(symbols.tolist())),
        "vocabulary": words.dictionary,
        "places": _get_positions(shard),
        "positions": np.append(0, ends + np.arange(1, len(ends) + 1)),
    }


def _find_matches(index: dict, passages: pa.Table, min_words: int) -> Matches:
    """Find maximal matches of at least `min_words` between `passages` and earlier reference text."""
    vocabulary = index["vocabulary"]
    sizes = passages["size"].to_numpy()
    corpus_positions = _get_positions(passages)
    symbols = (
        pc.index_in(_split_words(passages), vocabulary)
        .fill_null(len(vocabulary) + 1)
        .to_numpy()
    )
    row = np.repeat(np.arange(len(sizes)), sizes)
    offset = concat_ranges(np.zeros_like(sizes), sizes)

    # Earlier text ends at the passage's insertion point in the reference. If the passage is itself
    # in the reference, its own preceding words also count as earlier text.
    rank = np.searchsorted(index["places"], corpus_positions)
    is_reference = (
        index["places"][np.minimum(rank, len(index["places"]) - 1)] == corpus_positions
    )
    cutoffs = index["positions"][rank][row] + offset * is_reference[row]

    match_lengths = matching_statistics(index["automaton"], symbols, sizes, cutoffs)
    match_ends = np.flatnonzero(
        (match_lengths >= min_words)
        & (np.append(match_lengths[1:], 0) <= match_lengths)
    )
    return (
        row[match_ends],
        offset[match_ends] + 1 - match_lengths[match_ends],
        offset[match_ends] + 1,
    )


def _split_words(passages: pa.Table) -> pa.Array:
    return pc.split_pattern(passages["content"].combine_chunks(), b" ").flatten()


def _get_positions(passages: pa.Table) -> np.ndarray:
    return np.rec.fromarrays(
        [passages[name].to_numpy() for name in _POSITION_COLUMNS],
        names=_POSITION_COLUMNS,
    )
