"""Byte-level BPE encoding and decoding, with overlapping chunks for long texts.

Texts are split into overlapping chunks that are pre-tokenized in parallel. A chunk may start in the
middle of a pre-token, so its first boundaries are unreliable. Once it shares a boundary with the
previous chunk, however, both scans agree from that point on. Chunks are stitched at that boundary
and their pre-tokens are then encoded. Single-chunk texts need no stitching and are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_sort,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    lag,
    lead,
    length,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from lakesmith.llm.documents import KEY, annotate, select_with_key, text_or_empty
from lakesmith.llm.merges import PieceEncoder, parse_ranks
from lakesmith.llm.pre_tokens import pre_tokeniser
from lakesmith.llm.staging import limit_arrow_batches, write_to_scratch

# Boundaries this close to a chunk's end may be truncation artifacts, e.g. "'ll" cut to "'l".
_LOOKAHEAD_CHARS = 3

PACKED_ID_BYTES = 4


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings: chunks start every `step_chars` and overlap by `overlap_chars`."""

    step_chars: int = 1 << 15
    overlap_chars: int = 1 << 9

    def __post_init__(self):
        if not _LOOKAHEAD_CHARS < self.overlap_chars <= self.step_chars:
            raise ValueError(
                f"the overlap must be over {_LOOKAHEAD_CHARS} and at most a step"
            )

    @property
    def chunk_chars(self) -> int:
        return self.step_chars + self.overlap_chars


def encode_documents(
    docs: DataFrame, ranks_path: str | Path, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add a `token_ids` column using a `.tiktoken` rank file, without special tokens.

    The ids are independent of `chunking`: if a pre-token spans an entire overlap, the text cannot
    be stitched and is encoded as a single chunk. Null or empty text produces an empty array. Each
    row is encoded from its own text, regardless of its document id. Other columns pass through,
    and empty input produces empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    pre_tokenize = pre_tokeniser()

    def get_or_encode_ids(encoder: PieceEncoder, row: pa.StructScalar) -> np.ndarray:
        if row["ids"].is_valid:
            return row["ids"].values.to_numpy()
        return encoder.encode(pre_tokenize(row["text"].as_py()))

    def build_token_columns(stitched_ids: Column) -> dict[str, Column]:
        return {
            "token_ids": encode_udf(
                struct(text_or_empty().alias("text"), stitched_ids.alias("ids"))
            )
        }

    encode_udf = _make_encoder_udf(ranks_path, get_or_encode_ids)
    is_long = length(text_or_empty()) > chunking.chunk_chars
    stitched_df = encode_in_chunks(docs.filter(is_long), ranks_path, chunking)
    long_df = annotate(
        docs.filter(is_long),
        stitched_df,
        lambda result: build_token_columns(result["ids"]),
    )
    short_df = docs.filter(~is_long).withColumns(
        build_token_columns(lit(None).cast("array<int>"))
    )
    return short_df.unionByName(long_df)


def encode_in_chunks(
    docs: DataFrame, ranks_path: str | Path, chunking: ChunkingConfig
) -> DataFrame:
    """Return the document key and token `ids` of each multi-chunk document that can be stitched."""

    def encode_chunk(encoder: PieceEncoder, row: pa.StructScalar) -> np.ndarray:
        chunk, boundaries, begin, end = row.as_py().values()
        boundaries_in_range = (pos for pos in boundaries if begin <= pos <= end)
        return encoder.encode(
            chunk[start:stop] for start, stop in pairwise(boundaries_in_range)
        )

    chunks_df = _pre_tokenize_chunks(docs, chunking)
    encode_udf = _make_encoder_udf(ranks_path, encode_chunk)
    sorted_chunks = array_sort(collect_list(struct("number", "ids")))
    return (
        chunks_df.join(_find_stitch_ranges(chunks_df, chunking), [*KEY, "number"])
        .withColumn("ids", encode_udf(struct("chunk", "boundaries", "begin", "end")))
        .groupBy(*KEY)
        .agg(flatten(sorted_chunks["ids"]).alias("ids"))
    )


def decode_ids(ids: Column | str, ranks_path: str | Path) -> Column:
    """Decode token ids to their concatenated bytes, which may not be valid UTF-8.

    Returns null if the array is null or contains a null or out-of-vocabulary id.
    """
    rank_bytes = Path(ranks_path).read_bytes()

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_decode_batch, _build_vocabulary(rank_bytes)), batches)

    return decode_udf(ids)


def pack_and_decode(ids: Column | str, ranks_path: str | Path) -> Column:
    """Return a struct of `packed_ids` and `decoded` bytes. The ids must not be null.

    Ids are packed as little-endian uint32 so training jobs can memory-map them. If this is the only
    consumer of newly encoded ids, Spark runs it in the same worker as the encoder.
    """
    rank_bytes = Path(ranks_path).read_bytes()

    @arrow_udf("packed_ids binary, decoded binary")
    def pack_and_decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _build_vocabulary(rank_bytes)
        for lists in batches:
            packed = (np.asarray(row.values, "<u4").tobytes() for row in lists)
            fields = pa.array(packed, pa.binary()), _decode_batch(vocabulary, lists)
            yield pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

    return pack_and_decode_udf(ids)


def _build_vocabulary(rank_bytes: bytes) -> pa.Array:
    """Build an array of tokens indexed by id, with a trailing null sentinel for unknown ids."""
    tokens_by_id = {rank: token for token, rank in parse_ranks(rank_bytes).items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary())


def _decode_batch(vocabulary: pa.Array, lists: pa.ListArray) -> pa.Array:
    unknown_id = len(vocabulary) - 1
    is_known = pc.and_(
        pc.greater_equal(lists.values, 0), pc.less(lists.values, unknown_id)
    )
    tokens = vocabulary.take(pc.if_else(is_known, lists.values, unknown_id))
    decoded = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, tokens), b"")
    return pc.if_else(lists.is_valid(), decoded, None)


def _pre_tokenize_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each `chunk` with its `number` and pre-token `boundaries`, scanned from its start."""
    step = chunking.step_chars
    overlap = chunking.overlap_chars
    chunk_size = chunking.chunk_chars
    pre_tokenize = pre_tokeniser()

    @arrow_udf("array<string>")
    def split_chunks_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + chunk_size]
                for start in range(0, len(text) - overlap, step)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    @arrow_udf("array<int>")
    def find_boundaries_udf(chunks: pa.Array) -> pa.Array:
        pre_token_lengths = (
            map(len, pre_tokenize(chunk)) for chunk in chunks.to_pylist()
        )
        return pa.array(
            ([0, *accumulate(lengths)] for lengths in pre_token_lengths),
            pa.list_(pa.int32()),
        )

    # The shuffle that deduplicates chunks also distributes each text's chunks across tasks.
    return write_to_scratch(
        select_with_key(docs, chunks=split_chunks_udf("text"))
        .select(*KEY, posexplode_outer("chunks").alias("number", "chunk"))
        .distinct()
        .withColumn("boundaries", find_boundaries_udf("chunk"))
    )


def _find_stitch_ranges(chunks_df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the offset range to encode in each chunk, excluding texts that cannot be stitched."""
    step = chunking.step_chars
    overlap = chunking.overlap_chars
    reliable_tail = F.filter(
        "boundaries", lambda pos: pos.between(step, step + overlap - _LOOKAHEAD_CHARS)
    )
    overlaps_df = chunks_df.select(
        *KEY,
        "number",
        F.filter("boundaries", lambda pos: pos <= overlap).alias("head"),
        transform(reliable_tail, lambda pos: pos - step).alias("tail"),
        element_at("boundaries", -1).alias("length"),
    )
    doc_window = Window.partitionBy(*KEY)
    ordered_window = doc_window.orderBy("number")
    first_shared_boundary = array_min(
        array_intersect("head", lag("tail").over(ordered_window))
    )
    return (
        overlaps_df.withColumn(
            "begin", when(col("number") == 0, 0).otherwise(first_shared_boundary)
        )
        .withColumn(
            "end", coalesce(lead("begin").over(ordered_window) + step, "length")
        )
        .withColumn("all_meet", bool_and(col("begin").isNotNull()).over(doc_window))
        .filter("all_meet")
        .select(*KEY, "number", "begin", "end")
    )


def _make_encoder_udf(
    ranks_path: str | Path, encode_fn: Callable
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `encode_fn(encoder, value)`, using one encoder per task."""
    rank_bytes = Path(ranks_path).read_bytes()

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(rank_bytes)
        for batch in batches:
            ids = [encode_fn(encoder, value) for value in batch]
            yield pa.array(ids, pa.list_(pa.int32()))

    return encode_udf
