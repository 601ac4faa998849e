"""Queries that run each operator on a full source table, reducing large outputs to digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
)

from lakesmith.llm.bpe import PACKED_ID_BYTES, encode_documents, pack_and_decode
from lakesmith.llm.documents import WORD_PATTERN, with_struct_fields
from lakesmith.llm.line_dedup import dedup_lines
from lakesmith.llm.mixing import mix_sources
from lakesmith.llm.quality import apply_quality_rules
from lakesmith.llm.simhash import cluster_by_simhash
from lakesmith.llm.substring_dedup import dedup_substrings
from lakesmith.llm.suffix_array_dedup import dedup_byte_strings
from lakesmith.llm.token_counts import count_tokens
from lakesmith.llm.top_k import quantize, top_k_search
from lakesmith.llm.vocabularies import vocabulary_path
from lakesmith.llm.warc import read_warc, write_warc
from lakesmith.scratch import new_scratch_path
from lakesmith.sources.parquet import read_as_delivered

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the sources 3:1:2 to 1.5x the corpus size and return each document's contribution."""
    return mix_sources(_read_documents(spark, source_dir)).documents


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those over 2,048 tokens."""
    counts = count_tokens(
        _read_documents(spark, source_dir), vocabulary_path(COUNTING_TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the pages to scratch storage as WARC, read them back and return record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_as_delivered(spark, source_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus, and hash the remaining words."""
    remaining_words = array_join(
        regexp_extract_all("kept_text", lit(WORD_PATTERN), 0), " "
    )
    return dedup_substrings(_read_documents(spark, source_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return cluster_by_simhash(_read_documents(spark, source_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def exact_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top five matches among all embeddings for each vector with an id divisible by 50."""
    vectors = quantize(read_as_delivered(spark, source_dir, "embeddings"))
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors)


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines similar to an earlier line and return each document's remaining text."""
    return dedup_lines(_read_documents(spark, source_dir)).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "kept_text",
    )


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    return encode_and_decode(_read_documents(spark, source_dir)).drop("packed_ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `packed_ids` for each row."""
    ranks_path = vocabulary_path(ENCODING_RANKS)
    encoded = encode_documents(docs, ranks_path)
    return with_struct_fields(encoded, pack_and_decode("token_ids", ranks_path)).select(
        "doc_id",
        (length("packed_ids") / PACKED_ID_BYTES).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes after boilerplate removal."""
    return apply_quality_rules(_read_documents(spark, source_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def suffix_array_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and hash the remaining bytes."""
    return dedup_byte_strings(_read_documents(spark, source_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_as_delivered(spark, source_dir, "documents")
