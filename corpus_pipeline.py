"""Clean, deduplicate, mix and tokenize raw documents into a training corpus.

Each stage takes `(spark, docs, source_dir)` and processes the full output of the previous stage.
All stages except the last preserve the input columns. Intermediate results are materialized as
Parquet, so losing an executor never triggers recomputation of an earlier stage.

In every stage, input texts are not truncated, null text is treated as empty, null ids sort last and
a null source forms its own group. Extra columns pass through unchanged, regardless of their names.
Duplicate rows are processed identically until the near-duplicate stage keeps only one of them.
Empty input produces empty output.

    spark-submit --py-files lakesmith.zip corpus_pipeline.py SOURCE_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from lakesmith import build_session
from lakesmith.llm.documents import has_word
from lakesmith.llm.line_dedup import dedup_lines
from lakesmith.llm.mixing import mix_sources, build_mixed_documents
from lakesmith.llm.quality import apply_quality_rules
from lakesmith.llm.queries import encode_and_decode
from lakesmith.llm.simhash import drop_near_duplicates
from lakesmith.llm.staging import write_to_scratch
from lakesmith.sources.parquet import read_as_delivered


def filter_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop low-quality documents, including null or empty ones."""
    valid_df = apply_quality_rules(_pack_rows(docs)).filter("kept")
    return _unpack_rows(valid_df, "clean_text", docs.columns)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no words left."""
    deduped_df = dedup_lines(_pack_rows(docs)).filter(has_word(col("kept_text")))
    return _unpack_rows(deduped_df, "kept_text", docs.columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster (3-word shingles, Hamming distance of at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Resample documents to match the source mix, truncating each to its allocated word count."""
    return _unpack_rows(
        build_mixed_documents(_pack_rows(docs), mix_sources(docs)), "text", docs.columns
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Return token ids for each row, with digests of the ids and of their decoded bytes."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `source_dir`. Empty input returns no rows."""
    docs = read_as_delivered(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = write_to_scratch(stage(spark, docs, source_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.source_dir).write.parquet(
        args.output_dir
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs and pack non-text columns into `row` to avoid name collisions."""
    return docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("row")
    )


def _unpack_rows(df: DataFrame, text_col: str, columns: list[str]) -> DataFrame:
    """Unpack `columns` from `row`, taking `text` from `text_col` and recomputing `n_chars`."""
    overrides = {"text": col(text_col), "n_chars": length(text_col).cast("long")}
    return df.select(
        *(overrides.get(name, col("row")[name]).alias(name) for name in columns)
    )


if __name__ == "__main__":
    main()
