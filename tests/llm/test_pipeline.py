"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from lakesmith.llm.staging import write_to_scratch
from tests.llm.brute_force import compute_source_targets, split_words
from tests.llm.corpora import (
    documents,
    mutate_text,
    odd_corpus,
    collect_and_check_passthrough,
    generate_text,
)


def count_words_by_source(rows) -> Counter:
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
    return word_counts


def test_each_stage_processes_previous_stage_output(spark):
    clean_text = generate_text(100, 400)
    paragraph = generate_text(101, 90, 90)
    unique_text = generate_text(102, 30)
    injected_docs = {
        1000: clean_text,
        1001: clean_text,
        1002: " ".join(clean_text.split()),
        1003: paragraph,
        1004: f"{unique_text}\n{mutate_text(paragraph, 0)}",
        1005: "too short",
    } | {
        doc_id: f"{generate_text(doc_id, 40)}\nback to the top"
        for doc_id in range(1010, 1016)
    }
    rows = [
        *odd_corpus(),
        *((doc_id, text, "planted") for doc_id, text in injected_docs.items()),
    ]
    clashing_columns = dict.fromkeys(
        ("kept", "n_words", "removed_lines", "epoch"), lit("own")
    )
    extra_columns = clashing_columns | {"n_chars": length("text").cast("long")}
    docs_df = input_df = documents(spark, rows).withColumns(extra_columns)

    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = write_to_scratch(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        results.append(collect_and_check_passthrough(docs_df))
        assert all(row["n_chars"] == len(row["text"]) for row in results[-1])
    after_quality, after_line_dedup, after_doc_dedup = (
        {row["doc_id"]: row["text"] for row in stage_rows if row["source"] == "planted"}
        for stage_rows in results[:3]
    )
    assert set(injected_docs) - set(after_quality) == {1005} and after_quality[
        1010
    ] == generate_text(1010, 40)
    assert (
        set(after_quality) - set(after_line_dedup) == {1001}
        and after_line_dedup[1004] == unique_text
    )
    assert (
        set(after_line_dedup) - set(after_doc_dedup) == {1002}
        and after_doc_dedup[1000] == clean_text
    )
    assert [row["doc_id"] for row in results[2]].count(200) == 1
    targets = compute_source_targets(count_words_by_source(results[2]))
    assert count_words_by_source(results[3]) == pytest.approx(targets, abs=0.5)

    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded_rows) == Counter(
        (row["doc_id"], hashlib.sha256(row["text"].encode()).hexdigest())
        for row in results[3]
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "packed_ids",
    ]
    assert encoded_df.collect() == []
