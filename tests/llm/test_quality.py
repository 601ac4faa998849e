"""Tests for document quality rules."""

import re

from pyspark.sql.functions import lit

from lakesmith.llm import queries
from lakesmith.llm.quality import QualityRules, apply_quality_rules
from tests.llm.brute_force import compute_text_statistics
from tests.llm.corpora import (
    documents,
    make_document_rows,
    odd_corpus,
    collect_and_check_passthrough,
    generate_text,
    load_sample_corpus,
)
from tests.support import data_dir, get_physical_plan

# Synthetic boilerplate footer for these tests.
FOOTER_TEMPLATE = "Page {} of the Example Gazette"


def collect_quality_results(spark, rows, **options) -> dict:
    results = collect_and_check_passthrough(
        apply_quality_rules(documents(spark, rows), **options)
    )
    assert len(results) == len(rows)
    return {row["doc_id"]: row for row in results}


def test_query_computes_statistics_and_keeps_nearly_all_valid_documents(spark):
    actual = queries.quality_rules(spark, data_dir("sf0.01")).toArrow().to_pylist()
    texts = {doc_id: text for doc_id, text, _ in load_sample_corpus("sf0.01")}
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    for row in actual:
        assert compute_text_statistics(texts[row["doc_id"]]).items() <= row.items()
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    assert sum(row["kept"] for row in actual) >= 0.99 * sum(
        not row["base_failed"] for row in actual
    )


def test_query_does_not_shuffle_text(spark, cramped):
    plan = get_physical_plan(queries.quality_rules(spark, data_dir("sf0.001")))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \S+ (.*)", plan)
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)


def test_computes_statistics_for_edge_case_rows(spark):
    rows = odd_corpus()
    docs_df = documents(spark, rows).withColumns(
        {"kept": lit("no"), "n_words": lit(-1)}
    )
    actual = collect_and_check_passthrough(apply_quality_rules(docs_df))
    assert len(actual) == len(rows)
    for row in actual:
        assert compute_text_statistics(row["text"]).items() <= row.items()
        assert row["kept"] is not row["base_failed"]


def test_line_frequency_limit_is_applied_per_host(spark, cramped):
    def make_pages(host, first_id, count):
        ids = range(first_id, first_id + count)
        return [
            (i, f"{generate_text(i, 30)}\n\n{FOOTER_TEMPLATE.format(i)}", host)
            for i in ids
        ]

    short_page = (
        900,
        f"  {FOOTER_TEMPLATE.format(7).upper()}\t\n{generate_text(900, 19)}",
        None,
    )
    rows = [*make_pages(None, 0, 20), short_page, *make_pages("other", 100, 20)]
    actual = collect_quality_results(
        spark, rows, rules=QualityRules(max_line_share=1.0)
    )
    assert {
        actual[i]["clean_text"] == f"{generate_text(i, 30)}\n" for i in range(20)
    } == {True}
    assert {actual[i]["n_removed_lines"] for i in range(100, 120)} == {0}
    assert [doc_id for doc_id, row in actual.items() if not row["kept"]] == [900]
    assert actual[900]["depleted"] and not actual[900]["base_failed"]


def test_small_host_uses_ratio_threshold_and_rejects_mostly_boilerplate_documents(
    spark,
):
    boilerplate = generate_text(0, 120)
    texts = [
        f"{generate_text(seed, 30 if seed == 1 else 60)}\n{boilerplate}"
        for seed in range(1, 7)
    ]
    actual = collect_quality_results(spark, make_document_rows(texts))
    assert [actual[i]["kept"] for i in range(6)] == [False] + [True] * 5
    assert {row["n_removed_words"] for row in actual.values()} == {120}


def test_line_frequency_counts_each_distinct_text_once(spark):
    repetitive_text = "\n".join(
        f"{generate_text(seed, 12)}\nas said" for seed in range(30)
    )
    actual = collect_quality_results(
        spark, make_document_rows([generate_text(99, 40)] * 30 + [repetitive_text])
    )
    assert {(row["kept"], row["n_removed_lines"]) for row in actual.values()} == {
        (True, 0)
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_quality_results(spark, []) == {}
