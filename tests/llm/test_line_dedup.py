"""Tests for fuzzy line deduplication."""

import random
import re

from pyspark.sql.functions import col, collect_list, lit, when, xxhash64

from lakesmith.llm import line_dedup, minhash, queries, staging
from lakesmith.llm.line_dedup import dedup_lines
from lakesmith.llm.minhash import (
    BITMAP_COLUMNS,
    LineSimilarityConfig,
    compute_lsh_buckets,
    compute_bitmaps,
)
from tests.llm.brute_force import removed_lines
from tests.llm.corpora import (
    documents,
    mutate_text,
    key_of,
    make_document_rows,
    odd_corpus,
    collect_and_check_passthrough,
    generate_text,
    load_sample_corpus,
)
from tests.support import data_dir, get_physical_plan, session_settings


def assert_matches_brute_force(spark, rows, config=LineSimilarityConfig()):
    expected = removed_lines(rows)
    actual = collect_and_check_passthrough(dedup_lines(documents(spark, rows), config))
    assert len(actual) == len(rows)
    for row in actual:
        removed = expected[key_of(row)]
        lines = enumerate((row["text"] or "").split("\n"))
        expected_text = "\n".join(
            line for line_number, line in lines if line_number not in removed
        )
        assert row["n_lines"] == (row["text"] or "").count("\n") + 1
        assert row["removed_lines"] == removed
        assert row["kept_text"] == (expected_text if removed else row["text"])


def count_generated_rows(plan) -> int:
    """Sum the output row counts of all Generate nodes in an executed plan."""
    children = plan.children()
    is_generator = plan.nodeName() == "Generate"
    num_rows = plan.metrics().apply("numOutputRows").value() if is_generator else 0
    return num_rows + sum(
        count_generated_rows(children.apply(i)) for i in range(children.size())
    )


def test_removes_only_near_duplicate_lines_from_edge_case_rows(spark):
    assert_matches_brute_force(spark, odd_corpus())


def test_finds_all_matches_in_buckets_with_dissimilar_lines(
    spark, cramped, only_native_steps
):
    """With one row per band, these variants share LSH buckets even below the threshold."""
    lines = [generate_text(1, 22, 22)]
    for seed in range(70):
        lines.append(mutate_text(random.Random(seed).choice(lines), seed))
    # Sharing 40 of 50 shingles is exactly at the similarity threshold; 39 is just below it.
    at_threshold, below_threshold = (
        "".join(chr(base + i) for i in range(57)) for base in (0x4E00, 0x1F600)
    )
    rows = make_document_rows(
        [*lines, at_threshold, at_threshold[:47], below_threshold, below_threshold[:46]]
    )
    assert_matches_brute_force(spark, rows, LineSimilarityConfig(bands=12, band_rows=1))


def test_large_bucket_replication_is_linear_and_finds_all_pairs(spark, cramped):
    """Half of the lines are in the pivot's cluster, and each has one duplicate outside it."""

    def count_replicated_rows(num_lines: int) -> int:
        line_id, half = col("id"), num_lines // 2
        members_df = spark.range(num_lines).select(
            line_id.alias("line"),
            lit(7).alias("bucket"),
            lit(num_lines).alias("count"),
            when(line_id < half, 0).otherwise(line_id).alias("root"),
            lit(0).alias("pivot_root"),
            lit(600).alias("size"),
            *(
                xxhash64(line_id % half, lit(name)).alias(name)
                for name in BITMAP_COLUMNS
            ),
        )
        pairs_df = line_dedup._find_cross_cluster_candidates(
            staging.write_to_scratch(members_df), LineSimilarityConfig()
        )
        assert sorted(map(tuple, pairs_df.collect())) == [
            (i, i + half) for i in range(half)
        ]
        return count_generated_rows(pairs_df._jdf.queryExecution().executedPlan())

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert 600 <= count_replicated_rows(600) <= 4 * count_replicated_rows(150)


def test_shared_buckets_are_independent_of_hot_bucket_detection(frame):
    shared_rows = [(line, 100) for line in range(40)] + [(1, 200), (50, 200)]
    buckets_df = frame([*shared_rows, (1, 300), (60, 400)], "line long, bucket long")
    for hot_buckets in ([], [(100,)], [(100,), (200,)]):
        result_df = line_dedup._filter_shared_buckets(
            buckets_df, frame(hot_buckets, "bucket long")
        )
        assert sorted(map(tuple, result_df.collect())) == sorted(shared_rows)


def test_deduplicates_hot_buckets_with_one_line_shuffle(spark, cramped, monkeypatch):
    materialize, shuffles = staging.materialize, []

    def record_and_materialize(df):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            plan = get_physical_plan(df)
        if "Sample" not in plan:
            shuffles.extend(re.findall(r"partial_min\(content", plan))
        return materialize(df)

    monkeypatch.setattr(staging, "materialize", record_and_materialize)
    texts = [f"{generate_text(1, 30, 30)} {i}" for i in range(600)]
    docs_df = documents(spark, make_document_rows(texts))
    actual = dedup_lines(docs_df).select("doc_id", "removed_lines").collect()
    assert dict(actual) == {doc_id: [0] if doc_id else [] for doc_id in range(600)}
    assert len(shuffles) == 1
    assert not line_dedup._find_hot_buckets(docs_df, LineSimilarityConfig()).isEmpty()


def test_pair_verification_is_exact_without_higher_order_functions(frame):
    """Cover line lengths near shingle and block boundaries, and lines with repeated content."""
    full_text = "".join(chr(0x1F600 + i) for i in range(90))
    texts = [
        full_text[:length]
        for length in (1, 7, 8, 9, 38, 39, 40, 46, 47, 57, 71, 72, 87, 88)
    ]
    texts += [
        full_text[:20] * 2,
        full_text[:20] * 50,
        full_text[:20] * 50 + full_text[20:26],
        "a" * 8,
        "a" * 500,
    ]
    shingles = [
        {text[i : i + 8] for i in range(max(1, len(text) - 7))} for text in texts
    ]
    pairs = [(a, b) for a in range(len(texts)) for b in range(len(texts)) if a != b]
    lines_df = staging.write_to_scratch(
        frame(list(enumerate(texts)), "line long, content string")
    )

    verified_df = line_dedup._verify_pairs(
        frame(pairs, "a long, b long"), lines_df, LineSimilarityConfig()
    )
    bitmaps_df = compute_bitmaps(lines_df, LineSimilarityConfig())

    expected = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    assert sorted(map(tuple, verified_df.collect())) == expected
    assert {row.line: row.size for row in bitmaps_df.collect()} == dict(
        enumerate(map(len, shingles))
    )
    assert "lambdafunction" not in get_physical_plan(verified_df) + get_physical_plan(
        bitmaps_df
    )


def test_detects_repeated_last_shingle_for_all_utf8_widths(frame):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("ab", "a\u00e9", "\u4e00\u4e01", "a\U0001f600", "\U0001f600")
        for length in (8, 9, *range(10, 400, 13))
    ]
    ends_in_repeat = minhash._ends_in_repeat(
        col("text").cast("binary"), LineSimilarityConfig()
    )
    actual = (
        frame([(text,) for text in texts], "text string")
        .select("text", ends_in_repeat)
        .collect()
    )
    assert dict(actual) == {text: text[-8:] in text[:-1] for text in texts}


def test_joins_texts_to_line_numbers_without_sorting(spark, cramped):
    result_df = dedup_lines(
        documents(spark, make_document_rows(["one line", "one line\nand another"]))
    )
    assert "Sort" not in get_physical_plan(result_df)
    assert dict(result_df.select("doc_id", "kept_text").collect()) == {
        0: "one line",
        1: "and another",
    }


def test_query_matches_brute_force(spark):
    expected = {
        doc[0]: line_numbers
        for doc, line_numbers in removed_lines(load_sample_corpus()).items()
    }
    actual = queries.line_dedup(spark, data_dir("sf0.001")).collect()
    assert {row.doc_id: row.removed_lines for row in actual} == expected


def test_lsh_has_high_recall_at_threshold_and_no_false_positives(frame):
    lines = []
    for pair_id in range(1000):
        num_shingles = (10, 40, 150, 600)[pair_id % 4]
        full_text = generate_text(pair_id, 200, 200)[: num_shingles + 7]
        lines += [
            (2 * pair_id, full_text),
            (2 * pair_id + 1, full_text[num_shingles // 5 :]),
        ]
    for pair_id in range(1000, 1100):
        phrase = generate_text(pair_id, 6)
        lines += [(2 * pair_id, phrase * 3), (2 * pair_id + 1, phrase * 300)]
    buckets_df = compute_lsh_buckets(
        frame(lines, "line long, content string"), LineSimilarityConfig()
    )
    grouped_df = buckets_df.groupBy("bucket").agg(collect_list("line").alias("lines"))
    pair_ids_per_bucket = [
        {line // 2 for line in row.lines}
        for row in grouped_df.filter("size(lines) > 1").collect()
    ]
    assert all(len(pair_ids) == 1 for pair_ids in pair_ids_per_bucket)
    assert len(set().union(*pair_ids_per_bucket)) >= 1085


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])
