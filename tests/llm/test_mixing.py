"""Tests for mixing sources according to target weights."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from lakesmith.llm import queries
from lakesmith.llm.mixing import (
    mix_sources,
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
)
from tests.llm.brute_force import compute_source_targets, split_words
from tests.llm.corpora import (
    documents,
    odd_corpus,
    collect_and_check_passthrough,
    generate_text,
    load_sample_corpus,
)
from tests.support import (
    CONSTRAINED_CLUSTER_CONF,
    to_multiset,
    data_dir,
    get_physical_plan,
    session_settings,
)


def assert_meets_targets(actual, input_rows):
    expected_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in input_rows
    ]
    assert to_multiset(
        (row.doc_id, row.source, row.size) for row in actual
    ) == to_multiset(expected_sizes)
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in actual:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_source_targets(source_sizes)
    for row in actual:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        assert 0 <= row.taken <= 2 * row.size


def test_query_meets_targets_regardless_of_partitioning(spark):
    actual = queries.source_mix(spark, data_dir("sf0.01")).collect()
    assert_meets_targets(actual, load_sample_corpus("sf0.01"))
    with session_settings(spark, CONSTRAINED_CLUSTER_CONF):
        assert to_multiset(
            queries.source_mix(spark, data_dir("sf0.01"))
        ) == to_multiset(actual)


def test_blocks_and_documents_contain_same_words_for_edge_case_rows(
    spark, only_native_steps
):
    rows = [*odd_corpus(), (500, "", "only empty texts")]
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, block_words=64, shard_blocks=50)
    allocations = mix.documents.collect()
    assert_meets_targets(allocations, rows)

    blocks = build_mixed_blocks(docs_df, mix).collect()
    mixed_docs = collect_and_check_passthrough(build_mixed_documents(docs_df, mix))
    block_word_counts = Counter(
        (row.source, word.encode()) for row in blocks for word in row.words
    )
    doc_word_counts = Counter(
        (row["source"], word) for row in mixed_docs for word in split_words(row["text"])
    )
    assert block_word_counts == doc_word_counts
    assert block_word_counts.total() == sum(row.taken for row in allocations)
    assert sorted((row.slot, row.shard) for row in blocks) == [
        (slot, slot // 50) for slot in range(len(blocks))
    ]
    assert (
        max(Counter((b.source, b.epoch) for b in blocks if len(b.words) != 64).values())
        == 1
    )


def test_texts_are_shuffled_once_when_broadcast_is_disabled(spark, cramped):
    docs_df = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    plan = get_physical_plan(build_mixed_documents(docs_df, mix_sources(docs_df)))
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1


def test_shards_sample_sources_by_named_weights_and_blocks_in_random_order(spark):
    rows = [
        (i, generate_text(i, 100), ("a", None, "unnamed")[i % 3]) for i in range(300)
    ]
    options = {"total_share": 0.4, "block_words": 2, "shard_blocks": 100}
    pieces = mix_sources(
        documents(spark, rows), {"a": 3, None: 1}, **options
    ).pieces.collect()
    assert Counter(row.source.name for row in pieces) == {"a": 4500, None: 1500}

    low_weight_pieces = [row for row in pieces if row.source.name is None]
    shard_counts = Counter(row.shard for row in low_weight_pieces).values()
    variance = sum((count - 25) ** 2 for count in shard_counts) / len(shard_counts)
    assert variance == pytest.approx(100 * 0.25 * 0.75, rel=0.5)
    assert len({row.block for row in low_weight_pieces}) == 1500
    assert len({row.doc for row in low_weight_pieces}) == 100


def test_permute_index_is_bijective_for_every_size(spark):
    indexes_df = spark.range(1, 70).withColumn(
        "index", explode(expr("sequence(0, id - 1)"))
    )
    permuted_df = indexes_df.select(
        "id", permute_index(col("index"), col("id"), lit("key"))
    )
    assert to_multiset(permuted_df) == to_multiset(indexes_df)


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(documents(spark, [])).documents.collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, []), (1, -1))
