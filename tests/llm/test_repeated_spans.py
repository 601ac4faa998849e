"""Tests for substring deduplication using suffix automata and suffix arrays."""

import hashlib
import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakesmith.expected import load_expected_sql
from lakesmith.llm import queries, staging
from lakesmith.llm.documents import annotate
from lakesmith.llm.passages import find_passages
from lakesmith.llm.substring_dedup import dedup_substrings
from lakesmith.llm.suffix_array import (
    compute_q_grams,
    shares_prefix_with_previous,
    build_suffix_array,
)
from lakesmith.llm.suffix_array_dedup import dedup_byte_strings
from lakesmith.llm.suffix_automaton import build_automaton, matching_statistics
from lakesmith.llm.windows import ByteWindows, WordWindows
from tests.llm.brute_force import remove_repeated_spans, split_words
from tests.llm.corpora import (
    documents,
    key_of,
    make_document_rows,
    odd_corpus,
    collect_and_check_passthrough,
    generate_text,
    load_sample_corpus,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    data_dir,
    count_shuffled_rows,
    session_settings,
)

symbol_lists = st.lists(st.integers(0, 2), max_size=30)


def assert_words_removed(spark, rows, size=20, **options):
    expected = remove_repeated_spans(
        rows, lambda text: tuple(split_words(text)), size, True
    )
    actual = collect_and_check_passthrough(
        dedup_substrings(documents(spark, rows), size, **options)
    )
    assert len(actual) == len(rows)
    for row in actual:
        remaining, spans = expected[key_of(row)]
        assert [(span["begin"], span["end"]) for span in row["removed_spans"]] == spans
        assert split_words(row["kept_text"]) == remaining
        assert (
            row["n_words"]
            == len(remaining) + row["n_removed"]
            == len(split_words(row["text"]))
        )
        assert spans or row["kept_text"] == (row["text"] or "")


def assert_bytes_removed(spark, rows, size=50, **options):
    expected = remove_repeated_spans(rows, str.encode, size, False)
    actual = collect_and_check_passthrough(
        dedup_byte_strings(documents(spark, rows), size, **options)
    )
    assert len(actual) == len(rows)
    for row in actual:
        remaining, spans = expected[key_of(row)]
        assert [(span["begin"], span["end"]) for span in row["removed_spans"]] == spans
        assert row["kept_bytes"] == bytes(remaining)
        assert row["n_bytes"] == len(remaining) + row["n_removed"]


def make_small_vocabulary_corpus(separator: str) -> list[tuple]:
    """Build a corpus from three tokens, so windows repeat by chance and a few seeds dominate."""
    rng = random.Random(4)
    return make_document_rows(
        separator.join(rng.choices("abc", k=120)) for _ in range(40)
    )


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 600, "broadcast_shards": 3}])
def test_broadcast_and_local_automata_remove_same_words(spark, options):
    assert_words_removed(spark, odd_corpus(), **options)


def test_removes_only_byte_spans_seen_in_earlier_documents(spark):
    assert_bytes_removed(spark, odd_corpus(), shard_bytes=2000)


def test_removes_all_repeated_words_in_skewed_shards(spark, cramped):
    assert_words_removed(
        spark, make_small_vocabulary_corpus(" "), 8, shard_bytes=600, broadcast_shards=2
    )


def test_removes_all_repeated_bytes_in_skewed_shards(spark, cramped):
    assert_bytes_removed(spark, make_small_vocabulary_corpus(""), 9, shard_bytes=300)


def test_frequent_seeds_skew_only_some_shards(spark):
    docs_df = documents(spark, make_small_vocabulary_corpus(" "))
    passages = find_passages(
        docs_df, WordWindows(8), within_documents=True, shard_bytes=600
    )
    assert {row.is_crowded for row in passages.shards.collect()} == {True, False}


def test_passages_in_small_shards_are_shuffled_once(spark):
    docs_df = documents(spark, odd_corpus())
    with patch.object(
        staging, "materialize", wraps=staging.materialize
    ) as materialize_spy:
        passages = find_passages(
            docs_df, ByteWindows(50), within_documents=False, shard_bytes=1 << 18
        )
        spans_df = passages.repeats_by_shard(lambda shard: ([], [], []))
    step_dfs = [spans_df, *(call.args[0] for call in materialize_spy.call_args_list)]
    num_shuffled = sum(count_shuffled_rows(df, "content", "start") for df in step_dfs)
    assert num_shuffled == passages.occurrences.count() > 0


@pytest.mark.parametrize(
    ("assert_removed", "windows"),
    [(assert_words_removed, WordWindows(20)), (assert_bytes_removed, ByteWindows(50))],
)
def test_hot_passage_is_aggregated_before_sharding(spark, assert_removed, windows):
    footer = generate_text(2, 60, 60)
    footer_rows = [
        (300 + seed, f"{generate_text(300 + seed, 3)} {footer}", "web")
        for seed in range(300)
    ]
    rows = [
        *odd_corpus(),
        *footer_rows,
        *make_document_rows(f"{prefix} {generate_text(40, 5000)}" for prefix in "ab"),
    ]
    docs_df = documents(spark, rows)
    passages = find_passages(docs_df, windows, within_documents=False, shard_bytes=2000)
    assert passages.heavy.count() > 5 * passages.merged.count() > 0
    assert (
        max(row[1] for row in passages.light.groupBy("shard").sum("bytes").collect())
        <= 8000
    )
    assert_removed(spark, rows, shard_bytes=2000)


def test_hot_passage_adds_no_shuffle_for_other_passages(spark, cramped):
    texts = [
        f"{generate_text(seed, 3)} {generate_text(2, 12)}" for seed in range(300, 600)
    ]
    docs_df = documents(
        spark,
        make_document_rows(
            [*texts, *(f"{prefix} {generate_text(1, 200)}" for prefix in "ab")]
        ),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        passages = find_passages(
            docs_df, ByteWindows(50), within_documents=False, shard_bytes=2000
        )
        assert passages.heavy.count() > 0 and passages.light.count() > 0
        assert count_shuffled_rows(passages.light, "content") == 0


def test_seed_range_is_bounded_by_corpus_size(spark):
    text = generate_text(1, 300)
    docs_df = documents(spark, make_document_rows([text]))
    windows = find_passages(
        docs_df, ByteWindows(50), within_documents=False, shard_bytes=2000
    ).windows
    seeds = windows.seed_runs(text.encode())[1]
    assert len(seeds) * 100 < seeds.max() <= 16 * len(text.encode())


@pytest.mark.parametrize("assert_removed", [assert_words_removed, assert_bytes_removed])
def test_seed_collisions_do_not_affect_results(spark, assert_removed):
    with patch("lakesmith.llm.passages._SEED_VALUES_PER_BYTE", 0):
        assert_removed(spark, odd_corpus(), shard_bytes=1 << 20)


def test_spans_are_merged_before_joining_to_documents(spark):
    text = generate_text(1, 200)
    docs_df = documents(
        spark, make_document_rows([f"a{text}", f"b{text}{text}-{text}"])
    )
    with patch("lakesmith.llm.passages.annotate", wraps=annotate) as annotate_spy:
        dedup_byte_strings(docs_df)
    [actual] = annotate_spy.call_args.args[1].collect()
    size = len(text.encode())
    assert list(map(tuple, actual.spans)) == [
        (1, 2 * size + 1),
        (2 * size + 2, 3 * size + 2),
    ]


@pytest.mark.parametrize("assert_removed", [assert_words_removed, assert_bytes_removed])
def test_empty_input_returns_no_rows(spark, assert_removed):
    assert_removed(spark, [])


def test_substring_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    expected_sql = load_expected_sql("lakesmith.llm", "words_without_repeats")
    assert_matches_sql(
        queries.substring_dedup(spark, input_dir).toArrow(), expected_sql, input_dir
    )


def test_suffix_array_query_matches_brute_force(spark):
    expected = []
    results = remove_repeated_spans(load_sample_corpus(), str.encode, 50, False)
    for (doc_id, text), (remaining, spans) in results.items():
        size = len(text.encode())
        digest = hashlib.sha256(bytes(remaining)).hexdigest()
        expected.append((doc_id, size, size - len(remaining), len(spans), digest))
    assert to_multiset(
        queries.suffix_array_dedup(spark, data_dir("sf0.001"))
    ) == to_multiset(expected)


@given(st.text("ab", max_size=120).map(str.encode), st.integers(1, 14))
def test_identical_windows_have_same_seed_and_distinct_runs(text, size):
    starts, seeds = ByteWindows(size).seed_runs(text)
    runs_by_window = {}
    for offset in range(len(text) - size + 1):
        run = np.searchsorted(starts, offset, "right") - 1
        runs_by_window.setdefault(text[offset : offset + size], []).append(run)
    for runs in runs_by_window.values():
        assert len(set(runs)) == len(runs)
        assert len(set(seeds[runs])) == 1


@given(symbol_lists.filter(len), st.lists(symbol_lists, max_size=3), st.integers(0, 30))
def test_matching_statistics_returns_longest_matches_before_cutoff(
    reference, texts, cutoff
):
    prefix = bytes(reference[:cutoff])
    expected = [
        max(size for size in range(end + 1) if bytes(text[end - size : end]) in prefix)
        for text in texts
        for end in range(1, len(text) + 1)
    ]
    symbols = np.array(sum(texts, []), int)
    sizes = np.array([len(text) for text in texts], int)
    actual = matching_statistics(
        build_automaton(reference), symbols, sizes, np.full(len(symbols), cutoff)
    )
    assert actual.tolist() == expected


@given(
    st.lists(
        st.sampled_from([b"a" * 9, b"ab" * 6, b"\xff", b"\0" * 5]), max_size=25
    ).map(b"".join),
    st.integers(1, 70),
    st.integers(1, 40),
)
def test_bucket_refinement_sorts_suffixes(text, depth, batch_size):
    q_grams = compute_q_grams(text)
    suffixes = build_suffix_array(q_grams, depth, batch_size)
    prefixes = [
        text[offset : offset + depth].ljust(depth, b"\0") for offset in suffixes
    ]
    assert sorted(suffixes) == list(range(len(text)))
    assert prefixes == sorted(prefixes)

    unpadded_suffixes = suffixes[suffixes + depth <= len(text)]
    prefixes = [text[offset : offset + depth] for offset in unpadded_suffixes]
    expected = [
        prefix == previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]
    assert (
        shares_prefix_with_previous(q_grams, unpadded_suffixes, depth).tolist()
        == expected
    )
