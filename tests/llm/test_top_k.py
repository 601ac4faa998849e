"""Tests for exact top-k vector search."""

import math
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lakesmith.expected import load_expected_sql
from lakesmith.llm import queries, top_k
from lakesmith.llm.top_k import (
    quantize,
    search_tile,
    compute_segment_summaries,
    top_k_search,
)
from tests.llm.brute_force import best_matches
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_matches_sql, to_multiset, data_dir, get_physical_plan

SCHEMA = "vec_id long, embedding array<long>"


def test_query_matches_expected_sql_without_join(spark):
    source_dir = data_dir("sf0.1")
    result_df = queries.exact_top_k(spark, source_dir)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
    assert_matches_sql(
        result_df.toArrow(),
        load_expected_sql("lakesmith.llm", "best_matches"),
        source_dir,
    )


@pytest.mark.parametrize(("k", "block_values"), [(5, 400), (500, 1 << 20)])
def test_ties_duplicates_and_edge_cases_match_brute_force(frame, k, block_values):
    rng = random.Random(k)
    valid_rows = [(vec_id, rng.choices([-1, 0, 1], k=9)) for vec_id in range(-20, 130)]
    valid_rows += [(vec_id, [2] * 9) for vec_id in range(200, 210)] + [
        (300, [3] * 9)
    ] * 7
    valid_rows += [
        (5, [1, -2]),
        (400, []),
        (401, [0] * 9),
        (402, [2**29 + 1] * 3),
        (403, [2**29, 1]),
    ]
    invalid_rows = [(None, [9] * 9), (500, None), (501, [9, None])]
    vectors_df = with_clashing_columns(frame(valid_rows + invalid_rows, SCHEMA))
    result_df = top_k_search(vectors_df, vectors_df, k, block_values=block_values)
    assert to_multiset(result_df) == to_multiset(
        best_matches(valid_rows, valid_rows, k)
    )


def test_returns_no_rows_for_empty_input_or_self_match_only(frame):
    single_df = frame([(0, [1, 2])], SCHEMA)
    empty_df = frame([], SCHEMA)
    for inputs in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert top_k_search(*inputs).collect() == []


def test_raises_when_scores_could_overflow(frame):
    vectors_df = frame([(0, [2**40]), (1, [2**40])], SCHEMA)
    with pytest.raises(PythonException, match="too long for 64-bit scores"):
        top_k_search(vectors_df, vectors_df).collect()


def test_quantize_floors_values_and_drops_null_or_non_finite_vectors(frame):
    vectors = [[0.5, -0.001], None, [None], [math.nan], [math.inf], [-math.inf], []]
    quantized = quantize(
        frame(enumerate(vectors), "vec_id long, embedding array<float>")
    ).collect()
    assert dict(quantized) == {0: [128, -1], 6: []}


def test_bounds_prune_most_candidates_for_structured_vectors():
    rng = np.random.default_rng(0)
    base_vectors = np.repeat(rng.integers(-99, 99, (4000, 16)), 4, axis=1)
    vectors = (base_vectors + rng.integers(-9, 9, base_vectors.shape)).tolist()
    table = pa.table({"vec_id": range(4000), "tag": range(4000), "embedding": vectors})
    with patch.object(top_k, "_scores", wraps=top_k._scores) as scores_spy:
        hits = search_tile(table.slice(0, 8), table, 5)
    assert sum(len(call.args[-1]) for call in scores_spy.call_args_list) < 400
    expected = best_matches(list(enumerate(vectors[:8])), list(enumerate(vectors)), 5)
    assert to_multiset(hits.drop_columns("query_tag")) == to_multiset(
        (hit[0], *hit[2:]) for hit in expected
    )


@given(
    st.lists(
        st.tuples(st.integers(-300, 300), st.integers(-300, 300)),
        min_size=1,
        max_size=70,
    )
)
def test_segment_summaries_give_progressively_tighter_lower_bounds(components):
    pair = np.array(components, float).T
    distances = [
        ((level[0] - level[1]) ** 2).sum()
        for level in (*compute_segment_summaries(pair), pair)
    ]
    assert (np.diff(distances) >= -1e-6).all()
