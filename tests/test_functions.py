"""Tests for column expression helpers."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakesmith.functions.money import (
    to_decimal,
    decimal_sum,
    line_revenue,
    round_to_cents,
)
from lakesmith.functions.statements import (
    extract_first_bronze_table,
    extract_table_names,
    words,
)
from lakesmith.functions.times import elapsed_ms, floor_timestamp, format_year_month
from tests.odd_rows import utc


def values(df, expression):
    return df.select(expression).toArrow().column(0).to_pylist()


@settings(max_examples=15)
@given(
    st.lists(
        st.floats(-1e14, 1e14) | st.integers(-(10**9), 10**9).map(lambda n: n / 20_000)
    )
)
def test_to_decimal_matches_python_decimal(frame, amounts):
    df = frame([(amount,) for amount in amounts], "amount double")
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for x in amounts
    ]
    assert values(df, to_decimal("amount")) == expected


def test_to_decimal_returns_null_for_non_finite_amounts(frame):
    df = frame(
        [(float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "amount double"
    )
    assert values(df, to_decimal("amount")) == [None] * 4


def test_decimal_sum_avoids_floating_point_precision_loss(frame):
    lines = [(9e13, 0.0), *[(0.01, 0.99)] * 1000, (-9e13, 0.0)]
    df = frame(lines, "extendedprice double, discount double")
    assert values(df, decimal_sum(line_revenue())) == [Decimal("0.1")]


def test_round_to_cents_rounds_half_away_from_zero(frame):
    df = frame([(1.005,), (-1.005,), (1.0049,)], "amount double")
    assert values(df, round_to_cents(to_decimal("amount"))) == [1.01, -1.01, 1.0]


def test_time_functions_ignore_session_time_zone(frame, cramped):
    start = utc(1969, 12, 31, 23, 30)
    df = frame(
        [
            (start, start + timedelta(microseconds=offset_us))
            for offset_us in (1999, -1999)
        ],
        "started timestamp, ended timestamp",
    )
    assert values(df, elapsed_ms("started", "ended")) == [1, -1]
    assert (
        values(df, floor_timestamp("started", timedelta(hours=1)))
        == [utc(1969, 12, 31, 23)] * 2
    )


def test_format_year_month(frame):
    df = frame([(date(1, 1, 1),), (date(2099, 12, 31),), (None,)], "day date")
    assert values(df, format_year_month("day")) == ["0001-01", "2099-12", None]


def test_statement_patterns_use_ascii_word_boundaries(frame):
    # The statement text is synthetic.
    df = frame([("égold.a.b, xgold.a.c bronze.tpch.t.silver.u.vé",)], "text string")
    text = col("text")
    assert values(df, extract_table_names(text)) == [
        ["gold.a.b", "bronze.tpch.t", "silver.u.v"]
    ]
    assert values(df, words(text)[0]) == ["gold"]
    assert values(df, extract_first_bronze_table(text, "tpch")) == ["t"]
    assert values(df, extract_first_bronze_table(text, "other")) == [None]


def test_decimal_sum_handles_very_large_amounts(frame):
    df = frame([(1e30,), (0.01,)], "amount double")
    assert values(df, decimal_sum("amount")) == [Decimal(f"{10**30}.01")]
