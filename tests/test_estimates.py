"""Tests that sketch- and sample-based estimates stay within their error bounds."""

import math

import pytest

from lakesmith.plans.quality import estimates
from lakesmith.plans.runlog.activity import QUANTILES, approx_run_time_quantiles
from tests.support import to_multiset, data_dir, run_sql, write_source


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def source_dir(request, odd_source, tmp_path_factory):
    if request.param == "empty":
        return write_source(tmp_path_factory.mktemp("empty"))
    return odd_source if request.param == "odd" else data_dir("sf0.1")


def test_column_profile(spark, source_dir):
    profile = estimates.approx_column_profile(spark, source_dir).collect()
    assert len(profile) == 33
    tables = {
        name: run_sql(f"FROM {name}", source_dir) for name in estimates.SOURCE_TABLES
    }
    for row in profile:
        column = tables[row.tbl][row.column_name]
        distinct_count = len(column.drop_null().unique())
        assert (row.rows_cnt, row.null_cnt) == (len(column), column.null_count)
        assert row.approx_distinct == pytest.approx(distinct_count, rel=0.03)


def test_hot_join_keys(spark, source_dir):
    exact_sql = " UNION ALL ".join(
        f"""(SELECT '{table}.{column}', {column}, count(*), sum(count(*)) OVER ()::BIGINT AS total
            FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
            QUALIFY 100 * count(*) >= total)"""
        for table, column in estimates.JOIN_COLUMNS
    )
    assert to_multiset(
        estimates.approx_hot_join_keys(spark, source_dir)
    ) == to_multiset(run_sql(exact_sql, source_dir))


def test_run_time_quantiles(spark, source_dir):
    exact_result = run_sql(
        """SELECT source_tag, list(ms / 1000 ORDER BY ms) AS seconds
        FROM (SELECT DISTINCT *, (epoch_us(ended) - epoch_us(started)) // 1000 AS ms FROM run_log)
        WHERE run_state = 'FINISHED' AND ms >= 0 GROUP BY source_tag""",
        source_dir,
    )
    durations = {row["source_tag"]: row["seconds"] for row in exact_result.to_pylist()}
    rows = approx_run_time_quantiles(spark, source_dir).collect()
    assert {row.source_tag: row.runs for row in rows} == {
        k: len(v) for k, v in durations.items()
    }
    for row in rows:
        for column, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * row.runs), 1)
            max_rank = min(math.ceil((quantile + 0.01) * row.runs) + 1, row.runs)
            seconds = durations[row.source_tag]
            assert seconds[min_rank - 1] <= row[column] <= seconds[max_rank - 1]


def test_sampled_totals(spark, source_dir):
    rows = {
        row.scope: row
        for row in estimates.sampled_control_totals(spark, source_dir).collect()
    }
    scopes = {"all": "true", "unshipped": "shipdate > DATE '1995-03-15'"}
    assert rows.keys() == scopes.keys()
    for scope, condition in scopes.items():
        [(count, total, sum_of_squares)] = to_multiset(
            run_sql(
                f"""SELECT count(*), coalesce(sum(x), 0), coalesce(sum(x * x), 0)
                FROM (SELECT *, extendedprice * (1 - discount) AS x FROM src_lineitem)
                WHERE {condition}""",
                source_dir,
            )
        )
        row, true_stderr = rows[scope], 3 * math.sqrt(sum_of_squares)
        assert row.est_rows == 10 * row.sample_rows
        assert abs(row.est_rows - count) <= 15 * math.sqrt(count)
        assert abs(row.est_revenue - total) <= 5 * true_stderr
        if count > 10_000:
            assert row.revenue_stderr == pytest.approx(true_stderr, rel=0.1)
