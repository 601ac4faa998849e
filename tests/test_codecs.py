"""Tests for the compression codec benchmarks and their reports."""

import time
from unittest.mock import patch

import pytest

from lakesmith.expected import load_expected_sql
from lakesmith.plans.codecs import comparison, estimate
from lakesmith.plans.medallion.bronze import load_bronze
from lakesmith.plans.runlog import trials
from lakesmith.sources.orders import OrderTables
from lakesmith.tables import metadata, reports
from tests.support import (
    to_multiset,
    get_file_codecs,
    data_dir,
    data_files,
    run_sql,
    write_source,
)


def test_results_match_across_codecs_and_lake_codec_is_preserved(
    spark, odd_source, lake
):
    expected_sql = load_expected_sql("lakesmith.plans.medallion", "layer_totals")
    totals = run_sql(expected_sql, odd_source).to_pylist()
    rows_cnt = sum(row["rows_cnt"] for row in totals if row["tbl"].startswith("bronze"))
    [top_revenue] = [row["revenue"] for row in totals if row["tbl"].startswith("gold")]

    codecs = ["zstd", "GZIP", "SNAPPY", "NONE"]
    with patch.object(
        comparison, "read_bronze", wraps=comparison.read_bronze
    ) as read_spy:
        results = comparison.codec_comparison(spark, odd_source, lake, codecs).collect()
    uses_lake_locations = [
        call.args[0].locations == lake.locations for call in read_spy.call_args_list
    ]
    assert uses_lake_locations == [False, True, True, True, True]
    scorecard_df = trials.build_codec_scorecard(
        lake.gold(comparison.TRIAL_LOG).read(), trials.CODECS
    )
    assert to_multiset(scorecard_df.select("cold_runs", "warm_runs")) == {(1, 3): 4}
    assert to_multiset(row[:3] for row in results) == to_multiset(
        (codec, rows_cnt, top_revenue) for codec in trials.CODECS
    )
    assert all(row.write_sec > 0 and row.query_sec > 0 for row in results)
    assert get_file_codecs(lake.bronze("lineitem")) == {"ZSTD"}
    assert (
        len({file.stat().st_size for file in data_files(lake.bronze("lineitem"))}) == 4
    )


def test_warmup_runs_one_query_and_skips_reports(spark, odd_source, lake):
    with (
        patch.object(
            comparison, "shipping_priority", wraps=comparison.shipping_priority
        ) as query_spy,
        patch.object(metadata, "files", wraps=metadata.files) as files_spy,
    ):
        comparison.codec_comparison(spark, odd_source, lake, ["GZIP"])
    [scorecard] = trials.build_codec_scorecard(
        lake.gold(comparison.TRIAL_LOG).read(), ["GZIP"]
    ).collect()
    assert query_spy.call_count == 1 + scorecard.cold_runs + scorecard.warm_runs == 5
    assert files_spy.call_count == scorecard.loads == 3


def test_repeated_trials_append_results_and_appear_in_reports(spark, odd_source, lake):
    for _ in range(2):
        assert (
            comparison.codec_comparison(spark, odd_source, lake, ["GZIP"], 2).count()
            == 1
        )
    assert lake.gold(comparison.TRIAL_RESULTS).read().count() == 2
    log_df = lake.gold(comparison.TRIAL_LOG).read()
    loaded_tables_df = trials.extract_write_times(log_df).select("tbl")
    assert to_multiset(loaded_tables_df) == to_multiset(
        [["customer"], ["orders"], ["lineitem"]] * 2
    )
    [scorecard] = trials.build_codec_scorecard(log_df, ["GZIP"]).collect()
    assert (scorecard.loads, scorecard.cold_runs, scorecard.warm_runs) == (6, 2, 4)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (trials.write_time_report, trials.WRITE_TIMES),
        (trials.query_time_report, trials.QUERY_TIMES),
    ],
)
def test_report_retains_previous_runs_and_returns_only_current_run(
    spark, odd_source, lake, job, name
):
    first_run, second_run = (job(spark, odd_source, lake).collect() for _ in range(2))
    assert first_run == second_run == sorted(first_run, key=lambda row: row.created)
    assert to_multiset(lake.gold(name).read().collect()) == to_multiset(first_run * 2)


def test_estimate_approximates_full_load_for_every_codec(spark, lake):
    source_dir = data_dir("sf0.1")
    write_seconds = {}
    sizes = {}
    for codec in ("ZSTD", *trials.CODECS):
        start_time = time.perf_counter()
        for name in OrderTables._fields:
            load_bronze(lake.with_codec("bronze", codec), source_dir, name)
        write_seconds[codec] = time.perf_counter() - start_time
        file_summary_df = reports.union_table_reports(
            lake.tables("bronze").values(), reports.file_summary
        )
        sizes[codec] = sum(summary.bytes for summary in file_summary_df.collect())

    estimates = {
        row.codec: row
        for row in estimate.codec_size_estimate(spark, source_dir).collect()
    }
    for codec, row in estimates.items():
        assert row.sample_rows == pytest.approx(row.rows_cnt / 10, rel=0.01)
        assert row.est_bytes == pytest.approx(
            sizes[codec], rel=0.25 if codec == "NONE" else 0.1
        )
        assert write_seconds[codec] / 4 < row.est_write_sec < write_seconds[codec] * 4
    assert (
        estimates["ZSTD"].est_bytes
        < estimates["SNAPPY"].est_bytes
        < estimates["NONE"].est_bytes
    )
    assert [codec for codec, row in estimates.items() if row.recommended] in (
        ["ZSTD"],
        ["GZIP"],
    )


@pytest.mark.parametrize(
    ("in_use", "gzip_seconds", "best"),
    [
        ("gzip", 11, "GZIP"),
        ("gzip", 14, "ZSTD"),
        ("zstd", 9, "ZSTD"),
        ("none", 9, "GZIP"),
    ],
)
def test_recommends_codec_change_only_for_significant_improvement(
    in_use, gzip_seconds, best
):
    sizes = {"GZIP": 100, "ZSTD": 105, "NONE": 250}
    assert (
        estimate.recommend_codec(
            sizes, {"GZIP": gzip_seconds, "ZSTD": 10, "NONE": 1}, in_use
        )
        == best
    )


@pytest.mark.parametrize(("rows", "files"), [(4000, 1), (200_000, 50)])
def test_sample_size_matches_fraction_and_covers_every_file(
    spark, tmp_path, rows, files
):
    spark.range(0, rows, 1, files).write.parquet(str(tmp_path / "numbers"))
    for fraction in (0.01, 0.1, 0.7):
        sample = estimate.draw_sample(
            spark.read.parquet(str(tmp_path / "numbers")), fraction
        )
        assert sample.total_rows == rows
        assert sample.sample_rows == pytest.approx(rows * fraction, rel=0.05)
        assert len(to_multiset(sample.rows.selectExpr("id DIV 400"))) == rows // 400


def test_comparison_and_estimate_handle_empty_source(spark, tmp_path):
    source_dir = write_source(tmp_path)
    [trial] = comparison.codec_comparison(spark, source_dir, codecs=["ZSTD"]).collect()
    [size_estimate] = estimate.codec_size_estimate(
        spark, source_dir, ["ZSTD"]
    ).collect()
    assert (trial.rows_cnt, trial.top_revenue) == (0, None)
    assert (size_estimate.rows_cnt, size_estimate.recommended) == (0, True)
