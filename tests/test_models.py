"""Tests that the models are accurate on held-out data and free of data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest

from lakesmith.plans.models.late_shipments import late_shipment_model
from lakesmith.plans.models.run_times import run_time_model
from tests import odd_rows
from tests.support import to_multiset, data_dir, run_sql, write_source

SCORED_ORDERS = (44, 45)
SCORED_FROM = odd_rows.utc(2025, 3, 22)


def test_late_shipment_model_auc_and_calibration(spark):
    source_dir = data_dir("sf0.01")
    predictions = late_shipment_model(spark, source_dir).toArrow()
    holdout_sql = """
        SELECT orderkey, linenumber, commitdate, shipdate > commitdate AS is_late
        FROM src_lineitem JOIN src_orders USING (orderkey)
        WHERE orderdate >= DATE '1995-07-01' AND is_late IS NOT NULL"""
    assert to_multiset(predictions.drop_columns("p_late")) == to_multiset(
        run_sql(holdout_sql, source_dir)
    )

    lines = predictions.to_pandas()
    late_count = lines.is_late.sum()
    on_time_count = (~lines.is_late).sum()
    mann_whitney_u = (
        lines.p_late.rank()[lines.is_late].sum() - late_count * (late_count + 1) / 2
    )
    assert mann_whitney_u / (late_count * on_time_count) > 0.85
    assert lines.p_late.mean() == pytest.approx(lines.is_late.mean(), abs=0.03)


def test_run_time_model_outperforms_median_baseline(spark):
    source_dir = data_dir("sf0.01")
    durations = run_sql(
        """SELECT DISTINCT query_id, created, (epoch_us(ended) - epoch_us(started)) // 1000 AS ms
        FROM run_log WHERE run_state = 'FINISHED' AND ms > 0""",
        source_dir,
    ).to_pandas()
    is_train = durations.created < SCORED_FROM
    predictions = run_time_model(spark, source_dir).toArrow().to_pandas()
    assert sorted(predictions.query_id) == sorted(durations.query_id[~is_train])
    assert predictions.is_slow.equals(
        predictions.exec_sec > 3 * predictions.predicted_sec
    )

    def mean_abs_log_error(predicted):
        return np.abs(np.log(predicted / predictions.exec_sec)).mean()

    assert mean_abs_log_error(predictions.predicted_sec) < 0.25 * mean_abs_log_error(
        durations.ms[is_train].median() / 1000
    )


def test_holdout_ship_dates_do_not_leak_into_predictions(spark, odd_source, tmp_path):
    shipped_early = {
        "shipdate": date(1990, 1, 1),
        "receiptdate": None,
        "returnflag": "R",
    }
    lines = [
        line | shipped_early if line["orderkey"] in SCORED_ORDERS else line
        for line in odd_rows.LINES
    ]
    modified_source = write_source(
        tmp_path, src_orders=odd_rows.ORDERS, src_lineitem=lines
    )
    original, modified = (
        dict(late_shipment_model(spark, source).select("orderkey", "p_late").collect())
        for source in (odd_source, modified_source)
    )
    assert original == modified and sorted(original) == list(SCORED_ORDERS)
    assert all(0 <= p_late <= 1 for p_late in original.values())


def test_holdout_durations_do_not_leak_into_predictions(spark, odd_source, tmp_path):
    statements = [
        (
            row
            if row["created"] < SCORED_FROM
            else row | {"ended": row["started"] + timedelta(1)}
        )
        for row in odd_rows.STATEMENTS
    ]
    original, modified = (
        dict(
            run_time_model(spark, source).select("query_id", "predicted_sec").collect()
        )
        for source in (odd_source, write_source(tmp_path, run_log=statements))
    )
    assert original == modified and len(original) == 4
    assert all(0 < seconds < float("inf") for seconds in original.values())


@pytest.mark.parametrize("past_rows", [0, 1])
def test_models_handle_empty_or_single_row_training_set(spark, tmp_path, past_rows):
    source_dir = write_source(
        tmp_path,
        src_orders=odd_rows.ORDERS,
        src_lineitem=[odd_rows.line(44), *[odd_rows.line(1)] * past_rows],
        run_log=[odd_rows.STATEMENTS[-1], *odd_rows.STATEMENTS[:past_rows]],
    )
    [line] = late_shipment_model(spark, source_dir).collect()
    [statement] = run_time_model(spark, source_dir).collect()
    assert 0 <= line.p_late <= 0.5
    assert statement.predicted_sec == 1.0


def test_run_time_model_handles_high_cardinality_table_names(spark, tmp_path):
    statements = [
        odd_rows.make_statement(
            "shell", f"SELECT 1 FROM gold.x.t{n}", day * 86_400, 0.25 * 2 ** (n % 9)
        )
        for n in range(5000)
        for day in (0, 20)
    ]
    predictions = run_time_model(
        spark, write_source(tmp_path, run_log=statements)
    ).toPandas()
    assert len(predictions) == 5000 and not predictions.is_slow.any()
    assert np.abs(np.log(predictions.predicted_sec / predictions.exec_sec)).max() < 0.1
