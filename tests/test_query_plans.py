"""Tests for the physical plan properties that keep queries fast on large tables."""

import re
import shutil
from pathlib import Path
from unittest.mock import patch

import pytest

from lakesmith import Lake
from lakesmith.jobs import JOBS
from lakesmith.operators.merge import upsert_rows
from lakesmith.plans.medallion.bronze import with_provenance
from lakesmith.plans.medallion.reader import inspect_layer
from lakesmith.plans.medallion.silver import build_segment_lines
from lakesmith.plans.runlog import impact
from lakesmith.sources.orders import read_order_source
from tests.support import (
    CONSTRAINED_CLUSTER_CONF,
    to_multiset,
    data_dir,
    get_physical_plan,
    session_settings,
)

# Jobs that do all their work in the plan of the returned DataFrame.
SINGLE_PLAN_JOBS = [
    "approx_run_time_quantiles",
    "catalog_listing",
    "codec_storage_report",
    "current_snapshots",
    "describe_tables",
    "format_codec_audit",
    "order_total_reconcile",
    "refresh_run_report",
    "shipping_priority_by_segment",
    "shipping_priority_from_source",
    "silver_row_accounting",
    "small_file_report",
    "snapshot_expiry_plan",
    "source_key_audit",
    "stale_layers",
    "storage_metrics",
    "unshipped_backlog_daily",
]


def get_node_input_columns(node: str, plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(rf"\) {node}\nInput \S+ (.*)", plan)))
    )


@pytest.mark.parametrize("job", SINGLE_PLAN_JOBS)
def test_plan_avoids_python_and_cross_joins_and_broadcasts_only_hot_keys(
    spark, odd_source, cramped, job
):
    plan = get_physical_plan(JOBS[job](spark, odd_source))
    assert re.findall("Python|Arrow|Cartesian|NestedLoop", plan) == []
    assert get_node_input_columns("BroadcastExchange", plan) <= {"_hot_key", "_salts"}


def test_planning_read_only_queries_triggers_no_spark_jobs(spark):
    low_broadcast_conf = CONSTRAINED_CLUSTER_CONF | {
        "spark.sql.autoBroadcastJoinThreshold": "1k"
    }
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    source_dir = data_dir("sf0.1")
    with session_settings(spark, low_broadcast_conf):
        assert "_salt" not in get_physical_plan(
            JOBS["shipping_priority_from_source"](spark, source_dir)
        )
        assert "_salt" in get_physical_plan(
            build_segment_lines(read_order_source(spark, source_dir))
        )
    assert set(get_job_ids()) <= job_ids_before


def test_rename_impact_scans_query_text_once_without_shuffling_it(
    spark, odd_source, cramped
):
    with patch.object(
        impact, "materialize", wraps=impact.materialize
    ) as materialize_spy:
        result_df = impact.rename_impact(spark, odd_source)
    plans = [
        get_physical_plan(result_df),
        *(get_physical_plan(*call.args) for call in materialize_spy.call_args_list),
    ]
    [parsing_plan] = [plan for plan in plans if "query_text" in plan]
    assert parsing_plan.count("ReadSchema") == 1 and "Exchange" not in parsing_plan


def test_key_audit_does_not_shuffle_amount_or_text_columns(spark, odd_source, cramped):
    shuffled_columns = get_node_input_columns(
        "Exchange", get_physical_plan(JOBS["source_key_audit"](spark, odd_source))
    )
    line_columns = set(read_order_source(spark, odd_source).lineitem.columns)
    assert shuffled_columns & line_columns == {"orderkey", "linenumber", "shipdate"}


def test_inspect_layer_scan_count_is_independent_of_table_count(spark, lake):
    table = lake.bronze("table_0")
    table.replace(spark.range(3).coalesce(1))
    scan_counts = set()
    for start_index, table_count in ((1, 3), (3, 300)):
        for index in range(start_index, table_count):
            shutil.copytree(
                table.location, Path(table.location).with_name(f"table_{index}")
            )
        with patch.object(
            Lake, "table", side_effect=AssertionError("a table was opened")
        ):
            inventory_df = inspect_layer(spark, "bronze", lake.locations["bronze"])
        scan_counts.add(get_physical_plan(inventory_df).count("ReadSchema"))
    assert scan_counts == {3}
    assert re.search(
        r"HashAggregate \S+\n\W*(Project \S+\n\W*)*Scan parquet",
        get_physical_plan(inventory_df),
    )
    assert to_multiset(inventory_df.select("rows_cnt", "data_files")) == {(3, 1): 300}


@pytest.mark.parametrize(
    "job", ["shipping_priority_from_source", "shipping_priority_from_bronze"]
)
def test_ranking_prunes_columns_pushes_down_filters_and_avoids_global_sort(
    spark, odd_source, cramped, job
):
    plan = get_physical_plan(JOBS[job](spark, odd_source))
    for pushed_filter in (
        "EqualTo(mktsegment,BUILDING)",
        "LessThan(orderdate,1995-03-15)",
        "GreaterThan(shipdate,1995-03-15)",
    ):
        assert pushed_filter in plan
    assert (
        sum(columns.count(":") for columns in re.findall("ReadSchema: (.*)", plan))
        == 10
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert len(re.findall(r"hashpartitioning\(orderkey", plan)) == 2


def test_segment_ranking_applies_group_limit_before_shuffle(spark, odd_source):
    plan = get_physical_plan(JOBS["shipping_priority_by_segment"](spark, odd_source))
    assert "row_number(), 10, Partial" in plan


def test_filters_on_renamed_columns_are_pushed_down(spark, lake):
    table = lake.silver("renamed")
    table.replace(spark.range(3))
    table.rename_column("id", "number")
    assert "GreaterThan(id,1)" in get_physical_plan(table.read().filter("number > 1"))


def test_bronze_load_does_not_shuffle(spark, odd_source):
    assert "Exchange" not in get_physical_plan(
        with_provenance(read_order_source(spark, odd_source).lineitem)
    )


def test_silver_joins_are_salted_only_when_broadcast_is_unavailable(spark, request):
    source = read_order_source(spark, data_dir("sf0.01"))
    assert "_salt" not in get_physical_plan(build_segment_lines(source))
    request.getfixturevalue("cramped")
    salted_keys = re.findall(
        r"hashpartitioning\((\w+)#\w+, _salt",
        get_physical_plan(build_segment_lines(source)),
    )
    assert set(salted_keys) == {"orderkey", "custkey"}


def test_small_upsert_does_not_shuffle_target_rows(spark, frame):
    target_df = spark.range(10**9).selectExpr("id AS key", "id AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(
            upsert_rows(target_df, frame([(1, 2)], "key long, value long"), ["key"])
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \S+ (.*)", plan)
    assert not any("_old" in columns for columns in shuffle_inputs)
