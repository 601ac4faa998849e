"""Tests for the audit records of refreshes, migrations and recoveries, and for restore points."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from lakesmith import Table, errors
from lakesmith.plans.medallion import silver
from lakesmith.plans.medallion.refresh import (
    REFRESH_AUDIT,
    RefreshAttempt,
    get_layer_tables,
)
from lakesmith.plans.versions import change_feed, deletes, evolution
from lakesmith.plans.versions.restore_points import (
    roll_back_to_restore_point,
    save_restore_point,
)
from lakesmith.sources.orders import read_for_loading
from lakesmith.tables import metadata
from tests.support import SimulatedCrash, to_multiset, data_files


def test_refresh_appends_audit_records_even_if_reconciliation_fails(
    spark, odd_source, lake
):
    source = read_for_loading(spark, odd_source)
    incomplete_source = source | {
        "lineitem": source["lineitem"].filter("orderkey <> 100")
    }
    with pytest.raises(errors.ReconciliationError):
        RefreshAttempt.start(lake.with_codec("bronze", "gzip")).run(
            incomplete_source, truth=source
        )
    RefreshAttempt.start(lake).run(source)

    audit_df = lake.gold(REFRESH_AUDIT).read()
    assert to_multiset(audit_df.select("run_no", "diff_rows").dropna()) == to_multiset(
        [(1, 2), (2, 0)]
    )
    format_counts = to_multiset(audit_df.select("file_format", "codec"))
    assert format_counts == {("PARQUET", "gzip"): 3, ("PARQUET", "zstd"): 9}
    assert to_multiset(
        audit_df.filter("run_no = 2").select("tbl", "rows_cnt")
    ) == to_multiset(
        (table.name, table.read().count()) for table in get_layer_tables(lake)
    )


def test_migration_records_previews_and_unresolved_old_column_name(
    spark, odd_source, lake
):
    orders_df = evolution.evolve_and_backfill(spark, odd_source, lake)
    lowest_keys = sorted(row.orderkey for row in orders_df.collect())[:3]
    last_columns = {
        "after_add": ["shippriority", "orderpriority"],
        "after_rename": ["ship_priority", "orderpriority"],
        "first_snapshot": ["orderdate", "shippriority"],
    }
    previews = lake.gold(evolution.EVOLUTION_PREVIEWS).read().collect()
    assert sorted(row[:2] for row in previews) == [
        (stage, key) for stage in last_columns for key in lowest_keys
    ]
    for stage, _, order_json in previews:
        order = json.loads(order_json)
        assert list(order)[-2:] == last_columns[stage]
        assert stage == "after_rename" or order.get("orderpriority") is None

    steps = sorted(lake.gold(evolution.EVOLUTION_AUDIT).read().collect())
    assert [step.old_name_resolves for step in steps] == [True, True, True, False, True]
    assert steps[0].committed_at == steps[1].committed_at < steps[2].committed_at


def test_recovery_records_deleted_row_count_and_history(spark, odd_source, lake):
    row_counts = dict(
        row[:2] for row in deletes.delete_and_recover(spark, odd_source, lake).collect()
    )
    affected_df = metadata.affected_rows(lake.silver(silver.ORDER_LINES))
    assert to_multiset(affected_df) == to_multiset(
        [(2, "delete", row_counts["before"] - row_counts["after_delete"])]
    )
    history_df = (
        lake.gold(deletes.RECOVERY_HISTORY)
        .read()
        .select("operation", "is_current_ancestor")
    )
    assert to_multiset(history_df) == to_multiset([("append", True), ("delete", False)])


def test_merge_records_matched_row_count(spark, odd_source, lake):
    matched_count = (
        change_feed.merge_update_matched(spark, odd_source, lake)
        .filter("matched")
        .count()
    )
    affected_df = metadata.affected_rows(lake.silver(silver.SEGMENT_ORDERS))
    assert matched_count and to_multiset(affected_df) == to_multiset(
        [(2, "overwrite", matched_count)]
    )


@pytest.fixture
def moved_on(spark, lake):
    """Create three tables, save a restore point, then append to the first two."""
    tables = [lake.bronze("first"), lake.silver("second"), lake.gold("third")]
    for table in tables:
        table.replace(spark.range(2))
    save_restore_point(lake, "good", tables)
    for table in tables[:2]:
        table.append(spark.range(5))
    return tables


def test_interrupted_restore_completes_on_retry(lake, moved_on):
    files_before = list(map(data_files, moved_on))
    original_rollback = Table.rollback

    def crash_at_silver(table, snapshot_id):
        if table.name == "silver.second":
            raise SimulatedCrash
        original_rollback(table, snapshot_id)

    with patch.object(Table, "rollback", crash_at_silver), pytest.raises(
        SimulatedCrash
    ):
        roll_back_to_restore_point(lake, "good")
    assert roll_back_to_restore_point(lake, "good") == ["silver.second"]
    assert roll_back_to_restore_point(lake, "good") == []
    assert [table.read().count() for table in moved_on] == [2, 2, 2]
    assert (moved_on[0].read(2).count(), moved_on[2].current().entry_no) == (7, 1)
    assert list(map(data_files, moved_on)) == files_before


def test_restore_makes_no_changes_if_any_snapshot_is_missing(spark, lake, moved_on):
    moved_on[2].replace(spark.range(1).select(lit("new")))
    with pytest.raises(errors.UnknownSnapshotError):
        roll_back_to_restore_point(lake, "good")
    assert moved_on[0].read().count() == 7
    with pytest.raises(errors.LakeError, match="no restore point"):
        roll_back_to_restore_point(lake, "other")
    with pytest.raises(errors.LakeError, match="already"):
        save_restore_point(lake, "good", moved_on)
