"""Tests for catalog reports with non-default parameters and on metadata exported from a lake."""

from pyspark.sql.functions import coalesce, col

from lakesmith.plans.catalog import history, inventory, storage
from lakesmith.plans.catalog.export import IDS_PER_TABLE, export_listings
from lakesmith.tables import edits, metadata
from tests.odd_rows import utc
from tests.support import to_multiset


def test_expiry_plan_retains_requested_number_of_versions(spark, odd_source):
    ancestors = (
        history.snapshot_history(spark, odd_source)
        .filter("is_current_ancestor")
        .collect()
    )
    for keep_versions in (1, 4, 30):
        plan_df = history.snapshot_expiry_plan(
            spark, odd_source, utc(2030, 1, 1), keep_versions
        )
        assert to_multiset(
            plan_df.filter("verdict = 'rollback_point'").select("snapshot_id")
        ) == to_multiset(
            [row.snapshot_id] for row in ancestors if 0 < row.steps_back < keep_versions
        )


def test_reports_on_exported_catalog_match_table_metadata(spark, lake, tmp_path):
    table = lake.silver("numbers")
    export_dir = str(tmp_path / "listings")
    table.replace(spark.range(3))
    load_snapshot_id = table.replace(spark.range(100))
    table.add_column("first_try", "int")
    edits.delete_rows(table, col("id") >= 10)
    table.rollback(load_snapshot_id)
    table.add_column("second_try", "int")
    table.rename_column("id", "number")
    edits.delete_rows(table, col("number") < 5)
    export_listings(lake, export_dir)

    local_snapshot_id = col("snapshot_id") % IDS_PER_TABLE
    columns = [local_snapshot_id, "made_current_at", "is_current_ancestor"]
    history_df = history.snapshot_history(spark, export_dir)
    assert to_multiset(history_df.select(columns)) == to_multiset(
        metadata.history(table).select(columns)
    )
    mass_deletes_df = history.mass_delete_recovery_points(spark, export_dir)
    [mass_delete] = mass_deletes_df.collect()
    assert (
        mass_delete.rows_before,
        mass_delete.rows_after,
        mass_delete.still_current,
    ) == (100, 10, False)
    metrics_df = storage.storage_metrics(spark, export_dir)
    assert to_multiset(metrics_df.select("tbl", "rows_cnt")) == to_multiset(
        [("silver.tpch.numbers", 95)]
    )
    changes_df = inventory.schema_change_log(spark, export_dir)
    assert to_multiset(
        changes_df.select("change_kind", coalesce("new_name", "old_name"))
    ) == to_multiset(
        [
            ("add", "first_try"),
            ("drop", "first_try"),
            ("add", "second_try"),
            ("rename", "number"),
        ]
    )
