"""Registry of all jobs, grouped by purpose and indexed by name."""

from lakesmith.plans.catalog import export, freshness, history, inventory, storage
from lakesmith.plans.codecs import comparison, estimate
from lakesmith.plans.marts import backlog, monthly, rankings
from lakesmith.plans.medallion import (
    bronze,
    direct,
    erasure,
    gold,
    incremental,
    landing,
    partitioned,
    reader,
    refresh,
    silver,
)
from lakesmith.plans.models import late_shipments, run_times
from lakesmith.plans.quality import audit, estimates, reconcile
from lakesmith.plans.runlog import activity, impact, trials
from lakesmith.plans.versions import change_feed, deletes, evolution, upkeep
from lakesmith.streaming import changes, layers, matching, monitoring, ranking

JOB_GROUPS = {
    "Building the layers": (
        refresh.medallion_refresh,
        refresh.medallion_resume,
        refresh.refresh_from_prefixed_source,
        bronze.bronze_ingest_customer,
        bronze.bronze_ingest_orders,
        bronze.bronze_ingest_lineitem,
        landing.bronze_ingest_delimited,
        partitioned.bronze_partition_by_ship_month,
        partitioned.late_lines_partition_reload,
        reader.bronze_inspect,
        silver.silver_building_orders,
        silver.silver_order_lines,
        gold.gold_shipping_priority,
        incremental.gold_incremental_refresh,
        erasure.delete_customers_across_layers,
    ),
    "Rankings and marts": (
        direct.shipping_priority_from_source,
        reader.shipping_priority_from_bronze,
        rankings.shipping_priority_by_segment,
        rankings.shipping_priority_by_cutoff,
        rankings.shipping_priority_as_of,
        rankings.unshipped_order_ranking,
        backlog.unshipped_backlog_daily,
        monthly.segment_month_revenue,
    ),
    "Changing and recovering tables": (
        evolution.evolve_and_backfill,
        evolution.evolution_audit_log,
        evolution.backfill_priority_distribution,
        evolution.add_column_mixed_read,
        evolution.time_travel_read,
        change_feed.merge_update_matched,
        change_feed.merge_source_conflicts,
        change_feed.merge_upsert_orders,
        change_feed.version_diff,
        change_feed.order_version_history,
        deletes.delete_where,
        deletes.delete_and_recover,
        deletes.rollback_then_commit,
        deletes.restore_deleted_rows,
        upkeep.compact_small_files,
        upkeep.reclaimable_space,
    ),
    "Checks": (
        audit.source_key_audit,
        audit.silver_row_accounting,
        reconcile.order_total_reconcile,
        estimates.approx_column_profile,
        estimates.approx_hot_join_keys,
        estimates.sampled_control_totals,
    ),
    "Catalog reports": (
        inventory.catalog_listing,
        inventory.describe_tables,
        inventory.schema_change_log,
        storage.storage_metrics,
        storage.format_codec_audit,
        storage.small_file_report,
        storage.codec_storage_report,
        freshness.current_snapshots,
        freshness.stale_layers,
        history.snapshot_history,
        history.rollback_fork_points,
        history.snapshot_as_of,
        history.mass_delete_recovery_points,
        history.snapshot_expiry_plan,
        export.layer_catalog_metrics,
    ),
    "Codecs and the statement log": (
        comparison.codec_comparison,
        estimate.codec_size_estimate,
        trials.write_time_report,
        trials.query_time_report,
        trials.codec_scorecard,
        trials.benchmark_interference,
        activity.refresh_run_report,
        activity.approx_run_time_quantiles,
        impact.table_lineage,
        impact.rename_impact,
    ),
    "Streams": (
        layers.stream_bronze_ingest,
        layers.stream_silver_order_lines,
        layers.stream_gold_shipping_priority,
        ranking.stream_gold_from_order_changes,
        matching.stream_orders_with_lines,
        changes.stream_order_upsert,
        monitoring.stream_hourly_run_times,
    ),
    "Forecasts": (late_shipments.late_shipment_model, run_times.run_time_model),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
