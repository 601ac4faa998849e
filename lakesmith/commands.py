"""Routine operations on an existing lake, each also exposed as a CLI command."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakesmith.plans.catalog.export import export_listings
from lakesmith.plans.medallion import refresh as refreshing
from lakesmith.plans.medallion.bronze import (
    SOURCE_LABEL,
    read_bronze,
    read_shipped_after,
)
from lakesmith.plans.medallion.direct import shipping_priority
from lakesmith.plans.medallion.erasure import delete_customers
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS, Question
from lakesmith.plans.versions.evolution import backfill_column
from lakesmith.plans.versions.restore_points import (
    roll_back_to_restore_point,
    save_restore_point,
)
from lakesmith.sources.orders import OrderTables, read_for_loading, read_prefixed_source
from lakesmith.tables import census, compaction, edits, metadata, recovery, reports
from lakesmith.tables.lake import Lake
from lakesmith.tables.table import Table

logger = logging.getLogger(__name__)


def refresh(
    lake: Lake,
    source_dir: str,
    question: Question = DEFAULT_RANKING_PARAMS,
    label: str = SOURCE_LABEL,
    prefixed: bool = False,
    by_ship_month: bool = False,
) -> DataFrame:
    """Rebuild all layers and show table metrics. Fail if Gold does not match the source."""
    source = _read_source_tables(lake, source_dir, prefixed)
    refreshing.RefreshAttempt.start(lake, question, label, by_ship_month).run(source)
    return refreshing.compute_layer_metrics(lake)


def resume(lake: Lake, source_dir: str, prefixed: bool = False) -> DataFrame:
    """Resume the latest refresh, skipping tables it has already committed."""
    refreshing.RefreshAttempt.resume(lake).run(
        _read_source_tables(lake, source_dir, prefixed)
    )
    return refreshing.compute_layer_metrics(lake)


def check(
    lake: Lake,
    source_dir: str,
    question: Question = DEFAULT_RANKING_PARAMS,
    prefixed: bool = False,
) -> None:
    """Reconcile the stored Gold table with the source. Fail and show any mismatched rows."""
    source = OrderTables(**_read_source_tables(lake, source_dir, prefixed))
    refreshing.validate_gold(lake, shipping_priority(source, question))


def rank(lake: Lake, question: Question = DEFAULT_RANKING_PARAMS) -> DataFrame:
    """Rank unshipped orders using only the stored Bronze tables."""
    unshipped_df = read_shipped_after(lake, question.cutoff)
    return shipping_priority(
        read_bronze(lake)._replace(lineitem=unshipped_df), question
    )


def metrics(lake: Lake) -> DataFrame:
    """Show row count, revenue, file count and size for the six medallion tables."""
    return refreshing.compute_layer_metrics(lake)


def formats(lake: Lake) -> DataFrame:
    """Show the file format and codec of every table in the namespace."""
    return reports.get_format_settings(
        table for layer in lake.locations for table in lake.tables(layer).values()
    )


def tables(lake: Lake) -> DataFrame:
    """List tables by layer and namespace."""
    return (
        census.read_current_versions(lake)
        .select(*census.TABLE_KEY_COLUMNS)
        .orderBy(*census.TABLE_KEY_COLUMNS)
    )


def space(lake: Lake) -> DataFrame:
    """List data folders, classified as current, retained for history or unused."""
    return census.classify_folder_usage(lake).orderBy(
        *census.TABLE_KEY_COLUMNS, "usage"
    )


def export_catalog(lake: Lake, folder: str) -> None:
    """Export the lake's catalog listings to a new folder as input for the catalog reports."""
    export_listings(lake, folder)


def sql(lake: Lake, statement: str) -> DataFrame:
    """Run Spark SQL on the namespace's tables, exposed as temp views such as silver_order_lines."""
    for layer in lake.locations:
        for name, table in lake.tables(layer).items():
            table.read().createOrReplaceTempView(f"{layer}_{name}")
    return lake.spark.sql(statement)


def show(table: Table, snapshot_id: int = 0) -> DataFrame:
    """Show a table's rows at the current or an earlier snapshot."""
    return table.read(snapshot_id or None)


def describe(table: Table) -> DataFrame:
    """Show a table's schema."""
    return metadata.describe(table)


def history(table: Table) -> DataFrame:
    """Show a table's snapshot history, flagging ancestors of the current snapshot."""
    return metadata.history(table).orderBy("snapshot_id")


def add_column(table: Table, name: str, data_type: str) -> DataFrame:
    """Add a column without rewriting any data."""
    table.add_column(name, data_type)
    return describe(table)


def rename_column(table: Table, name: str, new_name: str) -> DataFrame:
    """Rename a column without rewriting any data."""
    table.rename_column(name, new_name)
    return describe(table)


def backfill(
    table: Table, column: str, source: Table, keys: Sequence[str] = ("orderkey",)
) -> DataFrame:
    """Backfill a column from another table, matching rows on the join keys."""
    backfill_column(table, source.read(), keys, column)
    return history(table)


def delete(table: Table, condition: str) -> DataFrame:
    """Delete rows matching a SQL condition."""
    logger.info("Deleted %d rows", edits.delete_rows(table, expr(condition)))
    return history(table)


def erase_customers(
    lake: Lake, condition: str, question: Question = DEFAULT_RANKING_PARAMS
) -> DataFrame:
    """Delete customers matching a SQL condition, cascading to their records in every layer."""
    delete_customers(lake, expr(condition), question)
    return metrics(lake)


def rollback(table: Table, snapshot_id: int) -> DataFrame:
    """Roll back a table to an earlier snapshot."""
    table.rollback(snapshot_id)
    return history(table)


def restore(table: Table, snapshot_id: int) -> DataFrame:
    """Restore the rows removed by a single delete, preserving all later changes."""
    recovery.restore_deleted(table, snapshot_id)
    return history(table)


def mark_restore_point(lake: Lake, name: str) -> None:
    """Save the current snapshots of the six medallion tables as a new named restore point."""
    save_restore_point(lake, name, refreshing.get_layer_tables(lake))


def restore_layers(lake: Lake, name: str) -> DataFrame:
    """Roll back all layers to a restore point."""
    logger.info(
        "Rolled back %s", ", ".join(roll_back_to_restore_point(lake, name)) or "nothing"
    )
    return metrics(lake)


def compact(table: Table) -> DataFrame:
    """Compact a table's small files."""
    compaction.compact(table)
    return reports.file_summary(table)


def drop(table: Table) -> None:
    """Drop a table if it exists, without deleting its files."""
    table.drop()


def _read_source_tables(
    lake: Lake, source_dir: str, prefixed: bool
) -> dict[str, DataFrame]:
    return (read_prefixed_source if prefixed else read_for_loading)(
        lake.spark, source_dir
    )


COMMANDS = (
    refresh,
    resume,
    check,
    rank,
    metrics,
    formats,
    tables,
    space,
    export_catalog,
    sql,
    show,
    describe,
    history,
    add_column,
    rename_column,
    backfill,
    delete,
    erase_customers,
    rollback,
    restore,
    mark_restore_point,
    restore_layers,
    compact,
    drop,
)
