"""Row-level deletes and recovery scenarios for accidental deletes."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, when

from lakesmith.functions.money import round_to_cents
from lakesmith.plans.medallion.bronze import load_bronze
from lakesmith.plans.medallion.silver import ORDER_LINES, build_segment_lines
from lakesmith.sources.deliveries import split_by_boundaries
from lakesmith.sources.orders import read_order_source
from lakesmith.tables import edits, metadata, reports
from lakesmith.tables.lake import Lake
from lakesmith.tables.recovery import restore_deleted
from lakesmith.tables.table import Table

logger = logging.getLogger(__name__)

ACCIDENTAL_DELETE_PREDICATE = "orderdate >= DATE '1995-01-01'"
RECOVERY_HISTORY = "recovery_history"


def delete_where(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    condition: str = "discount > 0.10 OR returnflag = 'R'",
) -> DataFrame:
    """Load line items into Bronze, delete those matching `condition`, and return the rest."""
    lake = lake or Lake.scratch(spark)
    load_bronze(lake, source_dir, "lineitem")
    table = lake.bronze("lineitem")
    _delete(table, condition)
    return table.read().select(
        "orderkey", "linenumber", "extendedprice", "discount", "returnflag", "shipdate"
    )


def delete_and_recover(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    mistake: str = ACCIDENTAL_DELETE_PREDICATE,
) -> DataFrame:
    """Simulate an accidental delete of Silver line items, read the prior snapshot, and roll back.

    Returns control totals (row count, revenue and snapshot count) for each of the four stages.
    The history after the rollback is written to the Gold table `recovery_history`.
    """
    lake = lake or Lake.scratch(spark)
    table = lake.silver(ORDER_LINES)
    table.replace(build_segment_lines(read_order_source(spark, source_dir)))
    initial_snapshot_id = table.current().snapshot_id
    stages = {"before": reports.pin_report_input(table, "line_revenue")}
    _delete(table, mistake)
    stages["after_delete"] = reports.pin_report_input(table, "line_revenue")
    stages["old_version"] = reports.pin_report_input(
        table, "line_revenue", initial_snapshot_id
    )
    table.rollback(initial_snapshot_id)
    stages["after_rollback"] = reports.pin_report_input(table, "line_revenue")
    lake.gold(RECOVERY_HISTORY).overwrite(metadata.history(table))
    return reports.compute_control_totals("stage", stages).select(
        "stage",
        "rows_cnt",
        round_to_cents(col("revenue")).alias("revenue"),
        "snapshots",
    )


def rollback_then_commit(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    mistake: str = ACCIDENTAL_DELETE_PREDICATE,
) -> DataFrame:
    """Roll back an accidental delete, then delete rows with null revenue, and return the history.

    Snapshots are numbered in commit order, each with its row count and revenue.
    """
    table = (lake or Lake.scratch(spark)).silver(ORDER_LINES)
    initial_snapshot_id = table.replace(
        build_segment_lines(read_order_source(spark, source_dir))
    )
    delete_snapshot_id = _delete(table, mistake)
    table.rollback(initial_snapshot_id)
    snapshot_ids = [
        initial_snapshot_id,
        delete_snapshot_id,
        _delete(table, "line_revenue IS NULL"),
    ]

    def snapshot_number(id_column: str) -> Column:
        return array_position(lit(snapshot_ids), col(id_column)).cast("int")

    report_inputs = {
        sid: reports.pin_report_input(table, "line_revenue", sid)
        for sid in snapshot_ids
    }
    return (
        metadata.history(table)
        .join(
            reports.compute_control_totals("snapshot_id", report_inputs), "snapshot_id"
        )
        .select(
            snapshot_number("snapshot_id").alias("snapshot_no"),
            snapshot_number("parent_id").alias("parent_no"),
            "operation",
            "is_current_ancestor",
            "rows_cnt",
            col("revenue").cast("double"),
            "made_current_at",
        )
    )


def restore_deleted_rows(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    mistake: str = ACCIDENTAL_DELETE_PREDICATE,
    next_load_from: date = date(1995, 6, 1),
) -> DataFrame:
    """Restore accidentally deleted rows, preserving a later append that a rollback would discard.

    Returns the final Silver line items, each with its `origin`: `kept`, `appended` or `restored`.
    """
    table = (lake or Lake.scratch(spark)).silver(ORDER_LINES)
    line_items = build_segment_lines(
        read_order_source(spark, source_dir), also=["receiptdate"]
    )
    first_load, next_load = split_by_boundaries(
        line_items, "receiptdate", [next_load_from]
    )
    table.replace(first_load.drop("receiptdate"))
    delete_snapshot_id = _delete(table, mistake)
    append_snapshot_id = table.append(next_load.drop("receiptdate"))
    restore_deleted(table, delete_snapshot_id)

    final_version = table.current()
    folder = edits.extract_data_folder(final_version)
    origin = (
        when(folder.isin(*table.version(delete_snapshot_id).folders), "kept")
        .when(folder.isin(*table.version(append_snapshot_id).folders), "appended")
        .otherwise("restored")
    )
    return table.scan(final_version, with_file=True).select(
        *final_version.names, origin.alias("origin")
    )


def _delete(table: Table, condition: str) -> int:
    """Delete matching rows and return the snapshot ID. See `metadata.affected_rows` for the count."""
    deleted_count = edits.delete_rows(table, expr(condition))
    logger.info("Deleted %d rows of %s where %s", deleted_count, table.name, condition)
    return table.current().snapshot_id
