"""Schema evolution: add, backfill and rename columns while the Silver orders remain readable."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, to_json

from lakesmith.concurrency import run_concurrently
from lakesmith.operators.combine import union_labelled
from lakesmith.plans.medallion.silver import (
    SEGMENT_ORDERS,
    filter_segment_orders,
    silver_building_orders,
)
from lakesmith.sources.deliveries import split_by_boundaries
from lakesmith.sources.orders import read_order_source
from lakesmith.tables import edits, reports
from lakesmith.tables.lake import Lake
from lakesmith.tables.table import Table

logger = logging.getLogger(__name__)

NEW_YEAR = date(1995, 1, 1)
PREVIEW_ROWS = 3

EVOLUTION_AUDIT = "evolution_audit"
EVOLUTION_PREVIEWS = "evolution_previews"


def backfill_column(
    table: Table, source: DataFrame, keys: Sequence[str], column: str
) -> int:
    """Backfill `column` from `source`, adding it if missing, and return the updated row count."""
    if column not in table.current().names:
        table.add_column(column, dict(source.dtypes)[column])
    updated_count = edits.merge_update(table, source, keys, [column])
    logger.info("Filled %s in %d rows of %s", column, updated_count, table.name)
    return updated_count


def swap_column_names(table: Table, first: str, second: str) -> None:
    """Swap the names of two mislabelled columns without rewriting data."""
    current_version = table.current()
    first = current_version.column(first).name
    second = current_version.column(second).name
    temp_name = f"{first}_being_renamed"
    table.rename_column(first, temp_name)
    table.rename_column(second, first)
    table.rename_column(temp_name, second)


def migrate_orders(lake: Lake) -> None:
    """Add `orderpriority` to Silver orders, backfill it from Bronze, then apply and revert a rename.

    The state before and after each step is written to the Gold table `evolution_audit`. Sample rows
    from after the add, after the rename and the initial snapshot go to `evolution_previews`.
    """
    table = lake.silver(SEGMENT_ORDERS)
    initial_snapshot_id = table.current().snapshot_id
    audit_rows = [_build_audit_row(table)]

    table.add_column("orderpriority", "string")
    audit_rows.append(_build_audit_row(table))
    previews = {"after_add": _preview(table.read())}

    merged_count = backfill_column(
        table, lake.bronze("orders").read(), ["orderkey"], "orderpriority"
    )
    audit_rows.append(_build_audit_row(table, merged_count))

    table.rename_column("shippriority", "ship_priority")
    audit_rows.append(_build_audit_row(table))
    previews["after_rename"] = _preview(table.read())
    previews["first_snapshot"] = _preview(table.read(initial_snapshot_id))

    table.rename_column("ship_priority", "shippriority")
    audit_rows.append(_build_audit_row(table))
    audit_log = union_labelled("step_no", dict(enumerate(audit_rows, 1)))
    run_concurrently(
        lake.spark,
        lambda: lake.gold(EVOLUTION_AUDIT).overwrite(audit_log.coalesce(1)),
        lambda: lake.gold(EVOLUTION_PREVIEWS).overwrite(
            union_labelled("moment", previews)
        ),
    )


def evolve_and_backfill(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the Silver orders, run `migrate_orders`, and return the final table."""
    lake = lake or Lake.scratch(spark)
    silver_building_orders(spark, source_dir, lake)
    migrate_orders(lake)
    return lake.silver(SEGMENT_ORDERS).read()


def evolution_audit_log(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Migrate the Silver orders and return the audit log.

    Each step records the columns and snapshots, the total, merged and backfilled row counts, and
    whether the column name `shippriority` still resolves.
    """
    lake = lake or Lake.scratch(spark)
    evolve_and_backfill(spark, source_dir, lake)
    return lake.gold(EVOLUTION_AUDIT).read()


def backfill_priority_distribution(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backfill `orderpriority` in the Silver orders and count the stored orders per value."""
    lake = lake or Lake.scratch(spark)
    silver_building_orders(spark, source_dir, lake)
    table = lake.silver(SEGMENT_ORDERS)
    backfill_column(table, lake.bronze("orders").read(), ["orderkey"], "orderpriority")
    return reports.value_counts(table.read(), "orderpriority", "orders")


def add_column_mixed_read(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    added_on: date = NEW_YEAR,
) -> DataFrame:
    """Add `orderpriority` between two loads of the Silver orders, and read both loads together.

    Orders placed before `added_on` are loaded without the column, so it is null for those rows.
    """
    table = (lake or Lake.scratch(spark)).silver(SEGMENT_ORDERS)
    source = read_order_source(spark, source_dir)
    orders = filter_segment_orders(
        source.orders, source.customer, also=["orderpriority"]
    )
    first_load, next_load = split_by_boundaries(orders, "orderdate", [added_on])
    table.replace(first_load.drop("orderpriority"))
    table.add_column("orderpriority", "string")
    table.append(next_load)
    return table.read()


def time_travel_read(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    delete_from: date = NEW_YEAR,
) -> DataFrame:
    """Run a load, backfill, rename and delete on Silver orders, then time travel to each snapshot.

    Each row lists its snapshot's column names. `ship_value` holds the ship priority regardless of
    the column's name in that snapshot.
    """
    table = (lake or Lake.scratch(spark)).silver(SEGMENT_ORDERS)
    source = read_order_source(spark, source_dir)
    initial_id = table.replace(filter_segment_orders(source.orders, source.customer))
    backfill_column(table, source.orders, ["orderkey"], "orderpriority")
    after_backfill_id = table.current().snapshot_id
    table.rename_column("shippriority", "ship_priority")
    edits.delete_rows(table, col("orderdate") >= delete_from)
    after_delete_id = table.current().snapshot_id

    snapshots = (
        _with_column_names(table.read(sid))
        for sid in (initial_id, after_backfill_id, after_delete_id)
    )
    return union_labelled("snapshot_no", dict(enumerate(snapshots, 1)))


def _with_column_names(orders: DataFrame) -> DataFrame:
    columns = orders.columns
    priority = (
        col("orderpriority") if "orderpriority" in columns else lit(None).cast("string")
    )
    return orders.select(
        lit(",".join(columns)).alias("column_names"),
        "orderkey",
        "orderdate",
        col("shippriority" if "shippriority" in columns else "ship_priority").alias(
            "ship_value"
        ),
        priority.alias("orderpriority"),
    )


def _build_audit_row(table: Table, merged_count: int | None = None) -> DataFrame:
    """Build an audit row pinned to the current table version, even if it is evaluated later."""
    current_version = table.current()
    df = table.scan(current_version)
    commits = [table.version(current_version.snapshot_id)]
    while commits[0].parent_id:
        commits.insert(0, table.version(commits[0].parent_id))
    non_null_count = (
        count("orderpriority")
        if "orderpriority" in current_version.names
        else lit(None)
    )
    return df.agg(
        lit(",".join(current_version.names)).alias("column_names"),
        lit(len(commits)).cast("bigint").alias("snapshots"),
        lit(",".join(commit.operation for commit in commits)).alias("operations"),
        lit(current_version.snapshot_id).cast("bigint").alias("snapshot_id"),
        lit(current_version.committed_at).cast("timestamp").alias("committed_at"),
        count("*").alias("rows_cnt"),
        lit(merged_count).cast("bigint").alias("merged_rows"),
        non_null_count.cast("bigint").alias("filled_rows"),
        lit(_can_resolve_column(df, "shippriority")).alias("old_name_resolves"),
    )


def _can_resolve_column(df: DataFrame, column: str) -> bool:
    try:
        df.select(column).limit(1).collect()
    except AnalysisException as error:
        if not error.getCondition().startswith("UNRESOLVED_COLUMN"):
            raise
        return False
    return True


def _preview(orders: DataFrame) -> DataFrame:
    """Return the first `PREVIEW_ROWS` orders by key, with all columns serialized as JSON."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    first_orders = orders.orderBy("orderkey").limit(PREVIEW_ROWS)
    return first_orders.select("orderkey", row_json.alias("content"))
