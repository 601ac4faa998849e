"""Apply the change data capture (CDC) feed of order inserts, updates and deletes.

Changes can be duplicated and arrive out of order. For each order, the latest change by event time
takes precedence, with ties broken by the higher `change_id`.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from lakesmith.errors import AmbiguousMergeError
from lakesmith.operators.joins import lookup_join
from lakesmith.operators.merge import get_latest_per_key, find_merge_conflicts
from lakesmith.operators.ordered import with_running_totals_and_leads
from lakesmith.plans.medallion.silver import SEGMENT_ORDERS, filter_segment_orders
from lakesmith.sources.deliveries import CHANGE_BATCH_STARTS, split_by_boundaries
from lakesmith.sources.orders import read_order_source
from lakesmith.sources.parquet import read_table
from lakesmith.sources.schemas import ORDER_COLUMNS
from lakesmith.tables import edits
from lakesmith.tables.lake import Lake
from lakesmith.tables.ranges import KeyRanges
from lakesmith.tables.recovery import diff_snapshots
from lakesmith.tables.table import Table

logger = logging.getLogger(__name__)

ORDERS = "orders"
CURRENT_ORDERS = "current_orders"
ORDER_VERSIONS = "order_versions"

ORDER_KEY = ["orderkey"]
SEQUENCE_COLUMNS = ["changed_at", "change_id"]


def is_delete() -> Column:
    """Return whether a change is a delete. All other changes contain the full new order row."""
    return col("op") == "D"


def as_order_states(changes: DataFrame) -> DataFrame:
    """Convert each change to its resulting order state, with `is_deleted` and sequence columns."""
    value_columns = [
        when(~is_delete(), col(name)).alias(name) for name in ORDER_COLUMNS[1:]
    ]
    return changes.select(
        *ORDER_KEY,
        *value_columns,
        is_delete().alias("is_deleted"),
        "change_id",
        "changed_at",
    )


def as_initial_states(orders: DataFrame) -> DataFrame:
    """Convert source orders to initial states that sort before every change."""
    return orders.select(
        *ORDER_COLUMNS,
        lit(False).alias("is_deleted"),
        lit(None).cast("bigint").alias("change_id"),
        lit(None).cast("timestamp").alias("changed_at"),
    )


def initialize_cdc_table(table: Table, orders: DataFrame) -> int:
    """Replace `table` with the source orders, partitioned by key range for `merge_changes`."""
    return table.replace(
        as_initial_states(orders), KeyRanges.fitted(orders, *ORDER_KEY)
    )


def merge_changes(table: Table, changes: DataFrame) -> int:
    """Upsert a batch of changes into the CDC table as a single snapshot.

    Rows store their latest change's sequence columns, and deleted orders remain as tombstones, so
    stale, late-arriving changes cannot overwrite or restore a row. Replaying a batch is idempotent.
    """
    latest_states = get_latest_per_key(
        as_order_states(changes), ORDER_KEY, SEQUENCE_COLUMNS
    )
    return edits.upsert(table, latest_states, ORDER_KEY, newer_by=SEQUENCE_COLUMNS)


def read_active_orders(table: Table, keys: DataFrame | None = None) -> DataFrame:
    """Read non-deleted orders with their latest `change_id`, optionally filtered to `keys`."""
    if keys is None:
        states = table.read()
    else:
        states = edits.read_matching_key_ranges(table, keys).join(
            keys, ORDER_KEY, "left_semi"
        )
    return states.filter(~col("is_deleted")).select(*ORDER_COLUMNS, "change_id")


def compute_net_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the order keys affected by `changes` and their final rows, excluding deletes."""
    latest_changes = get_latest_per_key(changes, ORDER_KEY, SEQUENCE_COLUMNS)
    order_columns = [name for name in ORDER_COLUMNS if name in changes.columns]
    return changes.select(*ORDER_KEY).distinct(), latest_changes.filter(
        ~is_delete()
    ).select(*order_columns)


def build_order_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 order history, with version numbers and validity intervals.

    A delete closes the previous version without adding a row. Only the changes need sorting:
    a source order is always version 1 and is valid until its first change.
    """
    first_changes = changes.groupBy(*ORDER_KEY).agg(
        F.min("changed_at").alias("valid_to")
    )
    initial_versions = as_initial_states(orders).join(first_changes, ORDER_KEY, "left")
    sequenced_changes = with_running_totals_and_leads(
        as_order_states(changes).distinct(),
        SEQUENCE_COLUMNS,
        ORDER_KEY,
        totals={"version_no": (~col("is_deleted")).cast("int")},
        following={"valid_to": col("changed_at")},
    ).filter(~col("is_deleted"))
    source_keys = orders.select(*ORDER_KEY, lit(1).alias("originals"))
    revisions = lookup_join(sequenced_changes, source_keys, ORDER_KEY, "left").fillna(
        {"originals": 0}
    )

    def as_versions(states: DataFrame, version_no: Column) -> DataFrame:
        return states.select(
            *ORDER_KEY,
            version_no.cast("int").alias("version_no"),
            *ORDER_COLUMNS[1:],
            col("changed_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )

    return as_versions(initial_versions, lit(1)).unionByName(
        as_versions(revisions, col("originals") + col("version_no"))
    )


def get_orders_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the orders valid at `as_of` from the output of `build_order_versions`.

    Changes made exactly at `as_of` are included.
    """
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    has_started = valid_from.isNull() | (valid_from <= as_of)
    not_expired = valid_to.isNull() | (valid_to > as_of)
    return versions.filter(has_started & not_expired).select(*ORDER_COLUMNS)


def merge_upsert_orders(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the orders, merge the change feed batch by batch, and return the active orders."""
    table = (lake or Lake.scratch(spark)).silver(CURRENT_ORDERS)
    initialize_cdc_table(table, read_table(spark, source_dir, "src_orders"))
    changes = read_table(spark, source_dir, "order_changes")
    for batch in split_by_boundaries(changes, "arrived_at", CHANGE_BATCH_STARTS):
        merge_changes(table, batch)
    return read_active_orders(table)


def merge_update_matched(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Set both priority columns of the Silver orders from each order's latest update.

    Returns the merged table with a `matched` flag for orders that had an update. The matched row
    count is stored with the snapshot; see `metadata.affected_rows`.
    """
    table = (lake or Lake.scratch(spark)).silver(SEGMENT_ORDERS)
    source = read_order_source(spark, source_dir)
    table.replace(
        filter_segment_orders(source.orders, source.customer, also=["orderpriority"])
    )

    update_columns = ["shippriority", "orderpriority"]
    updates = _read_updates(spark, source_dir).select(
        *ORDER_KEY, *SEQUENCE_COLUMNS, *update_columns
    )
    latest_updates = get_latest_per_key(updates, ORDER_KEY, SEQUENCE_COLUMNS)
    matched_count = edits.merge_update(table, latest_updates, ORDER_KEY, update_columns)
    logger.info("The merge matched %d rows of %s", matched_count, table.name)

    match_flags = latest_updates.select(*ORDER_KEY, lit(True).alias("matched"))
    return table.read().join(match_flags, ORDER_KEY, "left").fillna({"matched": False})


def merge_source_conflicts(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Try to merge order priorities from the raw updates and return the conflicting keys.

    Each key has counts of source rows, distinct changes and distinct priorities (including null).
    The merge is committed only if there are no conflicts.
    """
    table = (lake or Lake.scratch(spark)).silver(ORDERS)
    table.replace(read_table(spark, source_dir, "src_orders"))
    updates = _read_updates(spark, source_dir)
    try:
        edits.merge_update(table, updates, ORDER_KEY, ["orderpriority"])
    except AmbiguousMergeError as error:
        logger.info("The merge was refused. %s", error)
    return find_merge_conflicts(
        table.read(),
        updates,
        ORDER_KEY,
        count_distinct("change_id").alias("changes"),
        count_distinct(struct("orderpriority")).alias("priorities"),
    )


def version_diff(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Snapshot the orders before and after the full change feed and return the rows that differ."""
    table = (lake or Lake.scratch(spark)).silver(ORDERS)
    before_snapshot_id = table.replace(read_table(spark, source_dir, "src_orders"))
    affected_keys, new_rows = compute_net_changes(
        read_table(spark, source_dir, "order_changes")
    )
    after_snapshot_id = edits.replace_keys(table, affected_keys, new_rows)
    return diff_snapshots(table, before_snapshot_id, after_snapshot_id, ORDER_KEY)


def order_version_history(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the SCD Type 2 order history to Silver to support point-in-time queries."""
    table = (lake or Lake.scratch(spark)).silver(ORDER_VERSIONS)
    orders = read_table(spark, source_dir, "src_orders")
    table.replace(
        build_order_versions(orders, read_table(spark, source_dir, "order_changes"))
    )
    return table.read()


def _read_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_changes").filter(col("op") == "U")
