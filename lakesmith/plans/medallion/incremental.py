"""Incremental refresh of Silver and Gold from batches of order changes.

All tables that a batch reads or updates by order share the same `orderkey` range partitioning,
so a batch processes only the ranges containing its keys. Gold is ranked from stored order totals.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakesmith.concurrency import run_concurrently
from lakesmith.operators.combine import union_labelled
from lakesmith.plans.medallion import gold, silver
from lakesmith.plans.medallion.bronze import load_bronze, read_shipped_after
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS, Question
from lakesmith.plans.versions import change_feed
from lakesmith.scratch import materialize
from lakesmith.sources.deliveries import CHANGE_BATCH_STARTS, split_by_boundaries
from lakesmith.sources.parquet import read_table
from lakesmith.tables.edits import read_matching_key_ranges, replace_keys
from lakesmith.tables.lake import Lake
from lakesmith.tables.ranges import KeyRanges
from lakesmith.tables.table import Table

# Holds unshipped lines for all orders, since a change can move any order into the segment.
UNSHIPPED_LINES = "unshipped_lines"


def start_incremental(lake: Lake, question: Question = DEFAULT_RANKING_PARAMS) -> int:
    """Run the initial Silver and Gold load from stored Bronze, and return the Gold snapshot ID."""
    orders = lake.bronze("orders").read()
    key_ranges = KeyRanges.fitted(orders, "orderkey")
    unshipped_lines = read_shipped_after(lake, question.cutoff).select(
        *silver.LINE_INPUT_COLUMNS
    )
    rows_by_table = _derive_silver_rows(lake, orders, unshipped_lines, question) | {
        lake.silver(change_feed.CURRENT_ORDERS): change_feed.as_initial_states(orders),
        lake.silver(UNSHIPPED_LINES): unshipped_lines,
    }
    write_tasks = (
        partial(table.replace, df, key_ranges) for table, df in rows_by_table.items()
    )
    run_concurrently(lake.spark, *write_tasks)
    return lake.gold(gold.SHIPPING_PRIORITY).replace(
        gold.ranking_from_totals(lake, question)
    )


def apply_order_changes(
    lake: Lake, changes: DataFrame, question: Question = DEFAULT_RANKING_PARAMS
) -> int:
    """Merge a change batch into the current orders, update Silver, and commit a new Gold snapshot.

    Silver rows for the changed orders are recomputed from those orders' current state, so an order
    can enter or leave the segment. This does not depend on the previously derived rows, so a batch
    is safe to replay after a failure at any point. An empty batch writes no data.
    """
    ranking_table = lake.gold(gold.SHIPPING_PRIORITY)
    if changes.isEmpty():
        return ranking_table.draft(ranking_table.current(), "overwrite", None).commit()
    state_table = lake.silver(change_feed.CURRENT_ORDERS)
    _, changed_keys = run_concurrently(
        lake.spark,
        lambda: change_feed.merge_changes(state_table, changes),
        lambda: materialize(changes.select("orderkey").distinct()),
    )
    unshipped_lines = read_matching_key_ranges(
        lake.silver(UNSHIPPED_LINES), changed_keys
    )
    rows_by_table = _derive_silver_rows(
        lake,
        change_feed.read_active_orders(state_table, changed_keys),
        unshipped_lines,
        question,
    )
    write_tasks = (
        partial(replace_keys, table, changed_keys, df)
        for table, df in rows_by_table.items()
    )
    run_concurrently(lake.spark, *write_tasks)
    return ranking_table.overwrite(gold.ranking_from_totals(lake, question))


def gold_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Build the layers, apply the change feed batch by batch, and return Gold after each batch.

    `batch_no` 0 is the ranking before any change.
    """
    lake = lake or Lake.scratch(spark)
    load_bronze(lake, source_dir)
    snapshot_ids = [start_incremental(lake, question)]
    changes = read_table(spark, source_dir, "order_changes")
    for batch in split_by_boundaries(changes, "arrived_at", CHANGE_BATCH_STARTS):
        snapshot_ids.append(apply_order_changes(lake, batch, question))
    ranking_table = lake.gold(gold.SHIPPING_PRIORITY)
    return union_labelled(
        "batch_no", dict(enumerate(map(ranking_table.read, snapshot_ids)))
    )


def _derive_silver_rows(
    lake: Lake, orders: DataFrame, unshipped_lines: DataFrame, question: Question
) -> dict[Table, DataFrame]:
    """Derive each Silver table's rows for `orders`, materializing the intermediates used twice."""
    segment_orders = materialize(
        silver.filter_segment_orders(orders, lake.bronze("customer").read(), question)
    )
    order_lines = materialize(
        silver.build_unshipped_lines(unshipped_lines, segment_orders, question)
    )
    return {
        lake.silver(silver.SEGMENT_ORDERS): segment_orders,
        lake.silver(silver.ORDER_LINES): order_lines,
        lake.silver(gold.ORDER_REVENUE): gold.compute_order_revenue(order_lines),
    }
