"""Maintain the Gold ranking from streams of order changes and order lines.

Line revenue is summed for every order, qualifying or not, so an order that enters the segment later
has a complete total. These totals, the orders and the qualifying orders' revenues are
range-partitioned by `orderkey`, and a batch reads and rewrites only the ranges containing its keys.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from lakesmith.concurrency import run_concurrently
from lakesmith.functions.money import decimal_sum, line_revenue
from lakesmith.plans.medallion import gold, silver
from lakesmith.plans.medallion.bronze import load_bronze
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS, Question
from lakesmith.plans.versions import change_feed
from lakesmith.scratch import materialize
from lakesmith.sources.deliveries import CHANGE_BATCH_STARTS, split_by_boundaries
from lakesmith.sources.parquet import read_table
from lakesmith.streaming.batches import MicroBatch, StreamConfig
from lakesmith.streaming.files import replay
from lakesmith.streaming.layers import LINE_BATCH_STARTS
from lakesmith.tables.edits import read_matching_key_ranges, replace_keys, upsert
from lakesmith.tables.lake import Lake

UNSHIPPED_TOTALS = "unshipped_totals"


def start_ranking_from_changes(
    changes: DataFrame,
    lines: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> StreamingQuery:
    """Publish the ranking after each batch. Requires the Bronze customer and CDC orders tables."""
    amounts = lines.filter(
        (col("shipdate") > question.cutoff) & isnotnull("orderkey")
    ).select("orderkey", line_revenue().alias("amount"), lit(True).alias("is_line"))
    events = changes.withColumn("is_line", lit(False)).unionByName(
        amounts, allowMissingColumns=True
    )
    return schedule.start(
        events, partial(_publish_ranking, lake=lake, question=question)
    )


def stream_gold_from_order_changes(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Replay order changes and lines as two streams, and return the final ranking."""
    lake = lake or Lake.scratch(spark)
    for name in (UNSHIPPED_TOTALS, gold.ORDER_REVENUE):
        lake.silver(name).drop()
    orders, changes, lines = (
        read_table(spark, source_dir, name)
        for name in ("src_orders", "order_changes", "src_lineitem")
    )
    run_concurrently(
        spark,
        lambda: load_bronze(lake, source_dir, "customer"),
        lambda: change_feed.initialize_cdc_table(
            lake.silver(change_feed.CURRENT_ORDERS), orders
        ),
    )
    line_batches = split_by_boundaries(lines, "receiptdate", LINE_BATCH_STARTS)
    replay(
        partial(start_ranking_from_changes, lake=lake, question=question),
        split_by_boundaries(changes, "arrived_at", CHANGE_BATCH_STARTS),
        [batch_df.select(*silver.LINE_INPUT_COLUMNS) for batch_df in line_batches],
    )
    return lake.gold(gold.SHIPPING_PRIORITY).read()


def _publish_ranking(batch: MicroBatch, lake: Lake, question: Question) -> None:
    table_names = (change_feed.CURRENT_ORDERS, UNSHIPPED_TOTALS, gold.ORDER_REVENUE)
    orders_table, totals_table, revenue_table = map(lake.silver, table_names)
    key_ranges = orders_table.current().key_ranges
    is_line = col("is_line")
    batch_revenue = (
        batch.rows.filter(is_line)
        .groupBy("orderkey")
        .agg(decimal_sum("amount").alias("revenue"))
    )
    totals_table.create_like(batch_revenue, key_ranges)
    merge_changes = partial(
        change_feed.merge_changes, changes=batch.rows.filter(~is_line)
    )
    upsert_totals = partial(
        upsert, source=batch_revenue, keys=["orderkey"], summed=["revenue"]
    )
    *_, batch_keys = run_concurrently(
        lake.spark,
        lambda: batch.commit_once(orders_table, merge_changes),
        lambda: batch.commit_once(totals_table, upsert_totals),
        lambda: materialize(batch.rows.select("orderkey").distinct()),
    )

    orders = change_feed.read_active_orders(orders_table, batch_keys)
    customers = lake.bronze("customer").read()
    qualifying_orders = materialize(
        silver.filter_segment_orders(orders, customers, question)
        .join(read_matching_key_ranges(totals_table, batch_keys), "orderkey")
        .select("orderkey", "orderdate", "shippriority", "revenue")
    )
    revenue_table.create_like(qualifying_orders, key_ranges)
    batch.commit_once(
        revenue_table, lambda table: replace_keys(table, batch_keys, qualifying_orders)
    )
    ranking = gold.ranking_from_totals(lake, question)
    batch.commit_once(
        lake.gold(gold.SHIPPING_PRIORITY), lambda table: table.overwrite(ranking)
    )
