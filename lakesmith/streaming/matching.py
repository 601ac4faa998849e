"""Join streams of orders and order lines, regardless of which side arrives first.

A stream-stream join without a watermark would retain every line indefinitely, with all lines of an
order in one task's state. Each order arrives only once, so matched lines need not be retained.
The required state (seen orders and pending lines) is kept in two tables instead.
Both are range-partitioned by `orderkey`, and a batch reads only the ranges containing its keys.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from lakesmith.concurrency import run_concurrently
from lakesmith.functions.money import line_revenue
from lakesmith.operators.joins import lookup_join
from lakesmith.plans.medallion.silver import LINE_INPUT_COLUMNS
from lakesmith.scratch import materialize
from lakesmith.sources.deliveries import split_by_boundaries
from lakesmith.sources.parquet import read_table
from lakesmith.streaming.batches import MicroBatch, StreamConfig
from lakesmith.streaming.files import replay
from lakesmith.streaming.layers import LINE_BATCH_STARTS
from lakesmith.tables.edits import read_matching_key_ranges, replace_keys
from lakesmith.tables.lake import Lake
from lakesmith.tables.ranges import KeyRanges

MATCHES = "orders_with_lines"
SEEN_ORDERS = "orders_with_lines_seen_orders"
PENDING_LINES = "orders_with_lines_waiting"

MAX_DAYS_TO_SHIP = 120

# During a replay, orders arrive after their lines at first, and before them in later batches.
ORDER_BATCH_STARTS = (date(1995, 1, 1), date(1995, 11, 1))

_ORDER_INPUT_COLUMNS = ("orderkey", "custkey", "orderdate")


def start_matching(
    orders: DataFrame,
    lines: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    max_days: int = MAX_DAYS_TO_SHIP,
) -> StreamingQuery:
    """Append each line that ships 0 to `max_days` days after its order, once both have arrived."""
    valid_orders = orders.dropna(subset=["orderkey"]).select(*_ORDER_INPUT_COLUMNS)
    valid_lines = lines.dropna(subset=["orderkey", "shipdate"]).select(
        *LINE_INPUT_COLUMNS
    )
    events = valid_orders.withColumn("is_order", lit(True)).unionByName(
        valid_lines.withColumn("is_order", lit(False)), allowMissingColumns=True
    )
    return schedule.start(events, partial(match_batch, lake=lake, max_days=max_days))


def match_batch(
    batch: MicroBatch, lake: Lake, max_days: int = MAX_DAYS_TO_SHIP
) -> None:
    """Store the batch's orders, join new and pending lines to orders, and buffer unmatched lines.

    New lines are joined to the stored orders once; pending lines can only match new orders.
    The pending table is committed last, so a retried batch sees the same pending lines.
    """
    orders_table = lake.silver(SEEN_ORDERS)
    pending_table = lake.silver(PENDING_LINES)
    # Materialize for accurate size statistics, so a small batch is broadcast in the joins below.
    new_orders, new_lines = run_concurrently(
        lake.spark,
        lambda: materialize(
            batch.rows.filter(col("is_order")).select(*_ORDER_INPUT_COLUMNS)
        ),
        lambda: materialize(
            batch.rows.filter(~col("is_order")).select(*LINE_INPUT_COLUMNS)
        ),
    )
    if not pending_table.exists():
        key_ranges = KeyRanges.fitted(batch.rows, "orderkey")
        orders_table.create_like(new_orders, key_ranges)
        pending_table.create_like(new_lines, key_ranges)
    batch.append_once(orders_table, new_orders)

    orders = read_matching_key_ranges(orders_table, new_lines).withColumn(
        "has_order", lit(True)
    )
    joined_lines = materialize(lookup_join(new_lines, orders, "orderkey", "left"))
    matched_pending = lookup_join(
        read_matching_key_ranges(pending_table, new_orders), new_orders, "orderkey"
    )
    days_to_ship = datediff("shipdate", "orderdate")
    matches = (
        matched_pending.unionByName(joined_lines.drop("has_order"))
        .filter(days_to_ship.between(0, max_days))
        .select(
            *_ORDER_INPUT_COLUMNS,
            "linenumber",
            "shipdate",
            days_to_ship.alias("days_to_ship"),
            line_revenue().alias("line_revenue"),
        )
    )
    batch.append_once(lake.silver(MATCHES), matches)
    new_order_keys = new_orders.select("orderkey")
    unmatched = joined_lines.filter(isnull("has_order")).select(*LINE_INPUT_COLUMNS)
    batch.commit_once(
        pending_table, lambda table: replace_keys(table, new_order_keys, unmatched)
    )
    batch.compact_when_due(pending_table)


def stream_orders_with_lines(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    max_days: int = MAX_DAYS_TO_SHIP,
) -> DataFrame:
    """Replay orders and lines as two streams, and return the stored matches."""
    lake = lake or Lake.scratch(spark)
    for name in (MATCHES, SEEN_ORDERS, PENDING_LINES):
        lake.silver(name).drop()
    orders = read_table(spark, source_dir, "src_orders").select(*_ORDER_INPUT_COLUMNS)
    lines = read_table(spark, source_dir, "src_lineitem")
    replay(
        partial(start_matching, lake=lake, max_days=max_days),
        split_by_boundaries(orders, "orderdate", ORDER_BATCH_STARTS),
        [
            batch_df.select(*LINE_INPUT_COLUMNS)
            for batch_df in split_by_boundaries(lines, "receiptdate", LINE_BATCH_STARTS)
        ],
    )
    return lake.silver(MATCHES).read()
