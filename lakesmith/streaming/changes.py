"""Track each changed order's latest state from a CDC stream with duplicate and late events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from lakesmith.operators.merge import get_latest_per_key
from lakesmith.plans.versions.change_feed import (
    ORDER_KEY,
    SEQUENCE_COLUMNS,
    as_order_states,
)
from lakesmith.sources.deliveries import CHANGE_BATCH_STARTS, split_by_boundaries
from lakesmith.sources.parquet import read_table
from lakesmith.streaming.batches import MicroBatch, StreamConfig
from lakesmith.streaming.files import replay
from lakesmith.tables.edits import upsert
from lakesmith.tables.lake import Lake

CHANGED_ORDERS = "changed_orders"


def start_order_upsert(
    changes: DataFrame, lake: Lake, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert each order's latest change and distinct change count into a Silver table.

    The state store holds only the change IDs seen, so frequently updated orders cause no skew.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        latest = get_latest_per_key(
            batch.rows, ORDER_KEY, SEQUENCE_COLUMNS, count("*").alias("changes")
        )
        updates = latest.select(*batch.rows.columns, "changes")
        batch.commit_once(
            lake.silver(CHANGED_ORDERS),
            lambda table: upsert(
                table, updates, ORDER_KEY, newer_by=SEQUENCE_COLUMNS, summed=["changes"]
            ),
        )

    deduplicated = as_order_states(changes).dropDuplicates(["change_id"])
    return schedule.start(deduplicated, upsert_batch, stateful=True)


def stream_order_upsert(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the change feed in arrival order, and return each changed order's latest state."""
    lake = lake or Lake.scratch(spark)
    table = lake.silver(CHANGED_ORDERS)
    table.drop()
    changes = read_table(spark, source_dir, "order_changes")
    batches = split_by_boundaries(changes, "arrived_at", CHANGE_BATCH_STARTS)
    replay(partial(start_order_upsert, lake=lake), batches)
    return table.read()
