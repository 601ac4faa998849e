"""Stream order lines into the Bronze, Silver and Gold layers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakesmith.plans.medallion import gold, silver
from lakesmith.plans.medallion.bronze import (
    SHIP_MONTH,
    SOURCE_LABEL,
    with_provenance,
    with_ship_month,
)
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS, Question
from lakesmith.sources.deliveries import split_by_boundaries
from lakesmith.sources.orders import read_order_source
from lakesmith.sources.parquet import read_table
from lakesmith.streaming.batches import MicroBatch, StreamConfig
from lakesmith.streaming.files import replay
from lakesmith.tables.edits import upsert
from lakesmith.tables.lake import Lake

# Replays split the order lines into three batches by receipt date.
LINE_BATCH_STARTS = (date(1995, 5, 1), date(1995, 9, 1))


def start_bronze_lines(
    lines: DataFrame, lake: Lake, schedule: StreamConfig, label: str = SOURCE_LABEL
) -> StreamingQuery:
    """Append incoming order lines to Bronze with their batch's load timestamp."""

    def append_batch(batch: MicroBatch) -> None:
        table = lake.bronze("lineitem")
        df = with_provenance(batch.rows, label)
        if table.exists() and table.current().partition_by == SHIP_MONTH:
            df = with_ship_month(df)
        batch.append_once(table, df)

    return schedule.start(lines, append_batch)


def start_silver_lines(
    lines: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> StreamingQuery:
    """Append incoming unshipped lines to Silver if they match an existing Silver order."""

    def append_batch(batch: MicroBatch) -> None:
        batch.append_once(
            lake.silver(silver.ORDER_LINES), _build_silver_rows(batch, lake, question)
        )

    return schedule.start(_prefilter_lines(lines, question), append_batch)


def start_gold_ranking(
    lines: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> StreamingQuery:
    """Maintain a running revenue total per order, and publish the ranking after each batch.

    All totals are kept, not just the top N, because a negative line can push an order out of it.
    """
    totals_table = lake.silver(gold.ORDER_REVENUE)

    def update_ranking(batch: MicroBatch) -> None:
        batch_revenue = gold.compute_order_revenue(
            _build_silver_rows(batch, lake, question)
        )
        batch.commit_once(
            totals_table,
            lambda table: upsert(
                table, batch_revenue, ["orderkey"], summed=["revenue"]
            ),
        )
        ranking = gold.ranking_from_totals(lake, question)
        batch.commit_once(
            lake.gold(gold.SHIPPING_PRIORITY), lambda table: table.overwrite(ranking)
        )

    return schedule.start(_prefilter_lines(lines, question), update_ranking)


def stream_bronze_ingest(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Replay the source order lines into a new Bronze table, and return its contents."""
    lake = lake or Lake.scratch(spark)
    table = lake.bronze("lineitem")
    table.drop()
    lines = read_table(spark, source_dir, "src_lineitem")
    batches = split_by_boundaries(lines, "receiptdate", LINE_BATCH_STARTS)
    replay(partial(start_bronze_lines, lake=lake), batches)
    return table.read()


def stream_silver_order_lines(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Write the Silver orders, replay the lines against them, and return the Silver lines."""
    lake = lake or Lake.scratch(spark)
    table = lake.silver(silver.ORDER_LINES)
    table.drop()
    batches = _store_orders_and_split_lines(source_dir, lake, question)
    replay(partial(start_silver_lines, lake=lake, question=question), batches)
    return table.read()


def stream_gold_shipping_priority(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Write the Silver orders, replay the lines against them, and return the final ranking."""
    lake = lake or Lake.scratch(spark)
    lake.silver(gold.ORDER_REVENUE).drop()
    batches = _store_orders_and_split_lines(source_dir, lake, question)
    replay(partial(start_gold_ranking, lake=lake, question=question), batches)
    return lake.gold(gold.SHIPPING_PRIORITY).read()


def _prefilter_lines(lines: DataFrame, question: Question) -> DataFrame:
    """Filter rows and prune columns early, as Spark cannot push them down from `foreachBatch`."""
    return lines.filter(col("shipdate") > question.cutoff).select(
        *silver.LINE_INPUT_COLUMNS
    )


def _build_silver_rows(batch: MicroBatch, lake: Lake, question: Question) -> DataFrame:
    return silver.build_unshipped_lines(
        batch.rows, lake.silver(silver.SEGMENT_ORDERS).read(), question
    )


def _store_orders_and_split_lines(
    source_dir: str, lake: Lake, question: Question
) -> list[DataFrame]:
    source = read_order_source(lake.spark, source_dir)
    orders = silver.filter_segment_orders(source.orders, source.customer, question)
    lake.silver(silver.SEGMENT_ORDERS).replace(orders)
    batches = split_by_boundaries(source.lineitem, "receiptdate", LINE_BATCH_STARTS)
    return [lines.select(*silver.LINE_INPUT_COLUMNS) for lines in batches]
