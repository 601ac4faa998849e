"""Cascading deletion of customers, their orders and their order lines across all layers."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakesmith.concurrency import run_concurrently
from lakesmith.operators.joins import lookup_join
from lakesmith.plans.medallion import gold, silver
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS, Question
from lakesmith.plans.medallion.refresh import get_layer_report_inputs, get_layer_tables
from lakesmith.scratch import materialize
from lakesmith.tables import reports
from lakesmith.tables.edits import delete_keys
from lakesmith.tables.lake import Lake


def delete_customers(
    lake: Lake, condition: Column, question: Question = DEFAULT_RANKING_PARAMS
) -> None:
    """Delete Bronze customers matching `condition` and their dependent rows, then rebuild Gold.

    Lines are deleted before orders, and orders before customers, so an interrupted run leaves no
    orphaned rows and a rerun completes the deletion. Only the six tables written by a refresh are
    affected; other tables and earlier snapshots still contain the rows.
    """
    customer_table = lake.bronze("customer")
    orders_table = lake.bronze("orders")
    customer_keys = customer_table.read().filter(condition).select("custkey")
    orders = orders_table.read().select("orderkey", "custkey")
    order_keys = materialize(
        lookup_join(orders, customer_keys, "custkey", "left_semi").select("orderkey")
    )
    dependent_tables = [
        lake.bronze("lineitem"),
        lake.silver(silver.SEGMENT_ORDERS),
        lake.silver(silver.ORDER_LINES),
    ]
    run_concurrently(
        lake.spark,
        *(partial(delete_keys, table, order_keys) for table in dependent_tables)
    )
    ranking = gold.ranking_from_silver(lake, question)
    run_concurrently(
        lake.spark,
        lambda: lake.gold(gold.SHIPPING_PRIORITY).overwrite(ranking),
        lambda: delete_keys(orders_table, order_keys),
    )
    delete_keys(customer_table, customer_keys)


def delete_customers_across_layers(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    condition: str = "acctbal < 0",
) -> DataFrame:
    """Build the layers, delete the customers matching `condition`, and return a summary.

    The summary has one row per table, with row counts before and after and the remaining revenue.
    """
    lake = lake or Lake.scratch(spark)
    gold.gold_shipping_priority(spark, source_dir, lake)
    counts_before = reports.count_table_rows(get_layer_tables(lake)).withColumnRenamed(
        "rows_cnt", "rows_before"
    )
    delete_customers(lake, expr(condition))
    totals_after = reports.compute_control_totals("tbl", get_layer_report_inputs(lake))
    return counts_before.join(totals_after, "tbl").select(
        "tbl",
        "rows_before",
        col("rows_cnt").alias("rows_after"),
        col("revenue").cast("double").alias("revenue_after"),
    )
