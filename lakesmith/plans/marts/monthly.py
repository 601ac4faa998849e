"""Gold mart built directly from Bronze: customers, orders and revenue by segment and month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from lakesmith.functions.money import to_decimal, line_revenue
from lakesmith.functions.times import format_year_month
from lakesmith.operators.joins import lookup_join
from lakesmith.plans.medallion.bronze import load_bronze, read_bronze
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS
from lakesmith.sources.orders import OrderTables
from lakesmith.tables.lake import Lake

SEGMENT_MONTH_REVENUE = "segment_month_revenue"


def aggregate_by_segment_month(
    tables: OrderTables, cutoff: date = DEFAULT_RANKING_PARAMS.cutoff
) -> DataFrame:
    """Aggregate by segment and order month. Orders with no known segment are grouped under null."""
    amount = col("amount")
    order_totals = (
        tables.lineitem.withColumn("amount", to_decimal(line_revenue()))
        .groupBy("orderkey")
        .agg(
            count("*").alias("lines_cnt"),
            F.sum(amount).alias("revenue"),
            F.sum(when(col("shipdate") > cutoff, amount)).alias("unshipped_revenue"),
        )
    )
    dated_orders = tables.orders.select("orderkey", "custkey", "orderdate").dropna(
        subset=["orderdate"]
    )
    return (
        lookup_join(
            dated_orders,
            tables.customer.select("custkey", "mktsegment"),
            "custkey",
            "left",
        )
        .join(order_totals, "orderkey", "left")
        .groupBy("mktsegment", format_year_month("orderdate").alias("order_month"))
        .agg(
            count_distinct("custkey").alias("customers_cnt"),
            count("*").alias("orders_cnt"),
            coalesce(F.sum("lines_cnt"), lit(0)).alias("lines_cnt"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.sum("unshipped_revenue").cast("double").alias("unshipped_revenue"),
        )
    )


def segment_month_revenue(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    cutoff: date = DEFAULT_RANKING_PARAMS.cutoff,
) -> DataFrame:
    """Load Bronze, rebuild the Gold table of totals by segment and month, and return it."""
    lake = lake or Lake.scratch(spark)
    load_bronze(lake, source_dir)
    table = lake.gold(SEGMENT_MONTH_REVENUE)
    table.replace(aggregate_by_segment_month(read_bronze(lake), cutoff))
    return table.read()
