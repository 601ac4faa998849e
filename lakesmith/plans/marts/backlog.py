"""Daily backlog of unshipped orders, lines and revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lakesmith.functions.money import to_decimal, line_revenue
from lakesmith.operators.joins import lookup_join
from lakesmith.sources.orders import OrderTables, read_order_source

# `priced_lines` distinguishes a day with no revenue values from one whose revenue nets to zero.
_MEASURES = ("open_orders", "open_lines", "priced_lines", "revenue")


def unshipped_backlog_daily(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(1995, 1, 1),
    last_day: date = date(1995, 12, 31),
) -> DataFrame:
    """Compute open orders, open lines and their revenue per segment for each day in a date range.

    A line is open strictly between its order date and its ship date. Instead of being exploded
    into one row per day, each line contributes one positive and one negative delta. Running sums
    of the deltas are expanded to daily rows only in the final step.
    """
    intervals = _aggregate_open_intervals(
        read_order_source(spark, source_dir), first_day, last_day
    )

    def build_delta(day: Column, sign: int) -> Column:
        signed_measures = [
            (col(name) if sign > 0 else -col(name)).alias(name) for name in _MEASURES
        ]
        return struct(day.alias("day"), *signed_measures)

    boundary_deltas = array(
        build_delta(col("opens"), 1), build_delta(date_add("open_until", 1), -1)
    )
    daily_deltas = (
        intervals.select("mktsegment", inline(boundary_deltas))
        .groupBy("mktsegment", "day")
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
    # Window partitions are small: each segment now has at most one row per day in the range.
    segment_window = Window.partitionBy("mktsegment").orderBy("day")
    running_totals = daily_deltas.select(
        "mktsegment",
        "day",
        date_sub(lead("day").over(segment_window), 1).alias("until"),
        *(F.sum(name).over(segment_window).alias(name) for name in _MEASURES),
    )
    return running_totals.filter(col("open_lines") > 0).select(
        explode(sequence("day", "until")).alias("backlog_date"),
        "mktsegment",
        "open_orders",
        "open_lines",
        when(col("priced_lines") > 0, col("revenue").cast("double")).alias("revenue"),
    )


def _aggregate_open_intervals(
    tables: OrderTables, first_day: date, last_day: date
) -> DataFrame:
    """Return each order's segment and measures per interval, `opens` to `open_until` inclusive."""
    amount = line_revenue()
    line_totals = (
        tables.lineitem.filter(col("shipdate") > first_day)
        .withColumn("open_until", least(date_sub("shipdate", 1), lit(last_day)))
        .groupBy("orderkey", "open_until")
        .agg(
            count("*").alias("open_lines"),
            count(amount).alias("priced_lines"),
            F.sum(to_decimal(amount)).alias("revenue"),
        )
    )
    # An order has at most one row per day, and stays open until its last interval ends.
    is_last_interval = col("open_until") == F.max("open_until").over(
        Window.partitionBy("orderkey")
    )
    orders = tables.orders.filter(col("orderdate") < last_day).select(
        "orderkey",
        "custkey",
        greatest(date_add("orderdate", 1), lit(first_day)).alias("opens"),
    )
    customer_segments = tables.customer.select("custkey", "mktsegment").dropna()
    return (
        line_totals.withColumn("open_orders", is_last_interval.cast("int"))
        .join(lookup_join(orders, customer_segments, "custkey"), "orderkey")
        .filter(col("opens") <= col("open_until"))
    )
