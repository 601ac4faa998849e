"""Silver layer: a segment's orders placed before the cutoff and their lines shipped after it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakesmith.concurrency import run_concurrently
from lakesmith.functions.money import line_revenue
from lakesmith.operators.joins import lookup_join
from lakesmith.plans.medallion.bronze import load_bronze, read_shipped_after
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS, Question
from lakesmith.sources.orders import OrderTables
from lakesmith.tables.lake import Lake

SEGMENT_ORDERS = "building_orders"
ORDER_LINES = "order_lines"

# Source lineitem columns required by Silver.
LINE_INPUT_COLUMNS = ("orderkey", "linenumber", "shipdate", "extendedprice", "discount")


def filter_segment_orders(
    orders: DataFrame,
    customer: DataFrame,
    question: Question = DEFAULT_RANKING_PARAMS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the orders placed by the segment's customers strictly before the cutoff.

    `also` lists additional order columns to keep.
    """
    orders_before_cutoff = orders.filter(col("orderdate") < question.cutoff).select(
        "orderkey", "custkey", "orderdate", "shippriority", *also
    )
    segment_customers = customer.filter(col("mktsegment") == question.segment).select(
        "custkey", "mktsegment"
    )
    return lookup_join(orders_before_cutoff, segment_customers, "custkey").select(
        "orderkey", "custkey", "mktsegment", "orderdate", "shippriority", *also
    )


def build_unshipped_lines(
    lineitem: DataFrame,
    orders: DataFrame,
    question: Question = DEFAULT_RANKING_PARAMS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the lines of `orders` that ship strictly after the cutoff, with `line_revenue` added.

    Lines have no unique key, so duplicates are kept. `also` lists additional line columns to keep.
    """
    lines = lineitem.filter(col("shipdate") > question.cutoff).select(
        *LINE_INPUT_COLUMNS, *also
    )
    order_headers = orders.select("orderkey", "orderdate", "shippriority")
    return lookup_join(lines, order_headers, "orderkey").select(
        "orderkey",
        "linenumber",
        "orderdate",
        "shippriority",
        "shipdate",
        "extendedprice",
        "discount",
        line_revenue().alias("line_revenue"),
        *also,
    )


def build_segment_lines(
    tables: OrderTables,
    question: Question = DEFAULT_RANKING_PARAMS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Apply both Silver transformations without writing the intermediate orders table."""
    orders = filter_segment_orders(tables.orders, tables.customer, question)
    return build_unshipped_lines(tables.lineitem, orders, question, also)


def orders_from_bronze(
    lake: Lake, question: Question = DEFAULT_RANKING_PARAMS
) -> DataFrame:
    """Compute the Silver orders from the stored Bronze tables."""
    return filter_segment_orders(
        lake.bronze("orders").read(), lake.bronze("customer").read(), question
    )


def lines_from_bronze(
    lake: Lake, question: Question = DEFAULT_RANKING_PARAMS
) -> DataFrame:
    """Compute the Silver lines from the stored Bronze lines and Silver orders."""
    orders = lake.silver(SEGMENT_ORDERS).read()
    return build_unshipped_lines(
        read_shipped_after(lake, question.cutoff), orders, question
    )


def silver_building_orders(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Load customers and orders into Bronze, rebuild the Silver orders and return them."""
    lake = lake or Lake.scratch(spark)
    load_bronze(lake, source_dir, "customer", "orders")
    table = lake.silver(SEGMENT_ORDERS)
    table.replace(orders_from_bronze(lake, question))
    return table.read()


def silver_order_lines(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Load Bronze, rebuild both Silver tables and return the unshipped lines."""
    lake = lake or Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: load_bronze(lake, source_dir, "lineitem"),
        lambda: silver_building_orders(spark, source_dir, lake, question),
    )
    table = lake.silver(ORDER_LINES)
    table.replace(lines_from_bronze(lake, question))
    return table.read()
