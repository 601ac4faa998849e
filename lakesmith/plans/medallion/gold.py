"""Gold: the orders with the highest unshipped revenue, built from Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakesmith.functions.money import decimal_sum
from lakesmith.plans.medallion.question import (
    RANKING_COLUMNS,
    DEFAULT_RANKING_PARAMS,
    Question,
    ranking_order,
)
from lakesmith.plans.medallion.silver import ORDER_LINES, silver_order_lines
from lakesmith.tables.lake import Lake

SHIPPING_PRIORITY = "q3_shipping_priority"

# Silver table where incremental Gold jobs store the output of `compute_order_revenue`.
ORDER_REVENUE = "order_revenue"


def compute_order_revenue(order_lines: DataFrame) -> DataFrame:
    """Aggregate Silver lines to one row per order, with `revenue` as an exact decimal."""
    by_order = order_lines.groupBy("orderkey", "orderdate", "shippriority")
    return by_order.agg(decimal_sum("line_revenue").alias("revenue"))


def get_top_orders(
    revenues: DataFrame, question: Question = DEFAULT_RANKING_PARAMS
) -> DataFrame:
    """Return the top N orders. Each task keeps only its local top N, which avoids a full sort."""
    top_orders = revenues.orderBy(*ranking_order()).limit(question.top)
    return top_orders.withColumn("revenue", col("revenue").cast("double")).select(
        *RANKING_COLUMNS
    )


def ranking_from_silver(
    lake: Lake, question: Question = DEFAULT_RANKING_PARAMS
) -> DataFrame:
    """Compute the Gold ranking from the stored Silver order lines."""
    return get_top_orders(
        compute_order_revenue(lake.silver(ORDER_LINES).read()), question
    )


def ranking_from_totals(
    lake: Lake, question: Question = DEFAULT_RANKING_PARAMS
) -> DataFrame:
    """Compute the Gold ranking from the stored per-order revenue totals."""
    return get_top_orders(lake.silver(ORDER_REVENUE).read(), question)


def gold_shipping_priority(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Rebuild Bronze, Silver and the Gold ranking, and return the stored ranking."""
    lake = lake or Lake.scratch(spark)
    silver_order_lines(spark, source_dir, lake, question)
    table = lake.gold(SHIPPING_PRIORITY)
    table.replace(ranking_from_silver(lake, question))
    return table.read()
