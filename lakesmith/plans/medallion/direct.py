"""Single-query reference implementation of the ranking, used as the ground truth for Gold.

It uses plain Spark joins and expressions. It deliberately shares none of them with the Silver and
Gold builds, so that it remains an independent check.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from lakesmith.functions.money import to_decimal, round_to_cents
from lakesmith.operators.compare import symmetric_difference
from lakesmith.plans.medallion.question import (
    RANKING_COLUMNS,
    DEFAULT_RANKING_PARAMS,
    Question,
)
from lakesmith.sources.orders import OrderTables, read_order_source


def shipping_priority(
    tables: OrderTables, question: Question = DEFAULT_RANKING_PARAMS
) -> DataFrame:
    """Compute the ranking directly from customers, orders and lines.

    Lines are aggregated before the join, so a very large order shuffles only one row per task.
    Skewed customer keys occur in a plain join of two scans, which adaptive execution can split.
    """
    segment_customers = tables.customer.filter(col("mktsegment") == question.segment)
    orders = tables.orders.filter(col("orderdate") < question.cutoff)
    amount = (col("extendedprice") * (1 - col("discount"))).cast("decimal(38,4)")
    return (
        tables.lineitem.filter(col("shipdate") > question.cutoff)
        .groupBy("orderkey")
        .agg(F.sum(amount).alias("revenue"))
        .join(orders.join(segment_customers, "custkey", "left_semi"), "orderkey")
        .orderBy(desc_nulls_last("revenue"), "orderdate", "orderkey")
        .limit(question.top)
        .select("orderkey", col("revenue").cast("double"), "orderdate", "shippriority")
    )


def diff_rankings(expected: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return rows unique to the `source` or `candidate` side, with revenue rounded to cents."""

    def normalize(ranking: DataFrame) -> DataFrame:
        return ranking.select(*RANKING_COLUMNS).withColumn(
            "revenue", round_to_cents(to_decimal("revenue"))
        )

    return symmetric_difference(
        normalize(expected), normalize(candidate), ("source", "candidate")
    )


def shipping_priority_from_source(
    spark: SparkSession, source_dir: str, question: Question = DEFAULT_RANKING_PARAMS
) -> DataFrame:
    """Rank the unshipped orders directly from the source, without writing any tables."""
    return shipping_priority(read_order_source(spark, source_dir), question)
