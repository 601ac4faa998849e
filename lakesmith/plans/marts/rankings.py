"""Unshipped order rankings: per segment, per cutoff, without a top-N limit, and point-in-time."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from lakesmith.functions.money import decimal_sum, line_revenue
from lakesmith.operators.joins import aggregate_and_join, lookup_join
from lakesmith.operators.ordered import (
    with_running_totals_and_leads,
    get_top_n_per_group,
)
from lakesmith.plans.medallion.direct import shipping_priority
from lakesmith.plans.medallion.question import (
    RANKING_COLUMNS,
    DEFAULT_RANKING_PARAMS,
    Question,
    ranking_order,
)
from lakesmith.plans.medallion.silver import filter_segment_orders
from lakesmith.plans.versions.change_feed import SEQUENCE_COLUMNS, compute_net_changes
from lakesmith.sources.orders import OrderTables, read_order_source
from lakesmith.sources.parquet import read_table
from lakesmith.tables.edits import replace_rows
from lakesmith.tables.lake import Lake

RANKINGS_BY_CUTOFF = "shipping_priority_by_cutoff"
MONTHLY_CUTOFFS = tuple(date(1995, month, 15) for month in range(1, 13))


def shipping_priority_by_segment(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = DEFAULT_RANKING_PARAMS.cutoff,
    top: int = DEFAULT_RANKING_PARAMS.top,
) -> DataFrame:
    """Rank the `top` orders by unshipped revenue within each market segment."""
    source = read_order_source(spark, source_dir)
    orders = source.orders.filter(col("orderdate") < cutoff).select(
        "orderkey", "custkey", "orderdate", "shippriority"
    )
    customer_segments = source.customer.select("custkey", "mktsegment").dropna()
    revenues = _with_unshipped_totals(
        lookup_join(orders, customer_segments, "custkey"), source.lineitem, cutoff
    )
    return _rank_top_orders(revenues, "mktsegment", top)


def rank_at_cutoffs(
    tables: OrderTables, cutoffs: Sequence[date], segment: str, top: int
) -> DataFrame:
    """Rank the segment's orders at each of `cutoffs` in a single pass over the lines.

    An order's lines that ship between the same two cutoffs always contribute to the same rankings.
    They are pre-aggregated, and only the sums are exploded to the cutoffs where they are unshipped.
    """
    cutoffs = sorted(set(cutoffs))
    last_open_cutoff = coalesce(
        *(when(col("shipdate") > cutoff, cutoff) for cutoff in reversed(cutoffs))
    )
    orders = filter_segment_orders(
        tables.orders, tables.customer, Question(segment, cutoffs[-1])
    )
    line_totals = aggregate_and_join(
        tables.lineitem.filter(col("shipdate") > cutoffs[0]),
        orders.select("orderkey", "orderdate", "shippriority"),
        "orderkey",
        decimal_sum(line_revenue()).alias("revenue"),
        by=[last_open_cutoff.alias("open_until")],
    )
    open_cutoffs = F.filter(
        lit(cutoffs), lambda day: (col("orderdate") < day) & (day <= col("open_until"))
    )
    revenues = (
        line_totals.withColumn("cutoff", explode(open_cutoffs))
        .groupBy("cutoff", "orderkey", "orderdate", "shippriority")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return _rank_top_orders(revenues, "cutoff", top)


def shipping_priority_by_cutoff(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    cutoffs: Sequence[date] = MONTHLY_CUTOFFS,
    segment: str = DEFAULT_RANKING_PARAMS.segment,
    top: int = DEFAULT_RANKING_PARAMS.top,
) -> DataFrame:
    """Backfill the Gold ranking for `cutoffs`, preserving other cutoffs, and return the table."""
    table = (lake or Lake.scratch(spark)).gold(RANKINGS_BY_CUTOFF)
    rankings = rank_at_cutoffs(
        read_order_source(spark, source_dir), cutoffs, segment, top
    )
    if table.exists():
        replace_rows(table, col("cutoff").isin(*cutoffs), rankings)
    else:
        table.replace(rankings)
    return table.read()


def unshipped_order_ranking(
    spark: SparkSession, source_dir: str, question: Question = DEFAULT_RANKING_PARAMS
) -> DataFrame:
    """Rank all unshipped orders in the segment, with a running revenue total in rank order."""
    source = read_order_source(spark, source_dir)
    orders = filter_segment_orders(source.orders, source.customer, question)
    revenues = _with_unshipped_totals(
        orders.drop("mktsegment"), source.lineitem, question.cutoff
    )
    ranked = with_running_totals_and_leads(
        revenues,
        ranking_order(),
        totals={"rank_no": lit(1), "running_revenue": col("revenue")},
    )
    return ranked.select(
        "rank_no", *RANKING_COLUMNS, "lines_cnt", "running_revenue"
    ).withColumns(
        {name: col(name).cast("double") for name in ("revenue", "running_revenue")}
    )


def shipping_priority_as_of(
    spark: SparkSession,
    source_dir: str,
    instant: datetime = datetime(1996, 2, 15, tzinfo=UTC),
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Rank the unshipped orders as of event time `instant`, including late-arriving changes.

    By contrast, a Gold snapshot reflects only the changes that had arrived when it was written.
    """
    source = read_order_source(spark, source_dir)
    order_cols = ["orderkey", "custkey", "orderdate", "shippriority"]
    changes = read_table(spark, source_dir, "order_changes").filter(
        col("changed_at") <= instant
    )
    changed_keys, upserts = compute_net_changes(
        changes.select("op", *SEQUENCE_COLUMNS, *order_cols)
    )
    unchanged_orders = source.orders.select(*order_cols).join(
        changed_keys, "orderkey", "left_anti"
    )
    return shipping_priority(
        source._replace(orders=unchanged_orders.unionByName(upserts)), question
    )


def _with_unshipped_totals(
    orders: DataFrame, lineitem: DataFrame, cutoff: date
) -> DataFrame:
    return aggregate_and_join(
        lineitem.filter(col("shipdate") > cutoff),
        orders.drop("custkey"),
        "orderkey",
        decimal_sum(line_revenue()).alias("revenue"),
        count("*").alias("lines_cnt"),
    )


def _rank_top_orders(revenues: DataFrame, group_col: str, top: int) -> DataFrame:
    top_orders = get_top_n_per_group(revenues, [group_col], ranking_order(), top)
    return top_orders.select(group_col, "rank_no", *RANKING_COLUMNS).withColumn(
        "revenue", col("revenue").cast("double")
    )
