"""Maintenance for frequently updated tables: compaction and storage usage reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from lakesmith.functions.money import line_revenue
from lakesmith.plans.medallion import gold, silver
from lakesmith.plans.medallion.bronze import with_provenance
from lakesmith.plans.versions.deletes import ACCIDENTAL_DELETE_PREDICATE
from lakesmith.plans.versions.evolution import backfill_column
from lakesmith.sources.parquet import read_as_delivered
from lakesmith.tables import census, edits, reports
from lakesmith.tables.compaction import compact
from lakesmith.tables.lake import Lake

QUARTERS = (1, 2, 3, 4)


def compact_small_files(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load line items into Bronze in one batch per receipt quarter, then compact the table.

    Returns snapshots, rows, revenue, files and bytes `before` and `after` the compaction.
    """
    table = (lake or Lake.scratch(spark)).bronze("lineitem")
    line_items = with_provenance(read_as_delivered(spark, source_dir, "src_lineitem"))
    receipt_quarter = coalesce(F.quarter("receiptdate"), lit(QUARTERS[-1]))
    table.replace(line_items.filter(receipt_quarter == QUARTERS[0]))
    for quarter in QUARTERS[1:]:
        table.append(line_items.filter(receipt_quarter == quarter))
    stages = {"before": reports.pin_report_input(table, line_revenue())}
    compact(table)
    stages["after"] = reports.pin_report_input(table, line_revenue())
    return reports.compute_totals_and_sizes("stage", stages).drop("size_mb")


def count_rows_by_usage(lake: Lake) -> DataFrame:
    """Count the rows in current, historical and unused folders for each table in the namespace."""

    def sum_row_counts(usage: str) -> Column:
        return F.sum(when(col("usage") == usage, col("rows_cnt")).otherwise(0))

    return (
        census.classify_folder_usage(lake)
        .filter(col("schema_name") == lake.namespace)
        .groupBy(concat_ws(".", "layer", "table_name").alias("tbl"))
        .agg(
            sum_row_counts("current").alias("current_rows"),
            sum_row_counts("history").alias("historical_rows"),
            sum_row_counts("unused").alias("unused_rows"),
        )
    )


def reclaimable_space(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    condition: str = ACCIDENTAL_DELETE_PREDICATE,
) -> DataFrame:
    """Refresh twice, backfill, delete and stage an uncommitted Gold write, then count rows by usage."""
    lake = lake or Lake.scratch(spark)
    for _ in range(2):
        gold.gold_shipping_priority(spark, source_dir, lake)
    orders = lake.bronze("orders").read()
    backfill_column(
        lake.silver(silver.SEGMENT_ORDERS), orders, ["orderkey"], "orderpriority"
    )
    edits.delete_rows(lake.silver(silver.ORDER_LINES), expr(condition))
    lake.gold(gold.SHIPPING_PRIORITY).draft_overwrite(gold.ranking_from_silver(lake))
    return count_rows_by_usage(lake)
