"""Ingest delimited order files into Bronze and quarantine invalid lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lakesmith.concurrency import run_concurrently
from lakesmith.operators.joins import lookup_join
from lakesmith.plans.medallion.bronze import with_provenance
from lakesmith.scratch import materialize
from lakesmith.sources.delimited import parse_order_lines
from lakesmith.sources.parquet import read_table
from lakesmith.sources.schemas import ORDER_COLUMNS
from lakesmith.tables.lake import Lake
from lakesmith.tables.table import Table

ACCEPTED_TABLE = "landed_orders"
QUARANTINE_TABLE = "landed_orders_quarantine"

_LINE_KEY = ["file_name", "line_no"]


def load_landed_lines(lake: Lake, raw_lines: DataFrame) -> None:
    """Append new lines to the accepted or quarantine table, skipping those already loaded.

    Each append is idempotent, so a load that wrote only one of the tables can safely be rerun.
    """
    is_accepted = col("status") == "ok"
    # Materialize the result because parsing is expensive and both tables need it.
    parsed = materialize(
        parse_order_lines(raw_lines.select(*_LINE_KEY, "raw_line")).withColumn(
            "raw_line", when(~is_accepted, col("raw_line"))
        )
    )
    accepted = parsed.filter(is_accepted).select(*ORDER_COLUMNS, *_LINE_KEY)
    rejected = parsed.filter(~is_accepted).select(*_LINE_KEY, "raw_line", "status")
    run_concurrently(
        lake.spark,
        partial(_append_new_lines, lake.bronze(ACCEPTED_TABLE), accepted),
        partial(_append_new_lines, lake.bronze(QUARANTINE_TABLE), rejected),
    )


def _append_new_lines(table: Table, lines: DataFrame) -> None:
    if table.exists():
        lines = lookup_join(
            lines, table.read().select(*_LINE_KEY), _LINE_KEY, "left_anti"
        )
    table.append(with_provenance(lines, col("file_name")))


def bronze_ingest_delimited(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the landed order files and return every stored line with its status and values."""
    lake = lake or Lake.scratch(spark)
    load_landed_lines(lake, read_table(spark, source_dir, "landed_orders"))
    accepted = lake.bronze(ACCEPTED_TABLE).read()
    rejected = lake.bronze(QUARANTINE_TABLE).read()
    return accepted.select(
        *_LINE_KEY, lit("ok").alias("status"), *ORDER_COLUMNS
    ).unionByName(rejected.select(*_LINE_KEY, "status"), allowMissingColumns=True)
