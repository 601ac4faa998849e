"""Bronze: raw source tables with provenance columns for the source and ingestion time."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp

from lakesmith.concurrency import run_concurrently
from lakesmith.functions.times import format_year_month
from lakesmith.sources.orders import OrderTables, read_for_loading
from lakesmith.tables.lake import Lake
from lakesmith.tables.table import Draft, Table

SOURCE_LABEL = "tpch.sf1"
SHIP_MONTH = "ship_month"


def with_provenance(df: DataFrame, source: Column | str = SOURCE_LABEL) -> DataFrame:
    """Add the source label and a local ingestion timestamp, which is constant within a write."""
    return df.withColumns({"_source": lit(source), "_ingested_at": localtimestamp()})


def with_ship_month(lines: DataFrame) -> DataFrame:
    """Add the `ship_month` partition column to `lines`."""
    return lines.withColumn(SHIP_MONTH, format_year_month("shipdate"))


def reload_tables(
    sources_by_table: Mapping[Table, DataFrame],
    label: str = SOURCE_LABEL,
    by_ship_month: bool = False,
) -> None:
    """Replace each table with its source rows, tagged with the source `label`.

    Tables are written concurrently and committed only if every write succeeds. By default a load
    is just a scan and a write. With `by_ship_month`, lines are shuffled once into one partition per
    month plus one for null dates, so later date range reads can prune partitions.
    """

    def stage_replacement(table: Table, df: DataFrame) -> Draft:
        df = with_provenance(df, label)
        if by_ship_month and "shipdate" in df.columns:
            return table.draft_replacement(with_ship_month(df), partition_by=SHIP_MONTH)
        return table.draft_replacement(df)

    if sources_by_table:
        write_tasks = [
            partial(stage_replacement, table, df)
            for table, df in sources_by_table.items()
        ]
        for draft in run_concurrently(next(iter(sources_by_table)).spark, *write_tasks):
            draft.commit()


def load_bronze(
    lake: Lake, source_dir: str, *table_names: str, label: str = SOURCE_LABEL
) -> None:
    """Fully reload the given order tables (all three by default) from a source directory."""
    source = read_for_loading(lake.spark, source_dir, *table_names)
    reload_tables({lake.bronze(name): df for name, df in source.items()}, label)


def read_bronze(lake: Lake) -> OrderTables:
    """Read the current snapshot of each of the three Bronze order tables."""
    return OrderTables(*(lake.bronze(name).read() for name in OrderTables._fields))


def read_shipped_after(lake: Lake, cutoff: date) -> DataFrame:
    """Read Bronze lines that ship strictly after `cutoff`, pruning any earlier month partitions."""
    table = lake.bronze("lineitem")
    current_version = table.current()
    lines = table.scan(current_version).filter(col("shipdate") > cutoff)
    if current_version.partition_by == SHIP_MONTH:
        return lines.filter(col(SHIP_MONTH) >= format_year_month(lit(cutoff)))
    return lines


def bronze_ingest_customer(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reload the customers into Bronze and return the stored table."""
    return _ingest("customer", source_dir, lake or Lake.scratch(spark))


def bronze_ingest_orders(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reload the orders into Bronze and return the stored table."""
    return _ingest("orders", source_dir, lake or Lake.scratch(spark))


def bronze_ingest_lineitem(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reload the order lines into Bronze, including duplicates, and return the stored table."""
    return _ingest("lineitem", source_dir, lake or Lake.scratch(spark))


def _ingest(table_name: str, source_dir: str, lake: Lake) -> DataFrame:
    load_bronze(lake, source_dir, table_name)
    return lake.bronze(table_name).read()
