"""Readers for the order source tables: customers, orders and line items."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakesmith.concurrency import run_concurrently
from lakesmith.sources.parquet import read_as_delivered, read_table

# Column prefixes and date columns defined by the TPC-H specification.
COLUMN_PREFIXES = {"customer": "c_", "orders": "o_", "lineitem": "l_"}
DATE_COLUMNS = ("orderdate", "shipdate", "commitdate", "receiptdate")


class OrderTables(NamedTuple):
    """The three base tables of the pipeline, read from a source or from Bronze."""

    customer: DataFrame
    orders: DataFrame
    lineitem: DataFrame


def read_order_source(spark: SparkSession, source_dir: str) -> OrderTables:
    """Read `src_customer`, `src_orders` and `src_lineitem` with their declared schemas."""
    names = OrderTables._fields
    return OrderTables(
        *(read_table(spark, source_dir, f"src_{name}") for name in names)
    )


def read_for_loading(
    spark: SparkSession, source_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named order tables (all three by default), keeping every source column."""
    names = names or OrderTables._fields
    readers = (
        partial(read_as_delivered, spark, source_dir, f"src_{name}") for name in names
    )
    return dict(zip(names, run_concurrently(spark, *readers), strict=True))


def read_prefixed_source(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read `customer`, `orders` and `lineitem`, and normalize their TPC-H column names.

    All rows and columns are kept. If the source has no `shippriority` column, it defaults to 0.
    """
    tables = {
        name: conform(read_as_delivered(spark, source_dir, name), prefix)
        for name, prefix in COLUMN_PREFIXES.items()
    }
    if "shippriority" not in tables["orders"].columns:
        tables["orders"] = tables["orders"].withColumn("shippriority", lit(0))
    return tables


def conform(df: DataFrame, prefix: str) -> DataFrame:
    """Strip `prefix` from the column names and cast the date columns to `date`."""
    names = [name.removeprefix(prefix) for name in df.columns]
    date_casts = {
        name: col(name).cast("date") for name in DATE_COLUMNS if name in names
    }
    return df.toDF(*names).withColumns(date_casts)
