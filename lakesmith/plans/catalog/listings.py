"""Catalog metadata readers shared by several reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from lakesmith.sources.parquet import read_table

CURRENT_REF = "main"

# A ref or parent link is valid only if it points to a snapshot of the same table.
SNAPSHOT_KEY = ["table_id", "snapshot_id"]


def read_named_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the catalog's tables and add each fully qualified name as `tbl`."""
    full_name = concat_ws(".", "layer", "schema_name", "table_name")
    return read_table(spark, source_dir, "lake_tables").withColumn("tbl", full_name)


def read_current_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each `table_id` with the `snapshot_id` that its main branch points to."""
    refs = read_table(spark, source_dir, "lake_refs")
    return refs.filter(col("ref_name") == CURRENT_REF).select(*SNAPSHOT_KEY)
