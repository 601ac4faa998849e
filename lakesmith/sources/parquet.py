"""Readers for input tables stored as `<name>.parquet` files or folders in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from lakesmith.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a known table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(_location(source_dir, name))


def read_as_delivered(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with an inferred schema, for loads that must keep every source column."""
    return spark.read.parquet(_location(source_dir, name))


def _location(source_dir: str, name: str) -> str:
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"
