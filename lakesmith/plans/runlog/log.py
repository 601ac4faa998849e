"""Helpers for the statement log. Statements may repeat, but only as exact duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lakesmith.functions.times import elapsed_ms
from lakesmith.sources.parquet import read_table


def read_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw statement log, including duplicates."""
    return read_table(spark, source_dir, "run_log")


def deduplicate_statements(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `query_id` and `columns`, with one row per statement.

    Duplicates are dropped after the projection to avoid shuffling long query text.
    """
    return log.select("query_id", *columns).distinct()


def duration_ms() -> Column:
    """Return the execution time in ms, excluding queue time. Clock skew can make it negative."""
    return elapsed_ms("started", "ended")


def seconds(milliseconds: Column) -> Column:
    """Convert milliseconds to seconds. Sum integer milliseconds first to keep totals exact."""
    return milliseconds / 1000


def has_failed() -> Column:
    """Return whether a statement ended in an error."""
    return col("run_state") == "FAILED"


def has_finished() -> Column:
    """Return whether a statement completed successfully."""
    return col("run_state") == "FINISHED"


def has_valid_duration() -> Column:
    """Return whether a statement finished with a non-negative duration."""
    return has_finished() & (duration_ms() >= 0)
