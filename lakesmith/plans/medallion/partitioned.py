"""Partition Bronze order lines by ship month so that date filters can prune partitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    lit,
    substring_index,
    trunc,
    unix_date,
    when,
)

from lakesmith.functions.money import decimal_sum, line_revenue
from lakesmith.functions.times import format_year_month
from lakesmith.plans.medallion.bronze import (
    SHIP_MONTH,
    reload_tables,
    with_provenance,
    with_ship_month,
)
from lakesmith.sources.deliveries import split_by_boundaries
from lakesmith.sources.parquet import read_as_delivered
from lakesmith.tables.edits import replace_rows
from lakesmith.tables.lake import Lake
from lakesmith.tables.table import FILE_COLUMN, Table


def reload_months(
    table: Table, source: DataFrame, late_lines: DataFrame
) -> list[str | None]:
    """Reload the partitions affected by `late_lines` from `source` and return their months.

    Whole partitions are overwritten in one commit, so the reload is idempotent. Only one row per
    month is collected to the driver, regardless of the number of lines.
    """
    month_starts = late_lines.select(
        trunc("shipdate", "month").alias("start")
    ).distinct()
    start_by_month = dict(
        month_starts.select(format_year_month("start"), unix_date("start")).collect()
    )
    months = list(start_by_month)
    if months:
        # The month filter cannot be pushed down to Parquet, but this bound skips older row groups.
        earliest = min(
            (day for day in start_by_month.values() if day is not None), default=None
        )
        shipdate = col("shipdate")
        in_scan_range = (
            shipdate >= date_from_unix_date(lit(earliest))
        ) | shipdate.isNull()
        is_reloaded = _in_ship_months(months)
        lines = with_ship_month(with_provenance(source.filter(in_scan_range)))
        replace_rows(table, is_reloaded, lines.filter(is_reloaded))
    return months


def _in_ship_months(months: list[str | None]) -> Column:
    non_null_months = [month for month in months if month is not None]
    month = col(SHIP_MONTH)
    return when(month.isNull(), None in months).otherwise(month.isin(non_null_months))


def bronze_partition_by_ship_month(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Partition lines by ship month and return monthly row/file counts, date range and revenue."""
    table = (lake or Lake.scratch(spark)).bronze("lineitem")
    reload_tables(
        {table: read_as_delivered(spark, source_dir, "src_lineitem")},
        by_ship_month=True,
    )
    return (
        table.scan(table.current(), with_file=True)
        .groupBy(SHIP_MONTH)
        .agg(
            count("*").alias("rows_cnt"),
            F.min("shipdate").alias("first_shipdate"),
            F.max("shipdate").alias("last_shipdate"),
            decimal_sum(line_revenue()).cast("double").alias("revenue"),
            count_distinct(substring_index(FILE_COLUMN, "/", -1)).alias("files"),
        )
    )


def late_lines_partition_reload(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    late_from: date = date(1995, 7, 1),
) -> DataFrame:
    """Load lines received before `late_from`, then reload the partitions with late-arriving lines.

    Returns each month's row counts before and after, whether it was reloaded, and its revenue.
    """
    table = (lake or Lake.scratch(spark)).bronze("lineitem")
    lines = read_as_delivered(spark, source_dir, "src_lineitem")
    on_time_lines, late_lines = split_by_boundaries(lines, "receiptdate", [late_from])
    reload_tables({table: on_time_lines}, by_ship_month=True)
    initial_snapshot_id = table.current().snapshot_id
    reloaded_months = reload_months(table, lines, late_lines)

    is_after = col("is_after")
    before = table.read(initial_snapshot_id).select(
        SHIP_MONTH, lit(False).alias("is_after")
    )
    after = table.read().select(
        SHIP_MONTH, lit(True).alias("is_after"), line_revenue().alias("amount")
    )
    return (
        after.unionByName(before, allowMissingColumns=True)
        .groupBy(SHIP_MONTH)
        .agg(
            count_if(~is_after).alias("rows_before"),
            count_if(is_after).alias("rows_after"),
            _in_ship_months(reloaded_months).alias("reloaded"),
            decimal_sum("amount").cast("double").alias("revenue"),
        )
    )
