"""Row counts, totals and sizes of stored tables. Each report builds a single query plan."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lakesmith.functions.money import decimal_sum
from lakesmith.functions.sizes import bytes_to_mib
from lakesmith.operators.combine import union_labelled
from lakesmith.tables import metadata
from lakesmith.tables.table import Table
from lakesmith.tables.version import CODEC_PROPERTY, FORMAT_PROPERTY, Version


class ReportInput(NamedTuple):
    """A table version to report on, with the table's snapshot count when it was pinned."""

    table: Table
    version: Version
    snapshots: int
    revenue: Column | str | None


def pin_report_input(
    table: Table, revenue: Column | str | None = None, snapshot_id: int | None = None
) -> ReportInput:
    """Pin the current version or a given snapshot, along with its per-row `revenue` expression."""
    current = table.current()
    version = current if snapshot_id is None else table.version(snapshot_id)
    return ReportInput(table, version, current.snapshot_count, revenue)


def compute_control_totals(
    label_col: str, inputs: Mapping[object, ReportInput]
) -> DataFrame:
    """Return `snapshots`, `rows_cnt` and exact decimal `revenue` per input, keyed by `label_col`."""

    def compute_totals(report_input: ReportInput) -> DataFrame:
        revenue = (
            lit(None)
            if report_input.revenue is None
            else decimal_sum(report_input.revenue)
        )
        return report_input.table.scan(report_input.version).agg(
            lit(report_input.snapshots).cast("bigint").alias("snapshots"),
            count("*").alias("rows_cnt"),
            revenue.alias("revenue"),
        )

    return union_labelled(
        label_col,
        {key: compute_totals(report_input) for key, report_input in inputs.items()},
    )


def compute_totals_and_sizes(
    label_col: str, inputs: Mapping[object, ReportInput], places: int = 2
) -> DataFrame:
    """Return `compute_control_totals` with revenue as a double, plus the `file_summary` columns."""
    file_dfs = {
        key: metadata.list_files(report_input.table, report_input.version.folders)
        for key, report_input in inputs.items()
    }
    return (
        compute_control_totals(label_col, inputs)
        .unionByName(union_labelled(label_col, file_dfs), allowMissingColumns=True)
        .groupBy(label_col)
        .agg(
            F.max("snapshots").alias("snapshots"),
            F.max("rows_cnt").alias("rows_cnt"),
            F.max(col("revenue").cast("double")).alias("revenue"),
            *_file_aggregations(places),
        )
    )


def file_summary(
    table: Table, snapshot_id: int | None = None, places: int = 2
) -> DataFrame:
    """Return one row with the data file count (`files`) and total size (`bytes`, `size_mb`)."""
    return metadata.files(table, snapshot_id).agg(*_file_aggregations(places))


def union_table_reports(
    tables: Iterable[Table], report_fn: Callable[[Table], DataFrame]
) -> DataFrame:
    """Union the results of `report_fn` for each table, with its name in a leading `tbl` column."""
    return union_labelled("tbl", {table.name: report_fn(table) for table in tables})


def count_table_rows(tables: Iterable[Table]) -> DataFrame:
    """Return `tbl` and `rows_cnt` for each table without reading any columns."""
    return union_table_reports(
        tables, lambda table: table.read().agg(count("*").alias("rows_cnt"))
    )


def get_format_settings(tables: Iterable[Table]) -> DataFrame:
    """Return each table's file format and compression codec as `tbl`, `key` and `value`."""
    properties_df = union_table_reports(tables, metadata.properties)
    return properties_df.filter(col("key").isin(FORMAT_PROPERTY, CODEC_PROPERTY))


def value_counts(df: DataFrame, column: str, count_col: str = "rows_cnt") -> DataFrame:
    """Count the rows for each value of `column`, including null, sorted by value."""
    return df.groupBy(column).agg(count("*").alias(count_col)).orderBy(column)


def _file_aggregations(places: int) -> list[Column]:
    total_bytes = coalesce(F.sum("file_size_in_bytes"), lit(0))
    return [
        count("file_size_in_bytes").alias("files"),
        total_bytes.alias("bytes"),
        bytes_to_mib(total_bytes, places).alias("size_mb"),
    ]
