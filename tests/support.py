"""Helpers for building test inputs and comparing output with SQL or Python reference results."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakesmith import build_session
from lakesmith.sources.schemas import SCHEMAS
from lakesmith.tables import metadata
from lakesmith.tables.table import Draft, Table

# These settings make a few thousand rows behave like a large table: auto-broadcast is disabled,
# hot keys are salted, and groups span blocks. The time zone has a fractional-hour UTC offset.
CONSTRAINED_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

PREFIXED_SCHEMAS = {
    "customer": "c_custkey bigint, c_name string, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": """
        l_orderkey bigint, l_linenumber int, l_extendedprice double, l_discount double,
        l_shipdate timestamp_ntz""",
}


def get_local_session() -> SparkSession:
    """Return the local SparkSession shared by all tests."""
    spark = build_session(
        "lakesmith-tests",
        "local[*]",
        {
            # Disable the C2 JIT compiler, which only slows down the suite's thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@contextmanager
def crash_on_commit(table_name: str) -> Iterator[None]:
    """Inject and expect a crash after data is written for `table_name` but before it is committed."""
    original_commit = Draft.commit

    def commit_or_crash(draft: Draft) -> int:
        if draft.table.name == table_name:
            raise SimulatedCrash(f"crashed before committing {table_name}")
        return original_commit(draft)

    with patch.object(Draft, "commit", commit_or_crash):
        with pytest.raises(Exception, match="crashed before committing"):
            yield


def data_files(table: Table) -> set[Path]:
    """Return all data files of a local table, including those outside the current snapshot."""
    return set(Path(table.data_location).rglob("*.parquet"))


def get_snapshot_operations(table: Table) -> list[str]:
    """Return the operation of each table snapshot, oldest first."""
    return [row.operation for row in sorted(metadata.snapshots(table).collect())]


def write_source(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write Parquet source tables to `folder`. Omitted tables are empty and missing values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in (SCHEMAS | PREFIXED_SCHEMAS).items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(list(tables.pop(name, [])), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `source_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(source_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Return a Counter of row tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(map(tuple, rows))


def assert_matches_sql(
    actual: pa.Table,
    expected_sql: str,
    source_dir: str,
    excluded_columns: Sequence[str] = (),
) -> None:
    """Assert that column names, types and rows match. `excluded_columns` need only be non-null."""
    expected = run_sql(expected_sql, source_dir)
    assert [name for name in excluded_columns if actual[name].null_count] == []
    actual = actual.drop_columns(list(excluded_columns))
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5]
        == list(expected_rows - actual_rows)[:5]
        == []
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of `df`."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(df: DataFrame, *columns: str) -> int:
    """Execute `df` and count the rows written by shuffles that include any of `columns`."""

    def sum_shuffle_records(node) -> int:
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and set(columns) & set(
            node.schema().fieldNames()
        ):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return sum_shuffle_records(plan)


def get_file_codecs(table: Table) -> set[str]:
    """Return the compression codecs in the Parquet footers of a local table's current files."""
    folders = map(Path, table.locate(table.current().folders))
    footers = [
        pq.read_metadata(file)
        for folder in folders
        for file in folder.glob("*.parquet")
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
