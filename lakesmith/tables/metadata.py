"""Table metadata exposed as queryable DataFrames."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, isnotnull, lit

from lakesmith.sources.literals import literal_rows
from lakesmith.tables.table import Table
from lakesmith.tables.version import LOG_SCHEMA, Version

# The `content` value for data files. Edits are copy-on-write, so there are no other file types.
DATA_FILE_CONTENT_TYPE = 0

_FILES_SCHEMA = "file_path string, content int, file_size_in_bytes bigint"


def describe(table: Table, snapshot_id: int | None = None) -> DataFrame:
    """Return the current or a snapshot's schema as `column_pos`, `column_name` and `data_type`."""
    columns = table.version(snapshot_id).columns
    return literal_rows(
        table.spark,
        [
            (position, column.name, column.data_type)
            for position, column in enumerate(columns, 1)
        ],
        "column_pos int, column_name string, data_type string",
    )


def properties(table: Table) -> DataFrame:
    """Return the current table properties as `key` and `value`."""
    property_rows = sorted(table.current().properties.items())
    return literal_rows(table.spark, property_rows, "key string, value string")


def refs(table: Table) -> DataFrame:
    """Return the only snapshot reference: `name` is `main`, with the current `snapshot_id`."""
    main_ref = ("main", table.current().snapshot_id)
    return literal_rows(table.spark, [main_ref], "name string, snapshot_id bigint")


def snapshots(table: Table) -> DataFrame:
    """Return one row per commit, including rolled-back commits."""
    commits_df = _read_commits(table, table.current())
    return commits_df.select("snapshot_id", "parent_id", "operation", "committed_at")


def affected_rows(table: Table) -> DataFrame:
    """Return `affected_rows`: the count removed by each delete or matched by each merge update."""
    commits_df = _read_commits(table, table.current()).filter(
        isnotnull("affected_rows")
    )
    return commits_df.select("snapshot_id", "operation", "affected_rows")


def history(table: Table) -> DataFrame:
    """Return one row per commit, flagging the current snapshot and its ancestors.

    A rollback does not add a row or change `made_current_at`.
    """
    current = table.current()
    snapshot_id = col("snapshot_id")
    rollback_ranges = lit([list(bounds) for bounds in current.abandoned]).cast(
        "array<array<bigint>>"
    )
    is_rolled_back = exists(
        rollback_ranges,
        lambda bounds: (bounds[0] < snapshot_id) & (snapshot_id < bounds[1]),
    )
    return _read_commits(table, current).select(
        col("committed_at").alias("made_current_at"),
        "snapshot_id",
        "parent_id",
        "operation",
        (~is_rolled_back).alias("is_current_ancestor"),
    )


def files(table: Table, snapshot_id: int | None = None) -> DataFrame:
    """`file_path`, `content` and `file_size_in_bytes` of the current files, or of a snapshot's."""
    return list_files(table, table.version(snapshot_id).folders)


def list_files(table: Table, folders: Collection[str]) -> DataFrame:
    """List the data files in `folders` without opening them, using the same schema as `files`."""
    if not folders:
        return literal_rows(table.spark, [], _FILES_SCHEMA)
    files_df = table.spark.read.format("binaryFile").load(table.locate(folders))
    return files_df.select(
        col("_metadata.file_path"),
        lit(DATA_FILE_CONTENT_TYPE).alias("content"),
        col("length").alias("file_size_in_bytes"),
    )


def _read_commits(table: Table, current: Version) -> DataFrame:
    log_df = table.spark.read.schema(LOG_SCHEMA).json(
        table.log.location, mode="FAILFAST"
    )
    in_table_history = col("entry_no").between(current.first_entry_no, current.entry_no)
    return log_df.filter(in_table_history & (col("event") == "commit"))
