"""Lake-wide inventory of commit logs, data files and storage usage.

Each listing scans a layer's location once, regardless of the number of tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    lit,
    max_by,
    regexp_extract,
    replace,
    struct,
    url_decode,
    when,
)

from lakesmith.operators.combine import union_labelled
from lakesmith.operators.joins import lookup_join
from lakesmith.tables.folders import Folder
from lakesmith.tables.lake import Lake
from lakesmith.tables.version import LOG_SCHEMA

TABLE_KEY_COLUMNS = ["layer", "schema_name", "table_name"]

# Matches a log record or data file path. Captures the schema, table and data folder (as logged).
_PATH_SUFFIX_PATTERN = (
    r"/(\w+)/(\w+)/(?:log/\d+\.json|data/(lake_write=.+)/[^/]+\.parquet)$"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_current_versions(lake: Lake) -> DataFrame:
    """Return the latest log record of each existing table."""
    entries = _read_log_records(lake)
    record = struct(
        *(name for name in entries.columns if name not in TABLE_KEY_COLUMNS)
    )
    return (
        entries.groupBy(*TABLE_KEY_COLUMNS)
        .agg(max_by(record, "entry_no").alias("latest"))
        .select(*TABLE_KEY_COLUMNS, "latest.*")
        .filter(col("event") != "drop")
    )


def read_log_entries(lake: Lake) -> DataFrame:
    """Return the log records of existing tables; `is_latest` flags each table's current state."""
    entries = _read_log_records(lake)
    entry_bounds = entries.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.max("entry_no").alias("_last"),
        F.max("first_entry_no").alias("_first"),
        max_by(col("event") == "drop", "entry_no").alias("_is_dropped"),
    )
    return (
        lookup_join(
            entries, entry_bounds.filter(~col("_is_dropped")), TABLE_KEY_COLUMNS
        )
        .filter(col("entry_no") >= col("_first"))
        .select(*entries.columns, (col("entry_no") == col("_last")).alias("is_latest"))
    )


def list_data_files(lake: Lake) -> DataFrame:
    """List every data file, in use or not, with its table, folder, path, record count and size."""
    by_file = _read_row_counts_and_sizes(lake).groupBy(
        *TABLE_KEY_COLUMNS, "folder", "file_path"
    )
    return by_file.agg(
        F.sum("rows_cnt").alias("record_count"),
        F.sum("bytes").alias("file_size_in_bytes"),
    )


def list_data_folders(lake: Lake) -> DataFrame:
    """List every data folder, in use or not, with its `rows_cnt`, `files` and `bytes`."""
    totals = (F.sum(name).alias(name) for name in ("rows_cnt", "files", "bytes"))
    return (
        _read_row_counts_and_sizes(lake)
        .groupBy(*TABLE_KEY_COLUMNS, "folder")
        .agg(*totals)
    )


def classify_folder_usage(lake: Lake) -> DataFrame:
    """Return the output of `list_data_folders` with a `usage` column.

    Usage is `current`, `history` or `unused` (orphaned by a replaced or dropped table, a failed
    run or a draft). Unused folders can be deleted while no job is running on their table.
    """
    referenced_folders = (
        read_log_entries(lake)
        .select(*TABLE_KEY_COLUMNS, explode("folders").alias("folder"), "is_latest")
        .groupBy(*TABLE_KEY_COLUMNS, "folder")
        .agg(bool_or("is_latest").alias("is_current"))
    )
    is_current = col("is_current")
    usage = when(is_current, "current").when(~is_current, "history").otherwise("unused")
    return (
        list_data_folders(lake)
        .join(referenced_folders, [*TABLE_KEY_COLUMNS, "folder"], "left")
        .select(
            *TABLE_KEY_COLUMNS,
            "folder",
            usage.alias("usage"),
            "rows_cnt",
            "files",
            "bytes"
        )
    )


def _read_log_records(lake: Lake) -> DataFrame:
    records = _with_table_location(_scan_layers(lake, "json", LOG_SCHEMA, "*.json"))
    return records.drop("file_path", "folder")


def _read_row_counts_and_sizes(lake: Lake) -> DataFrame:
    """Return the row counts and listed sizes of the data files, without reading any data column."""
    rows = _scan_layers(lake, "parquet", "_no_column int", "*.parquet")
    files = _scan_layers(lake, "binaryFile", _BINARY_FILE_SCHEMA, "*.parquet")
    # Make the path depend on the count, so path filters are not pushed down and evaluated per row.
    path = when(col("count") > 0, col("file_path"))
    counts = rows.groupBy("layer", "file_path").count()
    counts = counts.select("layer", path, "count", lit(0), lit(0))
    sizes = files.selectExpr(
        "layer", "file_path", "0 AS rows_cnt", "1 AS files", "length AS bytes"
    )
    return _with_table_location(sizes.union(counts))


def _scan_layers(lake: Lake, source: str, schema: str, glob_pattern: str) -> DataFrame:
    """Read the files matching `glob_pattern` in every layer, adding `layer` and `file_path`."""

    def scan_layer(location: str) -> DataFrame:
        paths = [location] if Folder(lake.spark, location).has(".") else []
        options = {"recursiveFileLookup": True, "pathGlobFilter": glob_pattern}
        df = lake.spark.read.load(paths, source, schema, **options)
        return df.select("_metadata.file_path", "*")

    layers = lake.locations.items()
    return union_labelled(
        "layer", {layer: scan_layer(str(location)) for layer, location in layers}
    )


def _with_table_location(df: DataFrame) -> DataFrame:
    """Keep rows whose `file_path` belongs to a table, adding its schema, table and folder names."""

    def extract_path_part(group: int) -> Column:
        return regexp_extract("file_path", _PATH_SUFFIX_PATTERN, group)

    folder = url_decode(replace(extract_path_part(3), lit("+"), lit("%2B")))
    return df.filter(col("file_path").rlike(_PATH_SUFFIX_PATTERN)).withColumns(
        {
            "schema_name": extract_path_part(1),
            "table_name": extract_path_part(2),
            "folder": folder,
        }
    )
