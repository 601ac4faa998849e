"""Delete and merge operations on stored tables, each committed as a single snapshot.

Operations are copy-on-write. Each first finds the data folders that contain affected rows, reading
only the filter or key columns and, for range-partitioned tables, pruning partitions by key. Only
those folders are rewritten. An operation that affects no rows writes no data.
"""

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, substring_index
from pyspark.sql.types import IntegralType

from lakesmith.errors import AmbiguousMergeError
from lakesmith.operators.joins import lookup_join
from lakesmith.operators.merge import find_merge_conflicts, update_matched, upsert_rows
from lakesmith.scratch import materialize
from lakesmith.tables.ranges import RANGE_COLUMN, KeyRanges
from lakesmith.tables.table import FILE_COLUMN, Table
from lakesmith.tables.version import Version


def delete_rows(table: Table, condition: Column) -> int:
    """Delete rows where `condition` is true (not false or null) and return the deleted count."""
    base = table.current()
    affected_folders = collect_folder_stats(
        base, table.scan(base, with_file=True).filter(condition)
    )
    deleted_count = sum(stats.rows for stats in affected_folders.values())
    remaining_df = (
        _exclude_matching_rows(table.scan(base, affected_folders), condition)
        if affected_folders
        else None
    )
    table.draft(
        base,
        "delete",
        remaining_df,
        replacing=affected_folders,
        affected_rows=deleted_count,
    ).commit()
    return deleted_count


def replace_rows(table: Table, condition: Column, rows: DataFrame) -> int:
    """Replace the rows matching `condition` with `rows` and return the snapshot ID."""
    base = table.current()
    affected_folders = collect_folder_stats(
        base, table.scan(base, with_file=True).filter(condition)
    )
    output_df = _exclude_matching_rows(
        table.scan(base, affected_folders), condition
    ).unionByName(rows)
    return _overwrite_folders(table, base, affected_folders, output_df)


def delete_keys(table: Table, keys: DataFrame) -> int:
    """Delete rows that match `keys` on all of its columns and return the snapshot ID."""
    base = table.current()
    affected_folders, remaining_df = _exclude_keys(table, base, keys)
    deleted_count = sum(stats.rows for stats in affected_folders.values())
    output_df = remaining_df if affected_folders else None
    return table.draft(
        base,
        "delete",
        output_df,
        replacing=affected_folders,
        affected_rows=deleted_count,
    ).commit()


def replace_keys(table: Table, keys: DataFrame, rows: DataFrame) -> int:
    """Replace the rows that `delete_keys` would delete with `rows` and return the snapshot ID."""
    base = table.current()
    affected_folders, remaining_df = _exclude_keys(table, base, keys)
    return _overwrite_folders(
        table, base, affected_folders, remaining_df.unionByName(rows)
    )


def merge_update(
    table: Table, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> int:
    """Update `columns` from source rows matched on `keys` and return the matched row count.

    Raises `AmbiguousMergeError` without writing anything if multiple source rows match the same
    target row.
    """
    base = table.current()
    source = source.select(
        *keys, *(col(name).cast(base.column(name).data_type) for name in columns)
    )
    key_counts_df = source.groupBy(*keys).agg(count("*").alias("_source_rows"))
    candidates_df = table.scan(
        base, _prune_folders(base, source.select(*keys)), with_file=True
    )
    matched_df = lookup_join(
        candidates_df.select(*keys, FILE_COLUMN), key_counts_df, keys
    )
    affected_folders = collect_folder_stats(
        base, matched_df, F.max("_source_rows").alias("sources")
    )
    if any(stats.sources > 1 for stats in affected_folders.values()):
        raise AmbiguousMergeError(
            f"Several source rows match one row of {table.name}.",
            find_merge_conflicts(table.scan(base), source, keys),
        )
    matched_count = sum(stats.rows for stats in affected_folders.values())
    merged_df = (
        update_matched(table.scan(base, affected_folders), source, keys, columns)
        if affected_folders
        else None
    )
    table.draft(
        base,
        "overwrite",
        merged_df,
        replacing=affected_folders,
        affected_rows=matched_count,
    ).commit()
    return matched_count


def upsert(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    *,
    newer_by: Sequence[str] = (),
    summed: Sequence[str] = (),
) -> int:
    """Upsert `source` into the table using `upsert_rows` and return the snapshot ID.

    A missing table is created, range-partitioned on the first key if that key is an integer.
    """
    source = materialize(source)
    if not table.exists():
        is_integer_key = isinstance(source.schema[keys[0]].dataType, IntegralType)
        return table.replace(
            source, KeyRanges.fitted(source, keys[0]) if is_integer_key else None
        )
    base = table.current()
    if _get_range_key(base) in keys:
        # Rewrite whole partitions so that inserts do not fragment a range across many folders.
        affected_folders = _prune_folders(base, source)
    else:
        join_key = struct(*keys).alias("_key")
        target_keys_df = table.scan(base, with_file=True).select(join_key, FILE_COLUMN)
        affected_folders = collect_folder_stats(
            base, target_keys_df.join(source.select(join_key), "_key", "left_semi")
        )
    merged_df = upsert_rows(
        table.scan(base, affected_folders),
        source,
        keys,
        newer_by=newer_by,
        summed=summed,
    )
    return _overwrite_folders(table, base, affected_folders, merged_df)


def read_matching_key_ranges(table: Table, keys: DataFrame) -> DataFrame:
    """Read the partitions that may contain `keys`, including their non-matching rows."""
    current = table.current()
    return table.scan(current, _prune_folders(current, keys))


def extract_data_folder(
    version: Version, file_path: Column | str = FILE_COLUMN
) -> Column:
    """Extract the data folder from a file path, as recorded in the log but URL-encoded."""
    depth = 2 if version.partition_by else 1
    return substring_index(substring_index(file_path, "/", -depth - 1), "/", depth)


def extract_partition(folder: str) -> str:
    """Return the `name=value` part of a data folder, or an empty string if unpartitioned."""
    return folder.partition("/")[2]


def collect_folder_stats(
    version: Version, rows: DataFrame, *aggregations: Column
) -> dict[str, Row]:
    """Collect the row count and any `aggregations` per data folder, derived from `FILE_COLUMN`.

    At most one row per folder in `version` is collected to the driver.
    """
    stats_df = rows.groupBy(extract_data_folder(version).alias("folder")).agg(
        count("*").alias("rows"), *aggregations
    )
    return {unquote(stats.folder): stats for stats in stats_df.collect()}


def _get_range_key(version: Version) -> str | None:
    """Return the current name of the range partition key, or None if there is none."""
    stored_name = version.key_ranges and version.key_ranges.key
    return next(
        (
            column.name
            for column in version.columns
            if column.stored_name == stored_name
        ),
        None,
    )


def _prune_folders(version: Version, keys: DataFrame) -> Collection[str]:
    """Return the folders that may contain `keys`, collecting at most one ID per partition."""
    range_key = _get_range_key(version)
    if range_key not in keys.columns or not version.folders:
        return version.folders
    range_ids = (
        keys.select(version.key_ranges.number(col(range_key))).distinct().collect()
    )
    partitions = {f"{RANGE_COLUMN}={range_id}" for (range_id,) in range_ids}
    return [
        folder for folder in version.folders if extract_partition(folder) in partitions
    ]


def _exclude_keys(
    table: Table, base: Version, keys: DataFrame
) -> tuple[dict[str, Row], DataFrame]:
    join_keys = keys.columns
    candidates_df = table.scan(base, _prune_folders(base, keys), with_file=True)
    matched_df = lookup_join(
        candidates_df.select(*join_keys, FILE_COLUMN), keys, join_keys, "left_semi"
    )
    affected_folders = collect_folder_stats(base, matched_df)
    return affected_folders, lookup_join(
        table.scan(base, affected_folders), keys, join_keys, "left_anti"
    )


def _overwrite_folders(
    table: Table, base: Version, folders: Collection[str], df: DataFrame
) -> int:
    is_noop = not folders and df.isEmpty()
    return table.draft(
        base, "overwrite", None if is_noop else df, replacing=folders
    ).commit()


def _exclude_matching_rows(rows: DataFrame, condition: Column) -> DataFrame:
    return rows.filter(~condition.eqNullSafe(True))
