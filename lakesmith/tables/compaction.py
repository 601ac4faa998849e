"""Compact the small files produced by repeated loads into fewer, larger files."""

import math
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod

from lakesmith.functions.sizes import TARGET_FILE_BYTES
from lakesmith.sources.literals import literal_rows
from lakesmith.tables.edits import (
    extract_data_folder,
    extract_partition,
    collect_folder_stats,
)
from lakesmith.tables.metadata import list_files
from lakesmith.tables.table import FILE_COLUMN, Table
from lakesmith.tables.version import Version

# Folders whose average file size is at least this fraction of the target are not worth rewriting.
MIN_FILL_RATIO = 0.5


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact each partition's small-file folders in a single snapshot, and return its ID.

    The data is unchanged. A partition's output file count is derived from its size in bytes, which
    at least halves the number of files. Files that were mostly overhead can shrink to under half
    the target size and are then compacted again, so an immediate rerun has nothing to rewrite.
    """
    base_version = table.current()
    draft = table.draft(base_version, "compact", None)
    previous_file_count = math.inf
    while partitions := _find_compaction_candidates(table, draft.version, target_bytes):
        file_count = sum(
            stats.files for partition in partitions for stats in partition.values()
        )
        if file_count >= previous_file_count:
            # No progress: a session limit, such as max records per file, keeps the files small.
            break
        previous_file_count = file_count
        staged_version = replace(base_version, folders=draft.version.folders)
        folders = [folder for partition in partitions for folder in partition]
        df = table.scan(staged_version, folders, with_file=True)
        df = _repartition_by_output_file(
            df, staged_version, partitions, target_bytes
        ).drop(FILE_COLUMN)
        draft = table.draft(
            staged_version, "compact", df, replacing=folders, rebalance=False
        )
    return draft.commit()


def _find_compaction_candidates(
    table: Table, version: Version, target_bytes: int
) -> list[dict[str, Row]]:
    """Return each partition's small-file folders with their stats, if they total multiple files."""
    files = list_files(table, version.folders).withColumnRenamed(
        "file_path", FILE_COLUMN
    )
    aggregations = count("*").alias("files"), F.sum("file_size_in_bytes").alias("bytes")
    candidates = defaultdict(dict)
    for folder, stats in collect_folder_stats(version, files, *aggregations).items():
        if stats.bytes < stats.files * target_bytes * MIN_FILL_RATIO:
            candidates[extract_partition(folder)][folder] = stats
    return [
        folders
        for folders in candidates.values()
        if sum(stats.files for stats in folders.values()) > 1
    ]


def _repartition_by_output_file(
    df: DataFrame, version: Version, partitions: list[dict[str, Row]], target_bytes: int
) -> DataFrame:
    """Assign whole input files to output files, preserving row order for better compression."""
    assignments, num_tasks = [], 0
    for folders in partitions:
        num_files = max(
            1, sum(stats.bytes for stats in folders.values()) // target_bytes
        )
        assignments += [
            (stats.folder, num_tasks, num_files) for stats in folders.values()
        ]
        num_tasks += num_files
    if not version.partition_by:
        return df.coalesce(num_tasks)
    # Safe to broadcast: this lookup is no larger than the version's folder list.
    lookup_df = literal_rows(
        df.sparkSession, assignments, "_folder string, _first int, _files int"
    )
    task_id = col("_first") + pmod(F.hash(FILE_COLUMN), col("_files"))
    joined_df = df.join(
        broadcast(lookup_df), extract_data_folder(version) == col("_folder")
    )
    return joined_df.repartitionById(num_tasks, task_id).drop(*lookup_df.columns)
