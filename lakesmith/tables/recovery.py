"""Diff snapshots and revert a single delete without losing later commits.

Data folders are immutable, so folders shared by both snapshots are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakesmith.errors import LakeError
from lakesmith.operators.compare import bag_difference, diff_by_key
from lakesmith.tables.table import Table
from lakesmith.tables.version import Version


def diff_snapshots(
    table: Table, old_id: int, new_id: int, keys: Sequence[str]
) -> DataFrame:
    """Compare two snapshots of a keyed table with `diff_by_key`, using the schema of `new_id`."""
    old = table.version(old_id)
    new = table.version(new_id)
    return diff_by_key(*_scan_changed_folders(table, old, new, read_as=new), keys)


def restore_deleted(table: Table, snapshot_id: int) -> int | None:
    """Append the rows removed by a delete snapshot, preserving duplicates.

    Returns the new snapshot ID, or None if the delete was already restored or rolled back.
    """
    current = table.current()
    delete_version = table.version(snapshot_id)
    if delete_version.operation != "delete":
        raise LakeError(f"Snapshot {snapshot_id} of {table.name} is not a delete.")
    idempotency_key = f"restored-delete.{snapshot_id}"
    if idempotency_key in current.properties or not current.descends_from(snapshot_id):
        return None
    before_df, after_df = _scan_changed_folders(
        table, table.version(delete_version.parent_id), delete_version, read_as=current
    )
    deleted_df = bag_difference(before_df, after_df)
    return (
        table.stamping({idempotency_key: "true"})
        .draft(current, "append", deleted_df)
        .commit()
    )


def _scan_changed_folders(
    table: Table, old: Version, new: Version, read_as: Version
) -> tuple[DataFrame, DataFrame]:
    old_folders = set(old.folders)
    new_folders = set(new.folders)
    return (
        table.scan(read_as, old_folders - new_folders),
        table.scan(read_as, new_folders - old_folders),
    )
