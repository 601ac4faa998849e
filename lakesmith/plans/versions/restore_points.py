"""Named restore points for rolling multiple tables back to a consistent state."""

from collections.abc import Iterable

from pyspark.sql.functions import col

from lakesmith.errors import LakeError, UnknownSnapshotError
from lakesmith.sources.literals import literal_rows
from lakesmith.tables.folders import Folder
from lakesmith.tables.lake import Lake
from lakesmith.tables.table import Table

RESTORE_POINTS = "restore_points"


def save_restore_point(lake: Lake, name: str, tables: Iterable[Table]) -> None:
    """Record each table's current snapshot ID in Gold as a new restore point called `name`."""
    if _get_restore_point_snapshots(lake, name):
        raise LakeError(f"There is a restore point {name!r} already.")
    snapshots = [(name, table.name, table.current().snapshot_id) for table in tables]
    restore_point = literal_rows(
        lake.spark, snapshots, "name string, tbl string, snapshot_id bigint"
    )
    lake.gold(RESTORE_POINTS).append(restore_point.coalesce(1))


def roll_back_to_restore_point(lake: Lake, name: str) -> list[str]:
    """Roll back the tables that have changed since a restore point and return their names.

    No table is modified unless all target snapshots still exist. No data is copied, later snapshots
    remain readable, and an interrupted run can be completed by rerunning it. Adding or renaming a
    column does not create a snapshot, so it does not trigger a rollback.
    """
    snapshots = _get_restore_point_snapshots(lake, name)
    if not snapshots:
        raise LakeError(f"There is no restore point {name!r}.")
    for table, snapshot_id in snapshots.items():
        data_folder = Folder(lake.spark, table.data_location)
        if not all(map(data_folder.has, table.version(snapshot_id).folders)):
            raise UnknownSnapshotError(
                f"Snapshot {snapshot_id} of {table.name} has lost its data."
            )
    changed_tables = [
        table
        for table, target_id in snapshots.items()
        if table.current().snapshot_id != target_id
    ]
    for table in changed_tables:
        table.rollback(snapshots[table])
    return [table.name for table in changed_tables]


def _get_restore_point_snapshots(lake: Lake, name: str) -> dict[Table, int]:
    restore_points = lake.gold(RESTORE_POINTS)
    rows = (
        restore_points.read().filter(col("name") == name).collect()
        if restore_points.exists()
        else []
    )
    return {lake.table(*row.tbl.split(".")): row.snapshot_id for row in rows}
