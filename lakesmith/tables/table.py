"""A versioned table with snapshot reads and commits."""

import copy
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from lakesmith.errors import SchemaError, TableNotFoundError, UnknownSnapshotError
from lakesmith.sources.literals import literal_rows
from lakesmith.tables.folders import Folder
from lakesmith.tables.journal import TransactionLog
from lakesmith.tables.ranges import RANGE_COLUMN, KeyRanges
from lakesmith.tables.version import (
    CODEC_PROPERTY,
    FORMAT_PROPERTY,
    StoredColumn,
    Version,
)

DEFAULT_CODEC = "zstd"

# The optional column added by `Table.scan` that holds each row's source file path.
FILE_COLUMN = "_file"

# A table is partitioned by column value, partitioned by key range, or unpartitioned.
Partitioning = str | KeyRanges | None


class Table:
    """A handle to the table at `location`, which may not exist yet.

    Handles hold no table state, so all handles in all sessions see the same table.
    Returned DataFrames are pinned to their snapshot and unaffected by later commits.
    """

    def __init__(
        self, spark: SparkSession, location: str, name: str, codec: str = DEFAULT_CODEC
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.data_location = f"{location}/data"
        self.log = TransactionLog(Folder(spark, f"{location}/log"))
        self._codec = codec.lower()
        self._stamp: dict[str, str] = {}

    def __repr__(self) -> str:
        return f"Table({self.name!r} at {self.location!r})"

    def stamping(self, properties: Mapping[str, object]) -> Self:
        """Return a handle whose commits set `properties` atomically with the data."""
        handle = copy.copy(self)
        handle._stamp = self._stamp | {
            key: str(value) for key, value in properties.items()
        }
        return handle

    # Versions

    def exists(self) -> bool:
        """Return whether the table has been committed and not dropped since."""
        return self._latest() is not None

    def current(self) -> Version:
        """Return the version currently visible to readers."""
        version = self._latest()
        if version is None:
            raise TableNotFoundError(
                f"There is no table {self.name} at {self.location}."
            )
        return version

    def version(self, snapshot_id: int | None = None) -> Version:
        """Return a snapshot as committed, even if rolled back. Defaults to the current version."""
        current = self.current()
        if snapshot_id is None:
            return current
        if current.first_entry_no <= snapshot_id <= current.entry_no:
            version = Version.from_record(self.log.read(snapshot_id))
            if version.event == "commit":
                return version
        raise UnknownSnapshotError(f"{self.name} has no snapshot {snapshot_id}.")

    def setting(self, key: str) -> str | None:
        """Return a property's current value, or None if the property or table does not exist."""
        version = self._latest()
        return version.properties.get(key) if version else None

    # Reading

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Read the current version, or a snapshot using the schema it was committed with."""
        return self.scan(self.version(snapshot_id))

    def read_written(self, snapshot_id: int) -> DataFrame:
        """Read only the rows written by one commit. For an append, these are the added rows."""
        version = self.version(snapshot_id)
        parent_folders = (
            self.version(version.parent_id).folders if version.parent_id else ()
        )
        return self.scan(version, set(version.folders) - set(parent_folders))

    def scan(
        self,
        version: Version,
        folders: Collection[str] | None = None,
        *,
        with_file: bool = False,
    ) -> DataFrame:
        """Read `folders` using the schema of `version`. Defaults to all of its folders."""
        folders = version.folders if folders is None else folders
        stored_names = [
            _quote_identifier(column.stored_name) for column in version.columns
        ]
        schema = ", ".join(
            f"{name} {column.data_type}"
            for name, column in zip(stored_names, version.columns)
        )
        if folders:
            reader = self.spark.read.schema(schema)
            if version.partition_by:
                reader = reader.option("basePath", self.data_location)
            df = reader.parquet(*self.locate(folders))
            file_expr = "_metadata.file_path"
        else:
            df = literal_rows(self.spark, [], schema)
            file_expr = "''"
        select_exprs = [
            f"{old} AS {_quote_identifier(new)}"
            for old, new in zip(stored_names, version.names)
        ]
        if with_file:
            select_exprs.append(f"{file_expr} AS {FILE_COLUMN}")
        # Without the alias, a filter or sort could still resolve a column by its stored name.
        return df.selectExpr(*select_exprs).alias(self.name)

    def locate(self, folders: Collection[str]) -> list[str]:
        """Return the full paths of the given data folders."""
        return [f"{self.data_location}/{folder}" for folder in sorted(folders)]

    # Writing

    def replace(self, df: DataFrame, partition_by: Partitioning = None) -> int:
        """Create the table from `df`, replacing any existing table and its history."""
        return self.draft_replacement(df, partition_by).commit()

    def create_like(self, df: DataFrame, partition_by: Partitioning = None) -> None:
        """Create an empty table with the schema of `df` if the table does not exist."""
        if not self.exists():
            self.replace(df.limit(0), partition_by)

    def append(self, df: DataFrame) -> int:
        """Append `df` as a single snapshot, creating the table if needed."""
        base = self._latest()
        return self.draft(base, "append", df).commit() if base else self.replace(df)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite all rows with `df` as a single snapshot, preserving history."""
        return self.draft_overwrite(df).commit()

    def draft_replacement(
        self, df: DataFrame, partition_by: Partitioning = None
    ) -> "Draft":
        """Stage the data for `replace`. Empty strings in the partition column read back as null."""
        entry_no = self.log.last_number() + 1
        key_ranges = partition_by if isinstance(partition_by, KeyRanges) else None
        if key_ranges:
            _require_unused_column_name(RANGE_COLUMN, df.columns)
        columns = tuple(
            StoredColumn(field_no, name, name, data_type)
            for field_no, (name, data_type) in enumerate(df.dtypes, 1)
        )
        version = Version(
            entry_no=entry_no,
            event="commit",
            first_entry_no=entry_no,
            snapshot_id=entry_no,
            parent_id=None,
            operation="append",
            committed_at=None,
            snapshot_count=1,
            columns=columns,
            schema_no=entry_no,
            last_field_no=len(columns),
            partition_by=RANGE_COLUMN if key_ranges else partition_by,
            key_ranges=key_ranges,
            folders=(),
            properties={FORMAT_PROPERTY: "PARQUET", CODEC_PROPERTY: self._codec}
            | self._stamp,
            abandoned=(),
        )
        return Draft(self, replace(version, folders=self._write(version, df)))

    def draft_overwrite(self, df: DataFrame) -> "Draft":
        """Stage the data for `overwrite`."""
        base = self._latest()
        if base is None:
            return self.draft_replacement(df)
        return self.draft(base, "overwrite", df, replacing=base.folders)

    def draft(
        self,
        base: Version,
        operation: str,
        df: DataFrame | None,
        replacing: Collection[str] = (),
        *,
        affected_rows: int | None = None,
        rebalance: bool = True,
    ) -> "Draft":
        """Stage a snapshot on top of `base` that removes the `replacing` folders and adds `df`.

        `rebalance` can be disabled if `df` is already distributed to match the table's partitions.
        """
        retained_folders = tuple(sorted(set(base.folders) - set(replacing)))
        version = replace(
            base,
            entry_no=base.entry_no + 1,
            event="commit",
            snapshot_id=base.entry_no + 1,
            parent_id=base.snapshot_id,
            operation=operation,
            snapshot_count=base.snapshot_count + 1,
            folders=(
                retained_folders
                if df is None
                else retained_folders + self._write(base, df, rebalance)
            ),
            affected_rows=affected_rows,
            properties=base.properties | self._stamp,
        )
        return Draft(self, version)

    # Metadata-only operations (no new snapshot)

    def add_column(self, name: str, data_type: str) -> None:
        """Append a column to the schema. Its value is null for existing rows."""
        base = self.current()
        _require_unused_column_name(name, base.names)
        # A renamed column may still be stored under this name.
        stored_name = name
        reserved_names = {
            RANGE_COLUMN,
            *(column.stored_name.lower() for column in base.columns),
        }
        while stored_name.lower() in reserved_names:
            stored_name += "_"
        field_no = base.last_field_no + 1
        data_type = DataType.fromDDL(data_type).simpleString()
        new_column = StoredColumn(field_no, name, stored_name, data_type)
        self._change_columns(
            replace(base, last_field_no=field_no), (*base.columns, new_column)
        )

    def rename_column(self, name: str, new_name: str) -> None:
        """Rename a column, preserving its position and values."""
        base = self.current()
        old = base.column(name)
        _require_unused_column_name(new_name, base.names)
        new = replace(old, name=new_name)
        self._change_columns(
            base, tuple(new if column is old else column for column in base.columns)
        )

    def rollback(self, snapshot_id: int) -> None:
        """Roll back to a snapshot, restoring its schema and properties."""
        base = self.current()
        target = self.version(snapshot_id)
        restored = replace(
            target,
            snapshot_count=base.snapshot_count,
            last_field_no=base.last_field_no,
            abandoned=(*target.abandoned, (snapshot_id, base.entry_no + 1)),
        )
        self._record(base, "rollback", restored)

    def drop(self) -> None:
        """Drop the table if it exists, making its history unreadable. Files are not deleted."""
        if base := self._latest():
            self._record(base, "drop", base)

    def _latest(self) -> Version | None:
        entry_no = self.log.last_number()
        version = Version.from_record(self.log.read(entry_no)) if entry_no else None
        return version if version and version.event != "drop" else None

    def _change_columns(self, base: Version, columns: tuple[StoredColumn, ...]) -> None:
        self._record(
            base, "schema", replace(base, columns=columns, schema_no=base.entry_no + 1)
        )

    def _record(self, base: Version, event: str, version: Version) -> None:
        version = replace(version, entry_no=base.entry_no + 1, event=event)
        self.log.write(version.entry_no, version.to_record())

    def _write(
        self, version: Version, df: DataFrame, rebalance: bool = True
    ) -> tuple[str, ...]:
        """Write `df` to a new folder and return the folders that contain its data files."""
        expected_schema = sorted(
            (column.name.lower(), column.data_type) for column in version.columns
        )
        if (
            sorted((name.lower(), data_type) for name, data_type in df.dtypes)
            != expected_schema
        ):
            raise SchemaError(
                f"{self.name} has the columns {expected_schema}, not {df.dtypes}."
            )
        output_df = df.selectExpr(
            *(
                f"{_quote_identifier(column.name)} AS {_quote_identifier(column.stored_name)}"
                for column in version.columns
            )
        )
        # Use a Hive-style partition name so that one scan can read partitions from multiple writes.
        folder = f"lake_write=w{uuid.uuid4().hex}"
        location = f"{self.data_location}/{folder}"
        codec = version.properties[CODEC_PROPERTY]
        if not version.partition_by:
            output_df.write.parquet(location, compression=codec)
            return (folder,)
        if ranges := version.key_ranges:
            output_df = output_df.withColumn(
                RANGE_COLUMN, ranges.number(output_df[_quote_identifier(ranges.key)])
            )
        if rebalance:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = output_df.hint("rebalance", version.partition_by)
        output_df.write.parquet(
            location, partitionBy=version.partition_by, compression=codec
        )
        partitions = Folder(self.spark, location).subfolders()
        return tuple(
            f"{folder}/{partition}" for partition in partitions if "=" in partition
        )


@dataclass(frozen=True)
class Draft:
    """A staged snapshot whose data is written but not yet visible to readers."""

    table: Table
    version: Version

    def read(self) -> DataFrame:
        """Read the full staged snapshot so that it can be validated before committing."""
        return self.table.scan(self.version)

    def commit(self) -> int:
        """Commit the snapshot as the current version and return its ID."""
        version = replace(self.version, committed_at=datetime.now(UTC).isoformat())
        self.table.log.write(version.entry_no, version.to_record())
        return version.snapshot_id


def _require_unused_column_name(name: str, existing_names: list[str]) -> None:
    if name.lower() in map(str.lower, existing_names):
        raise SchemaError(f"There is a column {name!r} already.")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
