"""A transaction log entry, holding all the metadata needed to read a table at that version."""

from dataclasses import asdict, dataclass
from typing import Any, Self

from lakesmith.errors import SchemaError
from lakesmith.tables.ranges import KeyRanges

# The conventional table property keys for the file format and compression codec.
FORMAT_PROPERTY = "write.format.default"
CODEC_PROPERTY = "write.parquet.compression-codec"

# The Spark schema for reading `Version` records from the log.
LOG_SCHEMA = """
    entry_no bigint, event string, first_entry_no bigint, snapshot_id bigint, parent_id bigint,
    operation string, committed_at timestamp, snapshot_count bigint,
    columns array<struct<field_no: int, name: string, stored_name: string, data_type: string>>,
    schema_no int, last_field_no int, partition_by string, folders array<string>,
    properties map<string, string>, abandoned array<array<bigint>>, affected_rows bigint"""


@dataclass(frozen=True)
class StoredColumn:
    """A column whose `field_no` and physical name (`stored_name`) are stable across renames."""

    field_no: int
    name: str
    stored_name: str
    data_type: str


@dataclass(frozen=True)
class Version:
    """The table state after a `commit`, `schema`, `rollback` or `drop` event.

    Only a commit creates a snapshot, using its entry number as the snapshot ID. Other events
    copy the snapshot fields from the snapshot that is current after the event.
    """

    entry_no: int
    event: str
    # Entries before this one belong to an earlier table of the same name.
    first_entry_no: int
    snapshot_id: int
    parent_id: int | None
    operation: str
    committed_at: str | None
    # The number of snapshots so far, including rolled-back ones.
    snapshot_count: int
    columns: tuple[StoredColumn, ...]
    # The log entry that introduced this schema.
    schema_no: int
    # The highest field number assigned so far, including in rolled-back versions.
    last_field_no: int
    # The stored name of the partition column.
    partition_by: str | None
    folders: tuple[str, ...]
    properties: dict[str, str]
    # Ranges of rolled-back snapshot IDs, with both bounds exclusive.
    abandoned: tuple[tuple[int, int], ...]
    # The range spec when `partition_by` is the hidden range column. Uses the key's stored name.
    key_ranges: KeyRanges | None = None
    # The number of rows removed by this snapshot's delete or matched by its update-only merge.
    affected_rows: int | None = None

    @property
    def names(self) -> list[str]:
        """The column names in schema order."""
        return [column.name for column in self.columns]

    def column(self, name: str) -> StoredColumn:
        """Look up a column by name, case-insensitively as Spark does."""
        for column in self.columns:
            if column.name.lower() == name.lower():
                return column
        raise SchemaError(f"There is no column {name!r} among {self.names}.")

    def descends_from(self, snapshot_id: int) -> bool:
        """Return whether a snapshot of this table is this version's snapshot or an ancestor."""
        is_rolled_back = any(start < snapshot_id < end for start, end in self.abandoned)
        return snapshot_id <= self.snapshot_id and not is_rolled_back

    def to_record(self) -> dict[str, Any]:
        """Serialize the version to a JSON-compatible dict."""
        return asdict(self)

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        """Deserialize a record produced by `to_record`."""
        ranges = record.get("key_ranges")
        nested_fields = {
            "columns": tuple(StoredColumn(**column) for column in record["columns"]),
            "folders": tuple(record["folders"]),
            "abandoned": tuple(map(tuple, record["abandoned"])),
            "key_ranges": ranges and KeyRanges(**ranges),
        }
        return cls(**record | nested_fields)
