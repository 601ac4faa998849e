"""A durable, append-only log of small JSON records."""

import json
from typing import Any

from lakesmith.errors import OutdatedVersionError
from lakesmith.tables.folders import Folder


class TransactionLog:
    """A log with one file per entry, numbered consecutively from 1."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._known = 0

    @property
    def location(self) -> str:
        """The log folder. Pass it to `spark.read.json` to load all entries."""
        return self._folder.location

    def last_number(self) -> int:
        """Return the latest entry number, or 0. Uses exponential search to avoid listing files."""
        latest, step = self._known, 1
        while self._has(latest + step):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            if self._has(latest + step):
                latest += step
        self._known = latest
        return latest

    def read(self, entry_no: int) -> dict[str, Any]:
        """Read the record at `entry_no`."""
        return json.loads(self._folder.read_text(_file_name(entry_no)))

    def write(self, entry_no: int, record: dict[str, Any]) -> None:
        """Append a record at `entry_no`, which must directly follow the last entry the caller saw.

        Only a single writer is supported: simultaneous writes are not detected.
        """
        if self._has(entry_no):
            raise OutdatedVersionError(
                f"Record {entry_no} of {self.location} was written meanwhile."
            )
        self._folder.create_text(_file_name(entry_no), json.dumps(record) + "\n")

    def _has(self, entry_no: int) -> bool:
        return self._folder.has(_file_name(entry_no))


def _file_name(entry_no: int) -> str:
    return f"{entry_no:010d}.json"
