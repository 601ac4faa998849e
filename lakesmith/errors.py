"""Exceptions raised by lake operations. None of them leaves a table partially updated."""

from pyspark.sql import DataFrame


class LakeError(Exception):
    """Base class for lake errors. `rows` optionally holds the offending rows."""

    def __init__(self, message: str, rows: DataFrame | None = None):
        super().__init__(message)
        self.rows = rows


class TableNotFoundError(LakeError):
    """The table has never been committed, or has been dropped."""


class UnknownSnapshotError(LakeError):
    """The requested snapshot does not exist in the table."""


class SchemaError(LakeError):
    """A column is missing, already exists or has the wrong type."""


class OutdatedVersionError(LakeError):
    """Write conflict: the table was modified after this operation read it."""


class AmbiguousMergeError(LakeError):
    """Multiple source rows match the same target row; `rows` holds the conflicting keys."""


class ReconciliationError(LakeError):
    """A derived table does not match its source; `rows` holds the mismatches."""
