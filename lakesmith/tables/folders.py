"""Minimal file utilities built on the Hadoop file systems configured for Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder at any location that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names, or an empty list if this folder does not exist."""
        if not self._file_system.exists(self._path):
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def file_sizes(self, suffix: str) -> list[int]:
        """Return the byte sizes of files ending in `suffix`. Meant for folders with few files."""
        entries = self._file_system.listStatus(self._path)
        return [
            entry.getLen()
            for entry in entries
            if entry.getPath().getName().endswith(suffix)
        ]

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder called `name`."""
        return self._file_system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._child(f"_pending-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._child(name)):
            raise OSError(f"{name} could not be created in {self.location}.")

    def _child(self, name: str):
        return self._new_path(self._path, name)
