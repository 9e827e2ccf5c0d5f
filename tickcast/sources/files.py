"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession


def get_sortable_timestamp(lookback: timedelta = timedelta(0)) -> str:
    """Return the current UTC time minus ``lookback`` as a string that sorts chronologically."""
    return f"{datetime.now(timezone.utc) - lookback:%Y%m%dT%H%M%S%f}"


def generate_folder_name() -> str:
    """Generate a unique directory name with a :func:`get_sortable_timestamp` prefix."""
    return f"{get_sortable_timestamp()}-{uuid.uuid4().hex[:12]}"


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def url(self) -> str:
        """Return the directory's fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._resolve("")).toString()

    def create(self, name: str = "") -> None:
        """Create the directory, or a subdirectory, along with any missing parents."""
        self._file_system.mkdirs(self._resolve(name))

    def touch(self, name: str) -> None:
        """Create an empty file if the path does not already exist."""
        self._file_system.createNewFile(self._resolve(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._file_system.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._resolve(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))
