"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system (local, HDFS or an object store) for a given location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory, or 0 if the path does not exist."""
        return (
            self._system.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file. The destination must not exist."""
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def make_folder_until_exit(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._system.deleteOnExit(self._new_folder(path))

    @contextmanager
    def temporary_folder(self, path: str) -> Iterator[None]:
        """Create a new directory that is deleted when the context exits."""
        folder = self._new_folder(path)
        try:
            yield
        finally:
            self._system.delete(folder, True)

    def _new_folder(self, path: str) -> JavaObject:
        """Create a directory, failing if it exists so that cleanup never deletes pre-existing data."""
        if self.exists(path):
            raise FileExistsError(path)
        folder = self._path(path)
        self._system.mkdirs(folder)
        return folder
