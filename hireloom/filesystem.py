"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``path``."""
        entries = self._fs.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, for readers that do not know Spark's default file system."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def remove_folder(self, path: str) -> None:
        """Recursively delete a directory. Use only on a directory that the caller has just created."""
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Write a file atomically by renaming a temporary file. Return False if ``path`` already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            return not self.exists(path) and self._fs.rename(
                temp_path, self._path(path)
            )
        except Py4JJavaError:
            if self.exists(path):
                return False
            raise
