"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, location: str) -> str:
        """Return ``location`` as a fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(location)).toString()

    def arrow_uri(self, location: str) -> str:
        """Return ``location`` as a URI that PyArrow can open on an executor."""
        return quote(re.sub(r"^s3a:", "s3:", self.qualified(location)), safe="/:@")

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._files.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(path)
        )

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(location)).getLength()

    def make_folder(self, location: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._path(location))

    def touch(self, location: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path(location), False).close()

    def remove(self, location: str) -> None:
        """Recursively delete a file or directory. Callers must only pass paths they created in the current run."""
        self._files.delete(self._path(location), True)
