"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = path

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._path(self._root).getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for use by tools other than Spark."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def data_files(self, directory: str) -> dict[str, int]:
        """Recursively map file paths to sizes, skipping hidden entries as Spark does."""
        sizes = {}
        for status in self._files.listStatus(self._path(directory)):
            if not (name := status.getPath().getName()).startswith((".", "_")):
                path = f"{directory}/{name}"
                sizes |= (
                    {path: status.getLen()}
                    if status.isFile()
                    else self.data_files(path)
                )
        return sizes

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read a file as UTF-8 text."""
        return self.read_from(path, 0).decode()

    def read_from(self, path: str, offset: int) -> bytes:
        """Read from a byte offset to the end of the file."""
        stream = self._files.open(self._path(path))
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        directory, _, name = path.rpartition("/")
        temp_path = self._path(f"{directory}/.{name}.{uuid.uuid4().hex}")
        target = self._path(path)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(path)

    def make_folder(self, directory: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._path(directory))

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named temporary directory that is deleted on application exit."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._files.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def passing_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named temporary directory that is deleted on context exit."""
        temp_dir = f"{parent}/passing-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)
