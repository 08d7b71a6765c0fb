"""Utilities for Hadoop-compatible file systems (local, HDFS, S3, ...)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for a location's Hadoop file system, using the session's credentials and config."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the names of the entries in a directory."""
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def identify(self, uri: str) -> tuple[str, str]:
        """Return the decoded path and ``size@mtime`` fingerprint for a Spark input file URI."""
        status = self._fs.getFileStatus(self._path(path := unquote(uri)))
        return path, f"{status.getLen()}@{status.getModificationTime()}"

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a small text file; return False if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._fs.rename(temp_path, self._path(path))

    def new_folder_name(self, parent: str) -> str:
        """Generate and track a unique name for a new output directory under ``parent``."""
        name = uuid.uuid4().hex
        self._made.add(f"{parent}/{name}")
        return name

    def discard(self, directory: str, child: str = "") -> None:
        """Delete a directory named by this instance's :meth:`new_folder_name`, or a child of it."""
        if directory not in self._made:
            raise ValueError(f"{directory} was not made here")
        self._fs.delete(self._path(f"{directory}/{child}"), True)
        if not child:
            self._made.remove(directory)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted on application exit."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(temp_dir))
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def short_lived_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a temporary directory under ``parent`` that is deleted when the context exits."""
        temp_dir = self.make_temporary_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
            self._fs.cancelDeleteOnExit(self._path(temp_dir))
