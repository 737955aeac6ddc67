"""Small-file I/O on any file system accessible to Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, for non-tabular files such as markers and settings."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path`` on this directory's file system."""
        return self._fs.makeQualified(self._hadoop_path(path)).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._resolve(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(""))
        )

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its fully qualified URI."""
        path = self._fs.makeQualified(self._resolve(f"{prefix}-{uuid.uuid4().hex}"))
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def short_lived(self, prefix: str) -> Iterator[str]:
        """Yield a unique subdirectory path and delete it when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._resolve(name), True)
