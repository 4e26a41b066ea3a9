"""Utilities for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(self._spark, self.path.rpartition("/")[0])

    def uri(self) -> str:
        """Return the fully qualified URI, which is portable across libraries and machines."""
        fs, path = self._open()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists.

        Concurrent writers are safe only where rename is atomic and never overwrites, as on HDFS.
        """
        fs, temp_path = (self.parent / f"_draft-{uuid.uuid4().hex}")._open()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not fs.rename(temp_path, self._open()[1]):
            fs.delete(temp_path, False)
            raise FileExistsError(self.path)

    def _open(self):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


class OwnedFolder(HadoopPath):
    """A directory with a unique random name. Only these directories can be deleted, and only by their creator."""

    def __init__(self, parent: HadoopPath, prefix: str) -> None:
        super().__init__(parent._spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def create(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)
