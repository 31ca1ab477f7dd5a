"""File and directory operations built on the Hadoop FileSystem API."""

from __future__ import annotations

import fnmatch
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

# `StoragePath.is_complete` relies on the _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class StoragePath:
    """A path on any file system accessible to Spark: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def contains(self, other: StoragePath) -> bool:
        """Return whether `other` is this path or one of its descendants."""
        base_uri, other_uri = (urlsplit(path.uri) for path in (self, other))
        return base_uri[:2] == other_uri[:2] and f"{other_uri.path}/".startswith(
            f"{base_uri.path}/"
        )

    def is_complete(self) -> bool:
        """Return whether this directory has the _SUCCESS marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern. Listing a file yields only that file."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(
            fnmatch.filter((status.getPath().getName() for status in statuses), pattern)
        )

    def create(self) -> StoragePath:
        self._files.mkdirs(self._path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_bytes(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file at this path, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, destination: StoragePath) -> None:
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"could not move {self.path} to {destination.path}")


class OwnedDirectory(StoragePath):
    """A directory `<prefix>.<unique suffix>` created by this object. Only owned directories are ever deleted."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}.{uuid.uuid4().hex}")
        self.create()

    def hold(self, df: DataFrame) -> DataFrame:
        """Append `df` to this directory as Parquet and return all rows stored there."""
        df.write.options(**SUCCESS_MARKER_OPTIONS).mode("append").parquet(self.path)
        return df.sparkSession.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
