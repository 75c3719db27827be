"""File operations on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import SparkSession

# Parquet writer options. The default codec cannot compress hex keys; zstd halves their size.
ZSTD_PARQUET_OPTIONS = {"compression": "zstd"}


class Location:
    """A path wrapper with file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        file_system, path = self.hadoop_handle()
        return file_system.exists(path)

    def modified_at(self) -> datetime:
        file_system, path = self.hadoop_handle()
        mtime_ms = file_system.getFileStatus(path).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, UTC)

    def names_descending(self) -> Iterator[str]:
        """Yield this directory's entry names in descending order, or nothing if it does not exist."""
        file_system, pattern = (self / "*").hadoop_handle()
        entries = file_system.globStatus(pattern) or []
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def make_folder(self) -> None:
        file_system, path = self.hadoop_handle()
        file_system.mkdirs(path)

    def make_empty_file(self) -> None:
        file_system, path = self.hadoop_handle()
        file_system.create(path, False).close()

    def move_to(self, target: "Location") -> None:
        file_system, path = self.hadoop_handle()
        if not file_system.rename(path, target.hadoop_handle()[1]):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def hadoop_handle(self) -> tuple:
        """Return the Hadoop `FileSystem` and `Path` JVM objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
