"""Temporary storage under `spark.checkpoint.dir` that survives executor loss."""

import tempfile
from collections.abc import Mapping
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from haulcast.sources.files import Location


class Scratch:
    """A unique temporary directory, deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.folder = (
            Location(spark, _get_scratch_root(spark)) / f"haulcast-{uuid4().hex}"
        )
        self._file_system, self._path = self.folder.hadoop_handle()
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def keep(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize `df` to Parquet and read it back, truncating its lineage.

        `options` are passed to Spark's Parquet writer.
        """
        output_uri = (self.folder / uuid4().hex).uri
        df.write.options(**(options or {})).parquet(output_uri)
        return self.folder.spark.read.schema(df.schema).parquet(output_uri)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `df` to scratch storage that lasts until the application exits."""
    return Scratch(df.sparkSession).keep(df, options)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = Location(spark, tempfile.mkdtemp(prefix="haulcast-"))
    file_system, path = temp_dir.hadoop_handle()
    file_system.deleteOnExit(path)
    sc.setCheckpointDir(temp_dir.uri)
    return sc.getCheckpointDir()
