"""Outboxes that store documents as JSON files, ready for delivery."""

import secrets
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, max_by, struct

from haulcast.functions.json_text import JSON_OPTIONS
from haulcast.sources.files import Location
from haulcast.sources.literals import create_empty_df
from haulcast.sources.schemas import Columns, to_ddl

# Document metadata stored alongside the `payload` object in each JSON record.
ENVELOPE_SCHEMA = {
    "natural_key": "string",
    "endpoint": "string",
    "source_id": "bigint",
    "ship_id": "string",
    "event_time": "timestamp_ntz",
}

_COMPLETE = "_COMPLETE"


class Outbox(ABC):
    """Stores documents as JSON Lines, partitioned as `feed=<feed>/<division>=<partition>`.

    Input documents have the envelope columns and a `payload` struct. Reads return the payload as
    `payload_json`, the request body, so one outbox can hold feeds with different payload schemas.
    """

    def __init__(
        self,
        location: Location,
        division: str = "run",
        envelope: Columns = ENVELOPE_SCHEMA,
    ) -> None:
        self.location = location
        self._division = division
        self._envelope = envelope

    def read(self, feed: str, partition: str | None = None) -> DataFrame:
        """Read a feed's documents, optionally from a single partition."""
        spark = self.location.spark
        paths = self._paths(feed, partition)
        columns = {"feed": "string", self._division: "string", **self._envelope}
        if not paths:
            return create_empty_df(spark, {**columns, "payload_json": "string"})
        reader = spark.read.schema(to_ddl({**columns, "payload": "string"}))
        reader = reader.options(
            **JSON_OPTIONS, mode="FAILFAST", basePath=self.location.uri
        )
        return reader.json(paths).select(*columns, col("payload").alias("payload_json"))

    def newest(self, feed: str) -> DataFrame:
        """Read a feed deduplicated by natural key, keeping the row from the latest partition."""
        latest = max_by(struct("*"), self._division).alias("document")
        return self.read(feed).groupBy("natural_key").agg(latest).select("document.*")

    @abstractmethod
    def _paths(self, feed: str, partition: str | None) -> list[str]:
        """Return the directories to read for a feed or one of its partitions."""

    def _folder(self, feed: str, partition: str | None = None) -> Location:
        feed_dir = self.location / f"feed={_validate_name(feed)}"
        return (
            feed_dir
            if partition is None
            else feed_dir / f"{self._division}={_validate_name(partition)}"
        )

    def _lines(
        self, documents_df: DataFrame, sort_by: Sequence[str], *partition_by: str
    ) -> DataFrame:
        sorted_df = documents_df.sortWithinPartitions(*partition_by, *sort_by)
        return sorted_df.select(*partition_by, *self._envelope, "payload")


class AppendOnlyOutbox(Outbox):
    """An outbox with idempotent appends, so a restarted job resumes where it left off."""

    def begun(self, feed: str, partition: str) -> bool:
        """Return whether a job has started writing the partition, even with no documents."""
        return self._folder(feed, partition).exists()

    def add(
        self,
        documents_df: DataFrame,
        feed: str,
        partition: str,
        sort_by: Sequence[str],
        compression: str | None = None,
    ) -> DataFrame:
        """Append documents missing from the partition and return all input documents as stored.

        `compression` is passed to Spark's JSON writer. Reads handle both compressed and
        uncompressed files.
        """
        partition_dir = self._folder(feed, partition)
        is_resumed = self.begun(feed, partition)
        new_df = documents_df.join(
            self.read(feed, partition), "natural_key", "left_anti"
        )
        _create_append_writer(self._lines(new_df, sort_by)).json(
            partition_dir.uri, compression=compression
        )
        stored_df = self.read(feed, partition)
        return (
            stored_df.join(documents_df, "natural_key", "left_semi")
            if is_resumed
            else stored_df
        )

    def add_divided(
        self,
        documents_df: DataFrame,
        feed: str,
        partition_expr: Column,
        sort_by: Sequence[str],
    ) -> None:
        """Append documents missing from the feed, partitioned by `partition_expr`."""
        new_df = documents_df.join(self.read(feed), "natural_key", "left_anti")
        rebalanced_df = new_df.withColumn(self._division, partition_expr).hint(
            "rebalance", self._division
        )
        output_df = self._lines(rebalanced_df, sort_by, self._division)
        _create_append_writer(output_df).partitionBy(self._division).json(
            self._folder(feed).uri
        )

    def _paths(self, feed: str, partition: str | None) -> list[str]:
        directory = self._folder(feed, partition)
        return [directory.uri] if directory.exists() else []


class OverwriteOutbox(Outbox):
    """An outbox that exposes the latest committed version of each run.

    Each write creates a new version in the run's directory, which supersedes the previous one
    once its commit marker exists. A failed write therefore leaves the run unchanged.
    """

    def replace(
        self, documents_df: DataFrame, feed: str, partition: str, sort_by: Sequence[str]
    ) -> None:
        """Overwrite one run's partition with `documents_df`, leaving other runs unchanged."""
        run_dir = self._folder(feed, partition)
        last_version = next(run_dir.names_descending(), "edition=0").removeprefix(
            "edition="
        )
        version_dir = run_dir / f"edition={int(last_version) + 1:06d}"
        self._lines(documents_df, sort_by).write.options(**JSON_OPTIONS).json(
            version_dir.uri
        )
        (version_dir / _COMPLETE).make_empty_file()

    def _paths(self, feed: str, partition: str | None) -> list[str]:
        directory = self._folder(feed, partition)
        run_dirs = (
            [directory]
            if partition
            else [directory / name for name in directory.names_descending()]
        )
        return [
            version.uri
            for run_dir in run_dirs
            for version in islice(_iter_committed_versions(run_dir), 1)
        ]


def _iter_committed_versions(run_dir: Location) -> Iterator[Location]:
    versions = (run_dir / name for name in run_dir.names_descending())
    return (version for version in versions if (version / _COMPLETE).exists())


def _validate_name(name: str) -> str:
    if not name.replace("-", "").replace("_", "").isalnum():
        raise ValueError(
            f"{name!r} cannot name a folder: use letters, digits, '-' and '_'"
        )
    return name


def _create_append_writer(df: DataFrame) -> DataFrameWriter:
    # Use a random attempt ID. With a shared one, Hadoop's committer would also commit task files
    # left in the directory by a killed job, producing duplicate documents.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    return df.write.mode("append").options(**JSON_OPTIONS, **attempt_options)
