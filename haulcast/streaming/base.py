"""Shared base class and helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from haulcast.feeds import Feed
from haulcast.functions.times import utc_date
from haulcast.operators.filters import build_day_partition_filter
from haulcast.operators.joins import union_all
from haulcast.sources.files import Location
from haulcast.sources.schemas import TABLE_SCHEMAS, Columns, to_ddl
from haulcast.sources.scratch import Scratch
from haulcast.sources.stored_table import StoredTable
from haulcast.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A job that merges micro-batches into stored tables and keeps its checkpoint alongside them.

    `writer` returns the configured writer; the caller sets the trigger and starts the query. Spark
    replays an unfinished batch on restart, so `apply` must be idempotent.
    """

    def __init__(self, location: Location) -> None:
        self.spark = location.spark
        self.location = location

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.location / "progress").uri)
            .foreachBatch(self.apply)
        )


class DailyStateTable:
    """Streaming state partitioned by the date of `time`, which must not change across row versions.

    Rows can arrive arbitrarily late, so nothing expires and Spark's state store would grow without
    bound. Partition pruning lets a batch read only the days it affects, regardless of history size.
    """

    def __init__(
        self, location: Location, columns: Columns, key: Sequence[str], time: str
    ) -> None:
        self.columns, self._time = columns, time
        self._table = StoredTable(
            location,
            {**columns, "day": "date"},
            [*key, "day"],
            ["day"],
            compact_after=1000,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("day")

    def around(self, df: DataFrame, time: str, reach: int = 0) -> DataFrame:
        """Read the partitions within `reach` days of the `time` values in `df`."""
        return self._table.lookup(
            where=build_day_partition_filter(df, time, col("day"), reach)
        ).drop("day")

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> DataFrame:
        partition_cols = {"day": utc_date(col(self._time))}
        deletes_df = None if remove is None else remove.withColumns(partition_cols)
        return self._table.upsert(df.withColumns(partition_cols), deletes_df).drop(
            "day"
        )


def run_available(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def read_table_stream(source_dir: Location, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the table's declared schema."""
    reader = source_dir.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    return reader.parquet(source_dir.uri, recursiveFileLookup=True)


def extract_batch(
    feed: Feed,
    batch_df: DataFrame,
    warehouse: Warehouse,
    customers: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Run the feed's extract on one micro-batch, using the current lookup tables."""
    warehouse = warehouse.with_table(feed.source_table, batch_df)
    return feed.enrich(feed.narrow(warehouse, customers, None, scratch), customers)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams into one so that they share micro-batches and a checkpoint."""
    return union_all(df.select(struct("*").alias(name)) for name, df in streams.items())


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a micro-batch produced by `multiplex_streams`."""
    return batch_df.filter(col(stream_name).isNotNull()).select(f"{stream_name}.*")
