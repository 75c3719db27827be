"""Streaming deduplication of documents before they reach the ledger."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import DataStreamWriter

from haulcast.feeds import Feed
from haulcast.functions.times import EPOCH, timestamp_ntz_literal, to_zoned
from haulcast.operators.documents import build_document_index
from haulcast.operators.filters import filter_not_null
from haulcast.settings import Settings
from haulcast.sources.files import Location
from haulcast.sources.schemas import to_ddl
from haulcast.sources.scratch import Scratch
from haulcast.sources.stored_table import StoredTable
from haulcast.sources.warehouse import Warehouse
from haulcast.streaming.base import StreamJob, extract_batch

_STREAM_TIME_COLUMNS = {"stream_time": "timestamp_ntz"}
_KEYED_ROW_COLUMNS = {
    "natural_key": "string",
    "source_id": "bigint",
    "ship_id": "string",
    "event_time": "timestamp_ntz",
}


class StreamDeduplicator(StreamJob):
    """Deduplicates by key, retaining state for at least the lookback period in update time.

    The job runs as two queries. `writer` joins each batch with the lookup tables and reduces it
    to one row per key; `filter_writer` deduplicates across batches. They are separate because
    Spark disables adaptive query execution in stateful queries, and the joins need it to handle
    skewed routes.

    Spark drops rows older than the watermark, which would lose keys. To avoid this, every row in
    a batch is stamped with the latest update time seen so far and the watermark follows that
    column, so no row is ever late.
    """

    def __init__(
        self, feed: Feed, warehouse: Warehouse, settings: Settings, location: Location
    ) -> None:
        super().__init__(location)
        self._feed = feed
        self._warehouse = warehouse
        self._settings = settings
        self._clock = StoredTable(location / "clock", _STREAM_TIME_COLUMNS)
        self._keyed = location / "keyed"
        self._passed = location / "passed"
        self._keyed.make_folder()
        self._passed.make_folder()

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return filter_not_null(source_df, "updated_at_utc")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch appends its keys again; the second query drops those duplicates.
        feed = self._feed
        customers = self._settings.customers
        self._advance_clock(batch_df)
        stream_time = self._clock.read().scalar().alias("stream_time")
        with Scratch(self.spark) as scratch:
            extracted_df = extract_batch(
                feed, batch_df, self._warehouse, customers, scratch
            )
            keyed_df = build_document_index(feed, extracted_df).select(
                *_KEYED_ROW_COLUMNS, stream_time
            )
            keyed_df.write.mode("append").parquet(self._keyed.uri)

    def filter_writer(self) -> DataStreamWriter:
        """Return the writer for the second query, which deduplicates the output of `writer`."""
        watermark_delay = f"{self._settings.lookback.total_seconds():.0f} seconds"
        return (
            self.spark.readStream.schema(
                to_ddl(_KEYED_ROW_COLUMNS | _STREAM_TIME_COLUMNS)
            )
            .parquet(self._keyed.uri)
            .withColumn("stream_time", to_zoned(col("stream_time")))
            .withWatermark("stream_time", watermark_delay)
            .dropDuplicatesWithinWatermark(["natural_key"])
            .select(*_KEYED_ROW_COLUMNS)
            .writeStream.format("parquet")
            .option("path", self._passed.uri)
            .option("checkpointLocation", (self.location / "filter_progress").uri)
        )

    def passed(self) -> DataFrame:
        """Return the deduplicated rows written so far."""
        return self.spark.read.schema(to_ddl(_KEYED_ROW_COLUMNS)).parquet(
            self._passed.uri
        )

    def _advance_clock(self, batch_df: DataFrame) -> None:
        """Advance stream time to the latest update time, ignoring future timestamps.

        A single future-dated row would otherwise expire every key and then stall stream time for
        years. Stream time starts after the Unix epoch, which is Spark's initial watermark.
        """
        past_df = batch_df.filter(
            col("updated_at_utc") <= timestamp_ntz_literal(datetime.now(UTC))
        )
        times_df = past_df.selectExpr("updated_at_utc AS stream_time").union(
            self._clock.read()
        )
        latest_time = greatest(
            F.max("stream_time"), timestamp_ntz_literal(EPOCH + self._settings.lookback)
        )
        self._clock.replace(times_df.agg(latest_time.alias("stream_time")))
