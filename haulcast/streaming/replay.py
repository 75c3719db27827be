"""Replay stored tables as streams to test streaming jobs on historical data."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter

from haulcast.concurrency import run_concurrently
from haulcast.functions.times import timestamp_ntz_literal
from haulcast.sources.files import ZSTD_PARQUET_OPTIONS, Location
from haulcast.sources.scratch import Scratch
from haulcast.sources.warehouse import Warehouse
from haulcast.streaming.base import run_available, read_table_stream

# Arrival timestamp column for each table.
ARRIVAL_TIME_COLUMNS = {
    "tracking_updates": "updated_at_utc",
    "stop_events": "updated_at_utc",
    "order_references": "updated_at_utc",
    "delivery_attempts": "attempted_at_utc",
}


class Replay:
    """Replays all rows of the given tables, unchanged, in roughly equal batches by arrival time.

    Rows with the same timestamp share a batch, and rows with a null timestamp go in the first.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: list[str],
        scratch: Scratch,
        num_batches: int = 3,
    ) -> None:
        self._tables = tables
        self._folder = scratch.folder
        self._instalments = num_batches
        run_concurrently(
            scratch.folder.spark,
            *(partial(self._stage, name, warehouse[name]) for name in tables),
        )

    def streams(self) -> list[DataFrame]:
        """Return one streaming DataFrame per table."""
        return [read_table_stream(self._landing(name), name) for name in self._tables]

    def run(self, *writers: DataStreamWriter) -> None:
        """Move each batch to the landing directory, then run each writer to completion in order.

        Every batch after the first therefore resumes from a checkpoint, as after a failure.
        """
        for batch_index in range(self._instalments):
            for table_name in self._tables:
                partition_dir = self._staging(table_name) / f"instalment={batch_index}"
                if partition_dir.exists():
                    partition_dir.move_to(self._landing(table_name) / str(batch_index))
            with _configure_state_partitions(self._folder.spark):
                for writer in writers:
                    run_available(writer)

    def _stage(self, table_name: str, df: DataFrame) -> None:
        arrival_time = col(ARRIVAL_TIME_COLUMNS[table_name])
        percentiles = [i / self._instalments for i in range(1, self._instalments + 1)]
        upper_bounds = (
            df.agg(percentile_approx(arrival_time, percentiles, 100)).first()[0] or []
        )
        exceeded_flags = [
            when(arrival_time > timestamp_ntz_literal(bound), 1).otherwise(0)
            for bound in upper_bounds[:-1]
        ]
        staged_df = df.withColumn("instalment", sum(exceeded_flags, lit(0)))
        writer = staged_df.write.options(**ZSTD_PARQUET_OPTIONS).partitionBy(
            "instalment"
        )
        writer.parquet(self._staging(table_name).uri)
        self._landing(table_name).make_folder()

    def _staging(self, table_name: str) -> Location:
        return self._folder / "staging" / table_name

    def _landing(self, table_name: str) -> Location:
        return self._folder / "landing" / table_name


@contextmanager
def _configure_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one state partition per core instead of 200, unless already configured."""
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
