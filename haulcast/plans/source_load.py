"""Copy the source tables into the storage read by the feed jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulcast.concurrency import run_concurrently
from haulcast.functions.times import utc_date
from haulcast.sources.files import Location
from haulcast.sources.schemas import SOURCE_TABLES, conform_to_schema
from haulcast.sources.stored_table import StoredTable
from haulcast.sources.warehouse import Warehouse

DAY_PARTITIONED_TABLES = ("tracking_updates", "stop_events")


def load_sources(source: Warehouse, location: Location) -> Warehouse:
    """Copy the source tables unchanged, overwriting any previous load, and return the copy.

    All schemas are validated before anything is written.
    """
    tables = {name: conform_to_schema(source[name], name) for name in SOURCE_TABLES}
    run_concurrently(
        location.spark,
        *(partial(_overwrite_table, location, *table) for table in tables.items())
    )
    return read_stored_sources(location)


def read_stored_sources(location: Location) -> Warehouse:
    """Return the tables most recently written by `load_sources`."""
    return Warehouse(
        lambda name: _table(location, name).read().select(*SOURCE_TABLES[name])
    )


def _table(location: Location, name: str) -> StoredTable:
    if name not in DAY_PARTITIONED_TABLES:
        return StoredTable(location / name, SOURCE_TABLES[name])
    schema = {**SOURCE_TABLES[name], "update_day": "date"}
    return StoredTable(location / name, schema, divide_by=["update_day"])


def _overwrite_table(location: Location, name: str, rows: DataFrame) -> None:
    # Source rows are roughly in update order, so each task writes few partitions without a shuffle.
    if name in DAY_PARTITIONED_TABLES:
        rows = rows.withColumn("update_day", utc_date(col("updated_at_utc")))
    _table(location, name).replace(rows)
