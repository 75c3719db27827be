"""Access to input tables by name."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from haulcast.operators.filters import TimeWindow, filter_by_window
from haulcast.sources.schemas import TABLE_SCHEMAS, conform_to_schema, to_ddl


class Warehouse:
    """Reads input tables with their declared schemas, e.g. `warehouse["routes"]`.

    Every access re-reads the table, so long-running jobs see current data.
    With `convert`, tables may have timezone-aware timestamps and other numeric types; see
    `conform_to_schema`.
    """

    def __init__(self, read: Callable[[str], DataFrame], convert: bool = False) -> None:
        self._read, self._convert = read, convert

    @classmethod
    def from_folder(
        cls, spark: SparkSession, root: str, check: bool = False, convert: bool = False
    ) -> Self:
        """Create a warehouse backed by Parquet files or directories at `<root>/<table>.parquet`.

        With `check`, each table's schema is validated from a file footer on first access.
        Otherwise, a missing column is read as null and a mistyped one fails mid-job.
        """
        unvalidated_tables = set(TABLE_SCHEMAS if check else ())

        def read_table(table_name: str) -> DataFrame:
            path = f"{root}/{table_name}.parquet"
            if convert:
                return spark.read.parquet(path)
            if table_name in unvalidated_tables:
                conform_to_schema(spark.read.parquet(path), table_name)
                unvalidated_tables.discard(table_name)
            return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(path)

        return cls(read_table, convert)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, convert: bool = False
    ) -> Self:
        """Create a warehouse backed by a Spark catalog, such as a metastore or JDBC catalog."""

        def read_table(table_name: str) -> DataFrame:
            df = spark.table(f"{namespace}.{table_name}")
            return df if convert else conform_to_schema(df, table_name)

        return cls(read_table, convert)

    def with_table(self, table_name: str, df: DataFrame) -> Self:
        """Return a copy of the warehouse with one table overridden by `df`, e.g. a micro-batch."""

        def read_table(requested_name: str) -> DataFrame:
            return df if requested_name == table_name else self._read(requested_name)

        return type(self)(read_table, self._convert)

    def updated_in(self, table_name: str, window: TimeWindow | None) -> DataFrame:
        """Read rows updated in `window`, filtering before any cast to allow predicate pushdown."""
        df = filter_by_window(self._read(table_name), window)
        return conform_to_schema(df, table_name, convert=True) if self._convert else df

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.updated_in(table_name, None)
