"""Base class that feeds implement to plug into the shared jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from haulcast.operators.filters import TimeWindow
from haulcast.operators.zones import is_zone_name
from haulcast.sources.scratch import Scratch
from haulcast.sources.warehouse import Warehouse


class Feed(ABC):
    """Mapping from source rows to documents, defined with Spark expressions.

    Quarantine, deduplication, outbox, delivery, ledger and watermark logic is shared, so a new
    feed only needs a subclass to run on a schedule, as a stream or as a backfill.

    Attributes:
        name: First component of every key. Also names the feed's directories and ledger entries.
        endpoint: Receiver path that documents are posted to.
        source_table: Table whose rows become documents.
        source_id: Extract column that identifies a row of the source table.
        payload_columns: Extract columns, besides `ship_id`, that `with_payload` reads. Only
            these are retained through deduplication.
        event_time: Extract column holding the event timestamp, if any. It must be included in
            `key_parts` because ledger lookups filter by event date.
        tie_breakers: Extract columns that break ties when deduplicating by key, applied after
            update time, source id and order.
        file_order: Sort columns for each outbox file.
    """

    name: str
    endpoint: str
    source_table: str
    source_id: str
    payload_columns: Sequence[str]
    event_time: str | None = None
    tie_breakers: Sequence[str] = ()
    file_order: Sequence[str] = ("source_id",)

    def extract(
        self,
        warehouse: Warehouse,
        customers: Sequence[str],
        window: TimeWindow | None = None,
    ) -> DataFrame:
        """Extract and enrich the source rows in the window.

        Without a window, extract the full history, which requires the full lookup tables.
        """
        if window is not None:
            warehouse = self.narrow(
                warehouse, customers, window, Scratch(SparkSession.active())
            )
        return self.enrich(warehouse, customers)

    @abstractmethod
    def enrich(self, warehouse: Warehouse, customers: Sequence[str]) -> DataFrame:
        """Join the source rows of a pruned warehouse with the lookup data their documents need."""

    @abstractmethod
    def skip_reason(self) -> Column:
        """Return the reason an extract row cannot become a document, or null if it is valid."""

    @abstractmethod
    def key_parts(self) -> Sequence[Column]:
        """Return the string columns that follow the feed name in a document's natural key."""

    @abstractmethod
    def with_payload(self, df: DataFrame) -> DataFrame:
        """Add a `payload` struct to valid extract rows. Null payload fields are not sent."""

    def candidates(
        self, warehouse: Warehouse, window: TimeWindow | None = None
    ) -> DataFrame | None:
        """Return source rows with `route_id` before the orders join, or None if not applicable."""
        return None

    def narrow(
        self,
        warehouse: Warehouse,
        customers: Sequence[str],
        window: TimeWindow | None,
        scratch: Scratch,
    ) -> Warehouse:
        """Prune the warehouse to the source rows in the window and the rows they reference."""
        return warehouse


def shipment_skip_reason(time_col: str, zone_col: str) -> Column:
    """Return the first failed check on Ship ID, timestamp and time zone, or null if all pass."""
    return (
        when(col("ship_id").isNull() | (col("ship_id") == ""), "missing_ship_id")
        .when(col(time_col).isNull(), "missing_time")
        .when(~is_zone_name(zone_col), "bad_zone")
    )
