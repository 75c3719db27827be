"""Buffer stop events until their order has a Ship ID. Scheduled runs drop such events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulcast.concurrency import run_concurrently
from haulcast.operators.extracts import join_events_to_stops, join_routes_to_orders
from haulcast.operators.filters import filter_by_customers
from haulcast.operators.joins import join_skewed, union_all
from haulcast.operators.references import SHIP_ID_LABEL, get_timestamped_ship_ids
from haulcast.plans.ship_id_table import merge_references, get_ship_id_table
from haulcast.sources.files import Location
from haulcast.sources.scratch import Scratch
from haulcast.sources.stored_table import StoredTable
from haulcast.sources.warehouse import Warehouse
from haulcast.streaming.base import (
    DailyStateTable,
    StreamJob,
    multiplex_streams,
    demultiplex_batch,
)

_EVENT_ORDER_KEY = ["stop_event_id", "order_id"]
_EVENT_TIME_COLUMN = "actual_event_at_utc"
_HELD_EVENT_SCHEMA = {
    **dict.fromkeys(_EVENT_ORDER_KEY, "bigint"),
    _EVENT_TIME_COLUMN: "timestamp_ntz",
}


class HeldEvents(StreamJob):
    """Tracks every (event, order) pair as either held or released.

    State never expires, so both sides are buffered in stored tables instead of a stream-stream
    join. Each pair is released once, with the Ship ID known at that time; consumers can use
    `released_in_batch` to find new pairs. A held pair is only re-evaluated when the current batch
    contains a reference for its order.
    """

    def __init__(
        self, warehouse: Warehouse, customers: Sequence[str], location: Location
    ) -> None:
        super().__init__(location)
        self._warehouse = warehouse
        self._customers = customers
        self._ship_ids = get_ship_id_table(location / "ship_ids")
        self._held = StoredTable(
            location / "held", _HELD_EVENT_SCHEMA, _EVENT_ORDER_KEY
        )
        released_schema = {
            **_HELD_EVENT_SCHEMA,
            "ship_id": "string",
            "released_in_batch": "bigint",
        }
        self._released = DailyStateTable(
            location / "released", released_schema, _EVENT_ORDER_KEY, _EVENT_TIME_COLUMN
        )

    def prepare(self, stop_events_df: DataFrame, references_df: DataFrame) -> DataFrame:
        return multiplex_streams(
            event=stop_events_df.select(
                "stop_event_id", "route_stop_id", _EVENT_TIME_COLUMN
            ),
            reference=references_df.filter(col("reference_type") == SHIP_ID_LABEL),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        references_df = demultiplex_batch(batch_df, "reference")
        with Scratch(self.spark) as scratch:
            incoming_df, _ = run_concurrently(
                self.spark,
                lambda: scratch.keep(
                    self._match_orders(demultiplex_batch(batch_df, "event"))
                ),
                lambda: merge_references(self._ship_ids, references_df),
            )
            unreleased_df = incoming_df.join(
                self._released.around(incoming_df, _EVENT_TIME_COLUMN),
                _EVENT_ORDER_KEY,
                "left_anti",
            )
            to_recheck_df = self._held.lookup(
                get_timestamped_ship_ids(references_df).select("order_id").distinct()
            )
            pairs_df = scratch.keep(unreleased_df.unionByName(to_recheck_df).distinct())
            ship_ids_df = self._ship_ids.lookup(pairs_df.select("order_id").distinct())
            matched_df = join_skewed(pairs_df, ship_ids_df, "order_id")
            released_df = self._released.upsert(
                matched_df.withColumn("released_in_batch", lit(batch_id))
            )
            self._held.upsert(
                pairs_df.join(released_df, _EVENT_ORDER_KEY, "left_anti"),
                remove=to_recheck_df,
            )

    def pairs(self) -> DataFrame:
        """Return every pair with its `hold_state` and, if released, its `ship_id` and batch ID."""
        tables_by_state = {"held": self._held, "released": self._released}
        return union_all(
            table.read().withColumn("hold_state", lit(state))
            for state, table in tables_by_state.items()
        ).select(*_EVENT_ORDER_KEY, "hold_state", "ship_id", "released_in_batch")

    def _match_orders(self, stop_events_df: DataFrame) -> DataFrame:
        orders_df = filter_by_customers(
            self._warehouse["freight_orders"], self._customers
        )
        events_df = join_events_to_stops(stop_events_df, self._warehouse["route_stops"])
        pairs_df = join_skewed(
            events_df,
            join_routes_to_orders(self._warehouse["routes"], orders_df),
            "route_id",
        )
        return pairs_df.select(*_HELD_EVENT_SCHEMA).distinct()
