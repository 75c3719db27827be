"""Milestone feed: shipment events at route stops."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from haulcast.feeds.base import Feed, shipment_skip_reason
from haulcast.functions.codes import event_code, reason_code, stop_number
from haulcast.functions.text import null_if_empty
from haulcast.functions.times import format_iso
from haulcast.operators.extracts import join_events_to_stops, build_milestone_extract
from haulcast.operators.filters import TimeWindow
from haulcast.operators.narrowing import prune_warehouse_for_events
from haulcast.operators.zones import build_time_struct, with_time_zone_fields
from haulcast.sources.scratch import Scratch
from haulcast.sources.warehouse import Warehouse


class MilestoneFeed(Feed):
    """Feed with one document per shipment, event type and timestamp. The key excludes the stop."""

    name = "milestone"
    endpoint = "/loads/milestone-requests"
    source_table = "stop_events"
    source_id = "stop_event_id"
    event_time = "actual_event_at_utc"
    zone = "actual_timezone"
    file_order = ("updated_at_utc", "source_id")
    payload_columns = (
        event_time,
        zone,
        "event_type",
        "late_arrival_reason_code",
        "locality",
        "administrative_area1_code",
        "stop_sequence",
    )

    def enrich(self, warehouse: Warehouse, customers: Sequence[str]) -> DataFrame:
        return build_milestone_extract(warehouse, customers)

    def candidates(
        self, warehouse: Warehouse, window: TimeWindow | None = None
    ) -> DataFrame:
        events_df = warehouse.updated_in(self.source_table, window)
        return join_events_to_stops(events_df, warehouse["route_stops"])

    def narrow(
        self,
        warehouse: Warehouse,
        customers: Sequence[str],
        window: TimeWindow | None,
        scratch: Scratch,
    ) -> Warehouse:
        return prune_warehouse_for_events(warehouse, customers, window, scratch)

    def skip_reason(self) -> Column:
        return shipment_skip_reason(self.event_time, self.zone)

    def key_parts(self) -> Sequence[Column]:
        return col("ship_id"), col("event_type"), format_iso(col(self.event_time))

    def with_payload(self, df: DataFrame) -> DataFrame:
        localized_df = with_time_zone_fields(df, self.event_time, self.zone)
        return localized_df.withColumn("payload", self._payload)

    @cached_property
    def _payload(self) -> Column:
        return struct(
            event_code(col("event_type")).alias("eventCode"),
            reason_code(col("late_arrival_reason_code")).alias("reasonCode"),
            col("ship_id").alias("loadNumber"),
            lit("carrier").alias("source"),
            build_time_struct(self.event_time),
            null_if_empty(col("locality")).alias("eventCity"),
            null_if_empty(col("administrative_area1_code")).alias("eventState"),
            stop_number(col("stop_sequence")).alias("stopsequenceNumber"),
        )
