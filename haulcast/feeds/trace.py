"""Trace feed: shipment locations from GPS pings."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit, struct

from haulcast.feeds.base import Feed, shipment_skip_reason
from haulcast.functions.codes import stop_number
from haulcast.functions.keys import format_double
from haulcast.functions.text import null_if_empty
from haulcast.functions.times import format_iso
from haulcast.operators.extracts import build_trace_extract
from haulcast.operators.filters import TimeWindow, filter_positioned_pings
from haulcast.operators.narrowing import prune_warehouse_for_pings
from haulcast.operators.zones import build_time_struct, with_time_zone_fields
from haulcast.sources.scratch import Scratch
from haulcast.sources.warehouse import Warehouse


class TraceFeed(Feed):
    """Feed with one document per shipment, resource and timestamp."""

    name = "trace"
    endpoint = "/loads/trace-requests"
    source_table = "tracking_updates"
    source_id = "tracking_update_id"
    event_time = "source_created_at_utc"
    zone = "source_created_at_timezone"
    tie_breakers = ("driver_assignment_id",)
    file_order = ("event_time", "source_id")
    payload_columns = (
        event_time,
        zone,
        "current_location_latitude",
        "current_location_longitude",
        "current_location_city",
        "current_location_state",
        "resource",
        "stop_sequence",
    )

    def enrich(self, warehouse: Warehouse, customers: Sequence[str]) -> DataFrame:
        return build_trace_extract(warehouse, customers)

    def candidates(
        self, warehouse: Warehouse, window: TimeWindow | None = None
    ) -> DataFrame:
        return filter_positioned_pings(warehouse.updated_in(self.source_table, window))

    def narrow(
        self,
        warehouse: Warehouse,
        customers: Sequence[str],
        window: TimeWindow | None,
        scratch: Scratch,
    ) -> Warehouse:
        return prune_warehouse_for_pings(warehouse, customers, window, scratch)

    def skip_reason(self) -> Column:
        latitude, longitude = _position()
        return shipment_skip_reason(self.event_time, self.zone).when(
            latitude.isNull() | longitude.isNull(), "missing_position"
        )

    def key_parts(self) -> Sequence[Column]:
        coordinates = concat_ws(",", *map(format_double, _position()))
        resource_key = coalesce("resource.id", coordinates)
        return col("ship_id"), resource_key, format_iso(col(self.event_time))

    def with_payload(self, df: DataFrame) -> DataFrame:
        localized_df = with_time_zone_fields(df, self.event_time, self.zone)
        return localized_df.withColumn("payload", self._payload)

    @cached_property
    def _payload(self) -> Column:
        latitude, longitude = _position()
        trace = struct(
            build_time_struct(self.event_time),
            struct(latitude.alias("latitude"), longitude.alias("longitude")).alias(
                "coordinate"
            ),
            col("resource.id").alias("resourceId"),
            col("resource.type").alias("resourceType"),
            stop_number(col("stop_sequence")).alias("stopsequenceNumber"),
        )
        return struct(
            col("ship_id").alias("loadNumber"),
            lit("carrier").alias("source"),
            array(trace).alias("traces"),
            null_if_empty(col("current_location_city")).alias("eventCity"),
            null_if_empty(col("current_location_state")).alias("eventState"),
        )


def _position() -> tuple[Column, Column]:
    return col("current_location_latitude"), col("current_location_longitude")
