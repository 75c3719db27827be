"""Enrich pings and stop events with the columns needed to build their documents.

The smaller route-level and stop-level tables are joined first. Events then need one join and
pings need two, each salted on hot route or stop keys.
Fan-out from multiple orders per load and multiple crews per route is intentional.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from haulcast.functions.resources import equipment_resource, driver_resource
from haulcast.functions.text import first_item
from haulcast.operators.filters import (
    filter_not_null,
    filter_by_customers,
    filter_occurred_events,
    filter_not_deleted,
    filter_positioned_pings,
)
from haulcast.operators.joins import find_hot_keys, join_salted, join_skewed, union_all
from haulcast.operators.references import get_latest_ship_ids
from haulcast.sources.warehouse import Warehouse

TRACE_COLUMNS = (
    "tracking_update_id",
    "order_id",
    "driver_assignment_id",
    "route_id",
    "ship_id",
    "current_location_city",
    "current_location_state",
    "source_created_at_utc",
    "source_created_at_timezone",
    "current_location_latitude",
    "current_location_longitude",
    "stop_sequence",
    "trailer_number",
    "first_trailer",
    "tractor_identifier",
    "tractor_number",
    "driver1_name",
    "updated_at_utc",
)

MILESTONE_COLUMNS = (
    "stop_event_id",
    "order_id",
    "route_id",
    "ship_id",
    "event_type",
    "late_arrival_reason_code",
    "actual_event_at_utc",
    "actual_timezone",
    "locality",
    "administrative_area1_code",
    "stop_sequence",
    "updated_at_utc",
)


def get_equipment_by_route(stop_events: DataFrame) -> DataFrame:
    """Return each route's fallback trailer and tractor (lexicographic max over its stop events)."""
    trailers = F.max("trailer_numbers")
    return (
        filter_not_null(stop_events, "route_id")
        .groupBy("route_id")
        .agg(
            trailers.alias("trailer_numbers"),
            first_item(trailers).alias("first_trailer"),
            F.max("tractor_number").alias("tractor_number"),
        )
    )


def join_routes_to_orders(routes: DataFrame, orders: DataFrame) -> DataFrame:
    """Join routes to orders on `load_number`, returning one row per order and `route_id`."""
    return join_skewed(routes.select("route_id", "load_number"), orders, "load_number")


def get_route_shipments(warehouse: Warehouse, customers: Sequence[str]) -> DataFrame:
    """Return the given customers' orders that have a Ship ID reference, for each route."""
    ship_ids = get_latest_ship_ids(warehouse["order_references"]).select(
        "order_id", "ship_id"
    )
    orders = filter_by_customers(warehouse["freight_orders"], customers).join(
        ship_ids, "order_id"
    )
    return join_routes_to_orders(warehouse["routes"], orders).select(
        "route_id", "order_id", "customer_code", "ship_id"
    )


def join_crews(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Left join each row to its route's equipment and non-deleted crews, adding `route_resource`.

    `route_resource` is the fallback for pings with no trailer. In priority order, it is the route's
    trailer, the crew's tractor, the route's tractor or the driver. Rows fan out to one per crew,
    and rows without a crew are kept with null crew columns.
    """
    crews = filter_not_deleted(warehouse["driver_assignments"]).drop("is_deleted")
    with_equipment_df = join_skewed(
        df, get_equipment_by_route(warehouse["stop_events"]), "route_id", "left"
    )
    with_crews_df = join_skewed(with_equipment_df, crews, "route_id", "left")
    return with_crews_df.withColumn("route_resource", _route_resource())


@cache
def _route_resource() -> Column:
    return coalesce(
        equipment_resource(col("first_trailer"), "Trailer"),
        equipment_resource(col("tractor_identifier"), "Truck"),
        equipment_resource(col("tractor_number"), "Truck"),
        driver_resource(col("driver1_name")),
    )


@cache
def _ping_resource() -> Column:
    ping_trailer = equipment_resource(col("trailer_number"), "Trailer")
    return coalesce(ping_trailer, "route_resource").alias("resource")


def resolve_ping_resources(warehouse: Warehouse) -> DataFrame:
    """Resolve each ping's `resource_id` and `resource_type`, with one row per non-deleted crew."""
    route_id_dfs = [
        warehouse[name].select("route_id")
        for name in ("stop_events", "driver_assignments")
    ]
    routes = join_crews(union_all(route_id_dfs).distinct(), warehouse)
    pings = warehouse["tracking_updates"]
    hot_keys = find_hot_keys(pings, "route_id")
    return (
        join_salted(pings, routes, "route_id", hot_keys, "tracking_update_id", "left")
        .select("tracking_update_id", "driver_assignment_id", _ping_resource())
        .selectExpr(
            "* EXCEPT (resource)",
            "resource.id AS resource_id",
            "resource.type AS resource_type",
        )
    )


def join_events_to_stops(stop_events: DataFrame, stops: DataFrame) -> DataFrame:
    """Inner join events that have occurred to their stops, taking `route_id` from the stop."""
    return join_skewed(
        filter_occurred_events(stop_events).drop("route_id"), stops, "route_stop_id"
    )


def build_trace_extract(warehouse: Warehouse, customers: Sequence[str]) -> DataFrame:
    """Return one row per positioned ping, customer order and non-deleted crew; keep duplicates."""
    pings = filter_positioned_pings(warehouse["tracking_updates"])
    hot_keys = find_hot_keys(pings, "route_id", "stop_id")
    routes = join_crews(get_route_shipments(warehouse, customers), warehouse)
    stops = warehouse["route_stops"].selectExpr(
        "route_stop_id AS stop_id", "stop_sequence"
    )
    joined_df = join_salted(pings, routes, "route_id", hot_keys, "tracking_update_id")
    joined_df = join_salted(
        joined_df, stops, "stop_id", hot_keys, "tracking_update_id", "left"
    )
    return joined_df.select(*TRACE_COLUMNS, "customer_code", _ping_resource())


def build_milestone_extract(
    warehouse: Warehouse, customers: Sequence[str]
) -> DataFrame:
    """Return one row per occurred stop event and customer order; keep duplicates."""
    events = filter_occurred_events(warehouse["stop_events"]).drop("route_id")
    hot_keys = find_hot_keys(events, "route_stop_id")
    stops = join_skewed(
        warehouse["route_stops"], get_route_shipments(warehouse, customers), "route_id"
    )
    joined_df = join_salted(events, stops, "route_stop_id", hot_keys, "stop_event_id")
    return joined_df.select(*MILESTONE_COLUMNS, "customer_code")
