"""Analytical queries on shipments, stops, routes and carriers."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.feeds import MILESTONE, TRACE
from haulcast.operators.documents import documents
from haulcast.queries.scenario import CUSTOMERS
from haulcast.reports import fleet, shipments, stops, tracks
from haulcast.sources.warehouse import Warehouse

TIMELINE_PAGE_SIZE = 50


def shipment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest milestone and position for each shipment."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return shipments.get_last_known_status(
        TRACE.extract(warehouse, CUSTOMERS), MILESTONE.extract(warehouse, CUSTOMERS)
    )


def shipment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's milestones in order, with their delivery status."""
    return shipments.build_timelines(
        _load_timeline_entries(Warehouse.from_folder(spark, data_dir))
    )


def shipment_timeline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment timelines in pages of 50 entries to support timelines of any length."""
    entries = _load_timeline_entries(Warehouse.from_folder(spark, data_dir))
    return shipments.paginate_timelines(entries, TIMELINE_PAGE_SIZE)


def linked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders transitively linked by load or Ship ID, whose documents may overlap."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return shipments.group_linked_orders(
        warehouse["freight_orders"], warehouse["order_references"]
    )


def stop_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dwell time at each stop, or the reason it cannot be computed."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return stops.build_stop_visits(
        warehouse["route_stops"], warehouse["stop_events"]
    ).select(
        "route_stop_id",
        "route_id",
        "arrived_at",
        "departed_at",
        "visit_state",
        "dwell_seconds",
    )


def lane_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transit times between consecutive stops for each origin-destination pair."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return stops.compute_lane_statistics(
        stops.build_route_legs(warehouse["route_stops"], warehouse["stop_events"])
    )


def trailer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trailers reported on two routes at the same time."""
    return stops.find_double_booked_trailers(
        Warehouse.from_folder(spark, data_dir)["stop_events"]
    )


def route_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distance traveled and implausible GPS jumps for each route."""
    return tracks.summarize_tracks(
        Warehouse.from_folder(spark, data_dir)["tracking_updates"]
    )


def tracking_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracking gaps longer than two hours per route, and the stop events during them."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return tracks.find_tracking_gaps(
        warehouse["tracking_updates"], warehouse["stop_events"]
    )


def milestone_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route's latest position within the two hours before each stop event."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return tracks.get_positions_at_events(
        warehouse["stop_events"], warehouse["tracking_updates"]
    )


def standing_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect yards and docks by clustering stationary truck positions."""
    return tracks.cluster_stationary_sites(
        Warehouse.from_folder(spark, data_dir)["tracking_updates"]
    )


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tracked routes, delayed pings and late arrivals for each carrier."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    pings = warehouse["tracking_updates"]
    events = warehouse["stop_events"]
    return fleet.score_carriers(warehouse["routes"], pings, events)


def _load_timeline_entries(warehouse: Warehouse) -> DataFrame:
    milestones = documents(MILESTONE, MILESTONE.extract(warehouse, CUSTOMERS))
    return shipments.build_timeline_entries(milestones, warehouse["delivery_ledger"])
