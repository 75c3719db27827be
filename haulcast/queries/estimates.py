"""Sketch-based approximate queries and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulcast.feeds import Feed
from haulcast.models import risk, stop_times, templates, transit, zones
from haulcast.operators.documents import documents
from haulcast.operators.key_filter import (
    BLOOM_FILTER_COLUMNS,
    build_bloom_filter,
    probe_bloom_filter,
)
from haulcast.queries.scenario import (
    CUSTOMERS,
    RESUME_AT,
    union_feed_results,
    create_temp_location,
)
from haulcast.reports import fleet, stops
from haulcast.sources.state import LEDGER_KEY
from haulcast.sources.stored_table import StoredTable
from haulcast.sources.warehouse import Warehouse

# The ledger ends before the feeds resume, so the rejection holdout period starts earlier.
REJECTION_HOLDOUT_START = datetime(2026, 3, 5)


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active routes and trailers per day and per seven-day window."""
    return fleet.estimate_active_fleet(
        Warehouse.from_folder(spark, data_dir)["tracking_updates"]
    )


def approx_hot_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's heavy-hitter routes by ping volume."""
    return fleet.estimate_hot_routes(
        Warehouse.from_folder(spark, data_dir)["tracking_updates"]
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the warehouse ingestion lag of each carrier's pings."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return fleet.estimate_ingest_lag(warehouse["tracking_updates"], warehouse["routes"])


def approx_ledger_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of ledger keys, and test every attempted key using only the filter."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    bloom_table = StoredTable(create_temp_location(spark), BLOOM_FILTER_COLUMNS)
    bloom_table.replace(build_bloom_filter(warehouse["delivery_ledger"], LEDGER_KEY))
    attempted_keys = (
        warehouse["delivery_attempts"].select("feed", "natural_key").distinct()
    )
    return probe_bloom_filter(
        attempted_keys, LEDGER_KEY, bloom_table.read(), "maybe_recorded"
    )


def rejection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent document's rejection risk with a model trained on earlier outcomes."""
    warehouse = Warehouse.from_folder(spark, data_dir)

    def extract_features(feed: Feed) -> DataFrame:
        documents_df = documents(feed, feed.extract(warehouse, CUSTOMERS))
        return risk.extract_document_features(
            feed, documents_df, warehouse["delivery_ledger"]
        )

    return risk.predict_rejection_risk(
        union_feed_results(spark, extract_features), REJECTION_HOLDOUT_START
    )


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent arrival's risk of being late with a model trained on earlier arrivals."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return risk.predict_late_arrival_risk(
        warehouse["stop_events"],
        warehouse["route_stops"],
        warehouse["routes"],
        RESUME_AT,
    )


def transit_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual transit time of each recent leg."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    legs = stops.build_route_legs(warehouse["route_stops"], warehouse["stop_events"])
    routes = warehouse["routes"]
    pings = warehouse["tracking_updates"]
    return transit.predict_transit_times(legs, routes, pings, RESUME_AT)


def zone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent ping's time zone from its coordinates."""
    pings = Warehouse.from_folder(spark, data_dir)["tracking_updates"]
    return zones.predict_zones(pings, RESUME_AT)


def inferred_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stop's arrival and departure from pings, alongside the reported times."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    reported_visits = stops.build_stop_visits(
        warehouse["route_stops"], warehouse["stop_events"]
    )
    return stop_times.estimate_stop_times(
        reported_visits, warehouse["tracking_updates"]
    ).select(
        "route_stop_id",
        "ping_count",
        "estimated_arrival_utc",
        "estimated_departure_utc",
        "arrived_at",
        "departed_at",
    )


def error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract templates from the receiver's error bodies, flagging those new in the last day."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    failures = templates.failures(
        warehouse["delivery_ledger"], warehouse["delivery_attempts"]
    )
    return templates.learn_templates(failures)
