"""Queries for the trace and milestone extracts, and for their dropped rows and join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from haulcast.feeds import MILESTONE, TRACE, Feed
from haulcast.functions.times import format_iso, format_utc
from haulcast.operators import candidates, extracts
from haulcast.operators.filters import filter_not_null
from haulcast.operators.joins import union_all
from haulcast.operators.zones import with_time_zone_fields
from haulcast.queries.scenario import CUSTOMERS, union_feed_results, get_next_cursor
from haulcast.reports import coverage
from haulcast.sources.warehouse import Warehouse


def trace_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings enriched with order Ship IDs, stop details, crews and route equipment."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return TRACE.extract(warehouse, CUSTOMERS).select(*extracts.TRACE_COLUMNS)


def milestone_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop events enriched with stop details and order Ship IDs."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return MILESTONE.extract(warehouse, CUSTOMERS).select(*extracts.MILESTONE_COLUMNS)


def trace_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next run's incremental trace extract, ordered by event time."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    extract_df = TRACE.extract(
        warehouse, CUSTOMERS, get_next_cursor(warehouse, TRACE).window
    )
    return extract_df.select(*extracts.TRACE_COLUMNS).orderBy(
        asc_nulls_last(TRACE.event_time)
    )


def milestone_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next run's incremental milestone extract, ordered by update time."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    extract_df = MILESTONE.extract(
        warehouse, CUSTOMERS, get_next_cursor(warehouse, MILESTONE).window
    )
    return extract_df.select(*extracts.MILESTONE_COLUMNS).orderBy("updated_at_utc")


def route_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's fallback trailer and tractor, used when a ping or crew has none."""
    return extracts.get_equipment_by_route(
        Warehouse.from_folder(spark, data_dir)["stop_events"]
    )


def trace_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the trailer, truck or driver to report for each ping and non-deleted crew."""
    return extracts.resolve_ping_resources(Warehouse.from_folder(spark, data_dir))


def local_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ping and event timestamp, with the zone abbreviation and offset at that time."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    event_times = union_all(
        warehouse[feed.source_table]
        .select(lit(feed.name), feed.source_id, feed.event_time, feed.zone)
        .toDF("feed", "source_id", "at", "zone")
        for feed in (TRACE, MILESTONE)
    )
    return with_time_zone_fields(
        filter_not_null(event_times, "at").distinct(), "at", "zone"
    ).select(
        "feed",
        "source_id",
        format_utc(col("at")).alias("date_time"),
        format_iso(col("at")).alias("iso_time"),
        "zone_code",
        "zone_offset",
    )


def trace_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the next run's candidate pings and those dropped for a missing Ship ID."""
    return _count_feed_candidates(Warehouse.from_folder(spark, data_dir), TRACE)


def milestone_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the next run's candidate events and those dropped for a missing Ship ID."""
    return _count_feed_candidates(Warehouse.from_folder(spark, data_dir), MILESTONE)


def unreferenced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings and events from the full history excluded because an order has no Ship ID."""
    warehouse = Warehouse.from_folder(spark, data_dir)

    def find_unmatched_rows(feed: Feed) -> DataFrame:
        candidates_df = feed.candidates(warehouse)
        unmatched_df = candidates.find_candidates_without_ship_id(
            candidates_df, feed.source_id, warehouse, CUSTOMERS
        )
        return unmatched_df.select(lit(feed.name).alias("feed"), "*")

    return union_feed_results(spark, find_unmatched_rows)


def ship_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Ship ID coverage of pings per customer and day to assess onboarding readiness."""
    return coverage.compute_daily_coverage(Warehouse.from_folder(spark, data_dir))


def route_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for routes whose pings fan out when joined to orders and crews."""
    return coverage.compute_fanout_by_route(
        Warehouse.from_folder(spark, data_dir), CUSTOMERS
    )


def trace_drop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per day by the stage that drops them from the trace extract."""
    return coverage.build_drop_funnel(Warehouse.from_folder(spark, data_dir), CUSTOMERS)


def _count_feed_candidates(warehouse: Warehouse, feed: Feed) -> DataFrame:
    candidates_df = feed.candidates(warehouse, get_next_cursor(warehouse, feed).window)
    return candidates.count_candidates(candidates_df, warehouse, CUSTOMERS)
