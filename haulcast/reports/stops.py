"""Dwell times at stops and transit times between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, split, struct, trim, when

from haulcast.functions.codes import ARRIVAL_TYPES, DEPARTURE_TYPES
from haulcast.functions.text import is_valid_equipment_id, place_name
from haulcast.functions.times import seconds_between
from haulcast.operators.filters import filter_not_null, filter_occurred_events
from haulcast.operators.ordered import scan_in_order
from haulcast.operators.overlaps import find_overlapping_pairs
from haulcast.operators.quantiles import compute_exact_percentiles

LANE_COLUMNS = ["origin_city", "origin_state", "destination_city", "destination_state"]


def build_stop_visits(stops: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Add the first arrival, last departure, `visit_state` and `dwell_seconds` to each stop."""

    def get_event_time(event_types: Sequence[str]) -> Column:
        return when(col("event_type").isin(*event_types), col("actual_event_at_utc"))

    visit_times = (
        filter_occurred_events(stop_events)
        .groupBy("route_stop_id")
        .agg(
            F.min(get_event_time(ARRIVAL_TYPES)).alias("arrived_at"),
            F.max(get_event_time(DEPARTURE_TYPES)).alias("departed_at"),
        )
    )
    arrived_at = col("arrived_at")
    departed_at = col("departed_at")
    visit_state = (
        when(arrived_at.isNull() & departed_at.isNull(), "unvisited")
        .when(arrived_at.isNull(), "no_arrival")
        .when(departed_at.isNull(), "no_departure")
        .when(departed_at < arrived_at, "reversed")
        .otherwise("complete")
    )
    dwell_seconds = when(
        departed_at >= arrived_at, seconds_between(arrived_at, departed_at)
    )
    return stops.join(visit_times, "route_stop_id", "left").withColumns(
        {"visit_state": visit_state, "dwell_seconds": dwell_seconds}
    )


def build_route_legs(stops: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Build legs between a route's consecutive stops, with `LANE_COLUMNS` and transit `seconds`."""
    visits = build_stop_visits(
        filter_not_null(stops, "route_id", "stop_sequence"), stop_events
    ).select(
        "route_id",
        "stop_sequence",
        "route_stop_id",
        "arrived_at",
        "departed_at",
        place_name(col("locality")).alias("city"),
        place_name(col("administrative_area1_code")).alias("state"),
    )
    stop_pairs = scan_in_order(
        visits,
        ["route_id"],
        ["stop_sequence", "route_stop_id"],
        previous={"origin": struct("route_stop_id", "departed_at", "city", "state")},
    )
    return (
        stop_pairs.filter("arrived_at > origin.departed_at")
        .selectExpr(
            "route_id",
            "origin.route_stop_id AS from_stop_id",
            "route_stop_id AS to_stop_id",
            "origin.city AS origin_city",
            "origin.state AS origin_state",
            "city AS destination_city",
            "state AS destination_state",
            "origin.departed_at",
            "arrived_at",
        )
        .withColumn("seconds", seconds_between(col("departed_at"), col("arrived_at")))
    )


def compute_lane_statistics(legs: DataFrame) -> DataFrame:
    """Compute exact transit time statistics for each lane with a known origin and destination."""
    leg_count = F.sum("frequency")
    return compute_exact_percentiles(
        filter_not_null(legs, *LANE_COLUMNS),
        LANE_COLUMNS,
        "seconds",
        {"p50_seconds": 50, "p90_seconds": 90},
        leg_count.alias("leg_count"),
        (F.sum(col("seconds") * col("frequency")) / leg_count).alias("mean_seconds"),
    )


def find_double_booked_trailers(stop_events: DataFrame) -> DataFrame:
    """Find route pairs whose stop events reference the same trailer in overlapping intervals."""
    usage_intervals = (
        filter_not_null(filter_occurred_events(stop_events), "route_id")
        .withColumn("item", explode(split("trailer_numbers", ",")))
        .withColumn("trailer", trim("item"))
        .filter(is_valid_equipment_id(col("trailer")))
        .groupBy("trailer", "route_id")
        .agg(
            F.min("actual_event_at_utc").alias("begins"),
            F.max("actual_event_at_utc").alias("ends"),
        )
    )
    return find_overlapping_pairs(usage_intervals, "trailer", "route_id")
