"""GPS track analysis over each route's time-ordered pings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    max_by,
    struct,
    when,
)

from haulcast.functions.geo import distance_km, grid_cell, is_plausible
from haulcast.functions.times import seconds_between, time_bucket
from haulcast.operators.components import label_components
from haulcast.operators.filters import (
    filter_not_null,
    filter_occurred_events,
    filter_trackable_pings,
)
from haulcast.operators.joins import union_all
from haulcast.operators.ordered import join_as_of, scan_in_order
from haulcast.sources.scratch import materialize

MAX_SPEED_KMH = 160
MAX_TRACKING_GAP = timedelta(hours=2)
CELLS_PER_DEGREE = 128

# Stride for row-major cell IDs, padded on both sides so that adjacency does not wrap across rows.
_GRID_ROW_STRIDE = 4 * 180 * CELLS_PER_DEGREE


def deduplicate_positions(pings: DataFrame) -> DataFrame:
    """Deduplicate positions by route and source time (`at`), keeping the highest ping ID."""
    return (
        filter_trackable_pings(pings)
        .groupBy("route_id", col("source_created_at_utc").alias("at"))
        .agg(
            F.max("tracking_update_id").alias("tracking_update_id"),
            max_by("current_location_latitude", "tracking_update_id").alias("latitude"),
            max_by("current_location_longitude", "tracking_update_id").alias(
                "longitude"
            ),
        )
    )


def filter_valid_coordinates(pings: DataFrame) -> DataFrame:
    """Keep pings with plausible coordinates."""
    return pings.filter(
        is_plausible(
            col("current_location_latitude"), col("current_location_longitude")
        )
    )


def ping_spans(pings: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Compute `first_at`, `last_at` and `ping_count` per route and time bucket (`slot`).

    Pings in a bucket are at most `bucket_width` apart, so the first and last timestamps are enough
    to detect longer gaps. This bounds the number of rows per route and day.
    """
    ping_time = col("source_created_at_utc")
    return pings.groupBy(
        "route_id", time_bucket(ping_time, bucket_width).alias("slot")
    ).agg(
        F.min(ping_time).alias("first_at"),
        F.max(ping_time).alias("last_at"),
        count("*").alias("ping_count"),
    )


def summarize_tracks(pings: DataFrame) -> DataFrame:
    """Compute each route's distance driven and number of GPS jumps above `MAX_SPEED_KMH`."""
    points = deduplicate_positions(filter_valid_coordinates(pings)).drop(
        "tracking_update_id"
    )
    segments = scan_in_order(
        points,
        ["route_id"],
        ["at"],
        previous={"last": struct("at", "latitude", "longitude")},
    )
    segment_km = distance_km(
        *map(col, ("last.latitude", "last.longitude", "latitude", "longitude"))
    )
    segment_hours = seconds_between(col("last.at"), col("at")) / 3600
    return (
        segments.withColumn("km", segment_km)
        .withColumn("is_jump", col("km") > MAX_SPEED_KMH * segment_hours)
        .groupBy("route_id")
        .agg(
            count("*").alias("point_count"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count_if("is_jump").alias("jump_count"),
            F.sum(when(~col("is_jump"), col("km")).otherwise(0.0)).alias("distance_km"),
        )
    )


def find_tracking_gaps(pings: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Find ping gaps longer than `MAX_TRACKING_GAP` per route and count the stop events in each."""
    span_endpoints = ping_spans(
        filter_trackable_pings(pings), MAX_TRACKING_GAP
    ).selectExpr("route_id", "explode(array_distinct(array(first_at, last_at))) AS at")
    events = (
        filter_not_null(filter_occurred_events(stop_events), "route_id")
        .selectExpr("route_id", "actual_event_at_utc AS at", "stop_event_id")
        .distinct()
    )
    ping_time = when(col("stop_event_id").isNull(), col("at"))
    timeline = scan_in_order(
        union_all([span_endpoints, events]),
        ["route_id"],
        ["at", "stop_event_id"],
        previous={"gap_start": ping_time},
    )
    gap_end = F.max(ping_time)
    return (
        timeline.filter("at > gap_start")
        .groupBy("route_id", "gap_start")
        .agg(
            gap_end.alias("gap_end"),
            seconds_between(col("gap_start"), gap_end).alias("gap_seconds"),
            count("stop_event_id").alias("events_inside"),
        )
        .filter(col("gap_seconds") > MAX_TRACKING_GAP.total_seconds())
    )


def get_positions_at_events(stop_events: DataFrame, pings: DataFrame) -> DataFrame:
    """Return the route's latest position as of each stop event, or null if it is stale."""
    events = filter_occurred_events(stop_events).selectExpr(
        "stop_event_id", "route_id", "actual_event_at_utc AS at"
    )
    event_positions = join_as_of(
        events.distinct(),
        deduplicate_positions(pings),
        "route_id",
        "at",
        ["stop_event_id"],
        "fix",
    )
    fresh_fix = when(col("fix.at") >= col("at") - MAX_TRACKING_GAP, col("fix"))
    return event_positions.withColumn("fix", fresh_fix).select(
        "stop_event_id",
        "fix.tracking_update_id",
        "fix.latitude",
        "fix.longitude",
        seconds_between(col("fix.at"), col("at")).alias("age_seconds"),
    )


def cluster_stationary_sites(pings: DataFrame) -> DataFrame:
    """Find grid cells where trucks from multiple routes stop and cluster adjacent cells into sites."""
    grid_row, grid_column = (
        grid_cell(col(name), CELLS_PER_DEGREE) for name in ("latitude", "longitude")
    )
    cell_id = (grid_row.cast("long") * _GRID_ROW_STRIDE + grid_column).alias("cell")
    points = deduplicate_positions(filter_valid_coordinates(pings)).select(
        "route_id", "at", cell_id
    )
    transitions = scan_in_order(
        points, ["route_id"], ["at"], previous={"last_cell": col("cell")}
    )
    cells = materialize(
        transitions.filter("cell = last_cell")
        .groupBy("cell")
        .agg(count_distinct("route_id").alias("route_count"))
        .filter("route_count > 1")
    )
    forward_neighbors = array(
        *(
            col("cell") + offset
            for offset in (1, *(_GRID_ROW_STRIDE + dx for dx in (-1, 0, 1)))
        )
    )
    candidate_edges = cells.select(
        col("cell").alias("origin"), explode(forward_neighbors).alias("cell")
    )
    components = label_components(
        cells, "cell", candidate_edges.join(cells, "cell", "left_semi")
    )
    return components.select(
        *_decode_grid_cell(col("cell"), "cell"),
        "route_count",
        *_decode_grid_cell(col("component"), "site"),
        col("component_size").alias("site_cells"),
    )


def _decode_grid_cell(cell_id: Column, prefix: str) -> tuple[Column, Column]:
    grid_row = floor(cell_id / _GRID_ROW_STRIDE + 0.5)
    grid_column = cell_id - grid_row * _GRID_ROW_STRIDE
    return grid_row.cast("int").alias(f"{prefix}_y"), grid_column.cast("int").alias(
        f"{prefix}_x"
    )
