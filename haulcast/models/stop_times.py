"""Estimate stop arrival and departure times from GPS pings alone.

Pings reference a stop both en route and while dwelling there, so the last ping gives the stop's
location. Arrival falls between the last ping outside the dwell radius and the first one inside
it. Departure is estimated as half a reporting interval after the last ping.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    make_dt_interval,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from haulcast.functions.geo import distance_km, is_plausible
from haulcast.functions.times import seconds_between
from haulcast.operators.filters import filter_not_null, filter_positioned_pings
from haulcast.operators.joins import join_skewed

DWELL_RADIUS_KM = 0.5
APPROACH_KMH = 70
MAX_PING_INTERVAL = timedelta(hours=1)
# A device timestamp that lags warehouse ingestion by more than this indicates clock skew.
MAX_PING_DELAY = timedelta(days=30)


def estimate_stop_times(stops: DataFrame, pings: DataFrame) -> DataFrame:
    """Add `ping_count`, `estimated_arrival_utc` and `estimated_departure_utc` to each stop.

    Stops without pings get null estimates. Duplicate pings are counted once.
    """
    points = _clean_pings(pings)
    sort_key = struct(is_plausible(col("latitude"), col("longitude")), "at", "ping_id")
    stop_location = max_by(struct("latitude", "longitude"), sort_key).alias("place")
    km_to_stop = when(
        is_plausible(col("latitude"), col("longitude")),
        distance_km(
            *map(col, ("latitude", "longitude", "place.latitude", "place.longitude"))
        ),
    )
    joined_df = join_skewed(
        points, points.groupBy("route_stop_id").agg(stop_location), "route_stop_id"
    )

    ping_time = col("at")
    is_outside_radius = col("km") > DWELL_RADIUS_KM
    eta = ping_time + _seconds(col("km") / APPROACH_KMH * 3600)
    approach_eta = max_by(eta, when(is_outside_radius, struct("at", "ping_id")))
    arrival = least(
        approach_eta, F.min(when(~is_outside_radius, ping_time)), F.max(ping_time)
    )
    avg_interval = try_divide(
        seconds_between(F.min(ping_time), F.max(ping_time)), count("*") - 1
    )
    departure_offset = (
        least(zeroifnull(avg_interval), lit(MAX_PING_INTERVAL.total_seconds())) / 2
    )
    estimates = (
        joined_df.withColumn("km", km_to_stop)
        .groupBy("route_stop_id")
        .agg(
            count("*").alias("ping_count"),
            arrival.alias("estimated_arrival_utc"),
            (F.max(ping_time) + _seconds(departure_offset)).alias(
                "estimated_departure_utc"
            ),
        )
    )
    return stops.join(estimates, "route_stop_id", "left").fillna({"ping_count": 0})


def _clean_pings(pings: DataFrame) -> DataFrame:
    """Filter and deduplicate pings, using the update time when the device clock is skewed."""
    device_time = col("source_created_at_utc")
    updated_at = col("updated_at_utc")
    has_clock_skew = (device_time > updated_at) | (
        device_time < updated_at - MAX_PING_DELAY
    )
    return (
        filter_not_null(
            filter_positioned_pings(pings), "stop_id", "source_created_at_utc"
        )
        .select(
            col("stop_id").alias("route_stop_id"),
            col("tracking_update_id").alias("ping_id"),
            when(has_clock_skew, updated_at).otherwise(device_time).alias("at"),
            col("current_location_latitude").alias("latitude"),
            col("current_location_longitude").alias("longitude"),
        )
        .distinct()
    )


def _seconds(num_seconds: Column) -> Column:
    return make_dt_interval(secs=F.round(num_seconds))
