"""Predict transit time to the next stop.

The baseline scales with the distance between the two cities, whose coordinates are estimated from
pings. Correction factors are then applied for trip length, carrier and lane. Each factor is a
median, for robustness to events entered twelve hours off, and is shrunk towards 1 for groups
with few legs.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    floor,
    lit,
    log,
    log2,
    median,
    rint,
    when,
    zeroifnull,
)

from haulcast.functions.geo import distance_km
from haulcast.functions.text import place_name
from haulcast.functions.times import timestamp_ntz_literal
from haulcast.operators.filters import filter_not_deleted
from haulcast.operators.joins import join_skewed
from haulcast.reports.stops import LANE_COLUMNS
from haulcast.reports.tracks import filter_valid_coordinates
from haulcast.sources.scratch import materialize

# Default pace when there are no training legs.
_SECONDS_PER_KM = 50.0
# Per-trip allowance for dock access, and the default trip length when a city has no coordinates.
_YARD_KM = 10.0
_TYPICAL_KM = 200.0


def estimate_city_coordinates(pings: DataFrame) -> DataFrame:
    """Return the median ping coordinates for each `city` and `state`."""
    return (
        filter_valid_coordinates(filter_not_deleted(pings))
        .groupBy(
            place_name(col("current_location_city")).alias("city"),
            place_name(col("current_location_state")).alias("state"),
        )
        .agg(
            _median(col("current_location_latitude")).alias("latitude"),
            _median(col("current_location_longitude")).alias("longitude"),
        )
    )


def predict_transit_times(
    legs: DataFrame, routes: DataFrame, pings: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on legs arriving before `cutoff` and predict those departing at or after it."""
    cities = estimate_city_coordinates(
        pings.filter(col("source_created_at_utc") < timestamp_ntz_literal(cutoff))
    )
    legs = join_skewed(
        legs, routes.select("route_id", "carrier_id"), "route_id", "left"
    )
    for prefix in ("origin", "destination"):
        prefixed_cities = cities.toDF(*(f"{prefix}_{name}" for name in cities.columns))
        legs = join_skewed(
            legs, prefixed_cities, [f"{prefix}_city", f"{prefix}_state"], "left"
        )
    leg_km = distance_km(
        col("origin_latitude"),
        col("origin_longitude"),
        col("destination_latitude"),
        col("destination_longitude"),
    )
    legs = materialize(
        legs.withColumns(
            {
                "observed": when(
                    col("arrived_at") < timestamp_ntz_literal(cutoff), log("seconds")
                ),
                "estimate": log(coalesce(leg_km + _YARD_KM, lit(_TYPICAL_KM))),
                "length_band": coalesce(floor(2 * log2(leg_km + _YARD_KM)), lit(-1)),
            }
        )
    )

    log_pace = legs.agg(_median(expr("observed - estimate"))).first()[0]
    log_pace = math.log(_SECONDS_PER_KM) if log_pace is None else log_pace
    legs = legs.withColumn("estimate", col("estimate") + log_pace)
    for group_cols in (["length_band"], ["carrier_id"], LANE_COLUMNS):
        legs = _apply_group_correction(legs, group_cols)
    return legs.filter(col("departed_at") >= timestamp_ntz_literal(cutoff)).select(
        "from_stop_id",
        "to_stop_id",
        col("seconds").alias("actual_seconds"),
        exp("estimate").alias("predicted_seconds"),
    )


def _apply_group_correction(legs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Adjust each log-scale estimate by its group's median training residual, with shrinkage."""
    correction = _median(expr("observed - estimate")) * expr(
        "(count(*) - 1) / (count(*) + 1)"
    )
    corrections = (
        legs.filter("observed IS NOT NULL")
        .groupBy(*group_cols)
        .agg(correction.alias("shift"))
    )
    return (
        join_skewed(legs, corrections, group_cols, "left")
        .withColumn("estimate", col("estimate") + zeroifnull("shift"))
        .drop("shift")
    )


def _median(value: Column) -> Column:
    """Return the median, rounding inputs to two decimals to bound per-group cardinality."""
    return median(rint(100 * value)) / 100
