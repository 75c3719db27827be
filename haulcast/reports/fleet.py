"""Tracking data quality and volume metrics for carriers and their equipment.

The estimates use fixed-size mergeable sketches, so each task shuffles one sketch per day or
carrier, regardless of the number of pings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    date_add,
    explode,
    expr,
    inline,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    when,
    zeroifnull,
)

from haulcast.functions.codes import is_late
from haulcast.functions.text import is_valid_equipment_id
from haulcast.functions.times import seconds_between, utc_date
from haulcast.operators.filters import (
    filter_not_null,
    filter_occurred_events,
    filter_not_deleted,
    filter_positioned_pings,
)
from haulcast.operators.joins import find_hot_keys, join_salted
from haulcast.reports.deliveries import CADENCE
from haulcast.settings import LOOKBACK

# A theta sketch is exact below its 2**14 entries and has a standard error of 0.8% above that.
_SKETCH_LOG_SIZE = 14
# A frequent-items sketch of this size has a count error below 0.1% of the total rows.
_MAX_ROUTES_TRACKED = 4096
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def get_driver_arrivals(stop_events: DataFrame) -> DataFrame:
    """Return deduplicated driver arrival events with a `was_late` flag."""
    was_late = is_late(F.col("late_arrival_reason_code")).alias("was_late")
    return (
        filter_occurred_events(stop_events)
        .filter("event_type = 'Driver Arrival'")
        .select(
            "stop_event_id",
            "route_stop_id",
            "route_id",
            "actual_event_at_utc",
            was_late,
        )
        .distinct()
    )


def score_carriers(
    routes: DataFrame, pings: DataFrame, stop_events: DataFrame
) -> DataFrame:
    """Compute route tracking coverage, slow ping counts and on-time performance per carrier."""
    is_slow = (
        F.col("updated_at_utc") > F.col("source_created_at_utc") + CADENCE["trace"]
    )
    ping_stats = (
        filter_positioned_pings(pings)
        .select("tracking_update_id", "route_id", is_slow.alias("is_slow"))
        .distinct()
        .groupBy("route_id")
        .agg(count("*").alias("ping_count"), count_if("is_slow").alias("slow_pings"))
    )
    arrival_stats = (
        get_driver_arrivals(stop_events)
        .groupBy("route_id")
        .agg(
            count("*").alias("arrival_count"),
            count_if("was_late").alias("late_arrivals"),
        )
    )
    count_columns = ("ping_count", "slow_pings", "arrival_count", "late_arrivals")
    total_arrivals = F.sum("arrival_count")
    return (
        routes.join(ping_stats, "route_id", "left")
        .join(arrival_stats, "route_id", "left")
        .groupBy("carrier_id")
        .agg(
            count("*").alias("route_count"),
            (count("ping_count") / count("*")).alias("tracked_share"),
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            ((total_arrivals - F.sum("late_arrivals")) / total_arrivals).alias(
                "on_time_share"
            ),
        )
    )


def estimate_active_fleet(pings: DataFrame) -> DataFrame:
    """Estimate distinct active routes and trailers per day and over a trailing seven-day window."""
    trailer = trim("trailer_number")
    sketch_inputs = {
        "routes": F.col("route_id"),
        "trailers": when(is_valid_equipment_id(trailer), trailer),
    }
    daily_sketches = (
        filter_not_null(filter_not_deleted(pings), "updated_at_utc")
        .groupBy(utc_date(F.col("updated_at_utc")).alias("day"))
        .agg(
            count("*").alias("ping_rows"),
            *(
                theta_sketch_agg(col, _SKETCH_LOG_SIZE).alias(name)
                for name, col in sketch_inputs.items()
            ),
        )
    )

    def estimate_distinct(sketches: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketches, _SKETCH_LOG_SIZE))

    def when_same_day(name: str) -> Column:
        return when(F.col("day") == F.col("update_day"), F.col(name))

    rolling_estimates = (
        daily_sketches.withColumn(
            "update_day", explode(array(*(date_add("day", n) for n in range(7))))
        )
        .groupBy("update_day")
        .agg(
            F.sum(when_same_day("ping_rows")).alias("ping_rows"),
            *(
                estimate_distinct(when_same_day(name)).alias(f"{name}_day")
                for name in sketch_inputs
            ),
            *(
                estimate_distinct(F.col(name)).alias(f"{name}_week")
                for name in sketch_inputs
            ),
        )
    )
    return filter_not_null(rolling_estimates, "ping_rows")


def estimate_hot_routes(pings: DataFrame) -> DataFrame:
    """Find routes with at least 1% of a day's pings. May include routes just below the threshold."""
    # The 0.75% cutoff allows for sketch error; at most 133 routes can reach it.
    top_routes = expr(f"approx_top_k(route_id, 200, {_MAX_ROUTES_TRACKED})")
    return (
        filter_not_null(pings, "route_id", "updated_at_utc")
        .groupBy(utc_date(F.col("updated_at_utc")).alias("update_day"))
        .agg(count("*").alias("day_rows"), top_routes.alias("routes"))
        .select("*", inline("routes").alias("route_id", "estimated_rows"))
        .filter("400 * estimated_rows >= 3 * day_rows")
        .select("update_day", "route_id", "day_rows", "estimated_rows")
    )


def estimate_ingest_lag(pings: DataFrame, routes: DataFrame) -> DataFrame:
    """Estimate percentiles of device-to-warehouse ping ingestion lag per carrier."""
    created_at = F.col("source_created_at_utc")
    ingested_at = F.col("updated_at_utc")
    lags = filter_not_null(
        filter_not_deleted(pings), "source_created_at_utc", "updated_at_utc"
    ).select(
        "route_id",
        "tracking_update_id",
        seconds_between(created_at, ingested_at).alias("lag"),
    )
    hot_keys = find_hot_keys(pings, "route_id")
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        join_salted(lags, routes, "route_id", hot_keys, "tracking_update_id", "left")
        .groupBy("carrier_id")
        .agg(
            count("*").alias("ping_rows"),
            count_if(F.col("lag") > LOOKBACK.total_seconds()).alias("over_72_hours"),
            *(
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )
