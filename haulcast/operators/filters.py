"""Row filters written as simple predicates that Spark can push down to the scan."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, date_from_unix_date, lit, unix_date

from haulcast.functions.times import timestamp_ntz_literal, to_zoned, utc_date


class TimeWindow(NamedTuple):
    """A time interval from `opens` (exclusive) to `closes` (inclusive)."""

    opens: datetime
    closes: datetime


def filter_by_window(df: DataFrame, window: TimeWindow | None) -> DataFrame:
    """Keep rows updated within `window`. If None, keep all rows, even with null timestamps."""
    if window is None:
        return df
    start, end = map(timestamp_ntz_literal, window)
    if ("updated_at_utc", "timestamp") in (
        (name.lower(), dtype) for name, dtype in df.dtypes
    ):
        start, end = to_zoned(start), to_zoned(end)
    return df.filter((col("updated_at_utc") > start) & (col("updated_at_utc") <= end))


def build_day_partition_filter(
    df: DataFrame, time_col: str, partition_date: Column, margin_days: int = 0
) -> Column:
    """Build a predicate for `partition_date` within `margin_days` of any `time_col` date in `df`.

    The dates are collected eagerly and inlined as literals to enable partition pruning.
    """
    epoch_days = df.agg(collect_set(unix_date(utc_date(col(time_col))))).first()[0]
    partition_days = sorted(
        {
            day + offset
            for day in epoch_days
            for offset in range(-margin_days, margin_days + 1)
        }
    )
    return partition_date.isin(
        [date_from_unix_date(lit(day)) for day in partition_days]
    )


def filter_by_customers(orders: DataFrame, customers: Sequence[str]) -> DataFrame:
    """Keep orders whose customer code exactly matches one of `customers`."""
    if isinstance(customers, str) or not customers:
        raise ValueError("customers must be a non-empty sequence of codes")
    return orders.filter(col("customer_code").isin(*customers))


def filter_not_deleted(df: DataFrame) -> DataFrame:
    """Drop soft-deleted rows and rows with a null `is_deleted` flag."""
    return df.filter("is_deleted = false")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_positioned_pings(pings: DataFrame) -> DataFrame:
    """Keep non-deleted pings that have both latitude and longitude."""
    return filter_not_null(
        filter_not_deleted(pings),
        "current_location_latitude",
        "current_location_longitude",
    )


def filter_trackable_pings(pings: DataFrame) -> DataFrame:
    """Keep positioned pings that have a route ID and a source timestamp."""
    return filter_not_null(
        filter_positioned_pings(pings), "route_id", "source_created_at_utc"
    )


def filter_occurred_events(stop_events: DataFrame) -> DataFrame:
    """Keep stop events that have occurred, i.e. have a non-null `actual_event_at_utc`."""
    return filter_not_null(stop_events, "actual_event_at_utc")
