"""Prune lookup tables to the keys referenced by the extracted source rows.

Spark does not push a join below an aggregate, so it would aggregate years of references and stop
events to process 15 minutes of pings. Each lookup is therefore semi-joined to the relevant keys
first. Materializing the keys gives Spark accurate size statistics, so it broadcasts small key sets
and scans the lookup tables without shuffling them.

Rows in a time window are materialized before the keys, so the source table is read only once and
late-arriving rows cannot reference pruned lookup rows. Inputs without a window, such as a
micro-batch, are read in place because the copy would be as large as the source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from haulcast.concurrency import run_concurrently
from haulcast.operators.extracts import join_routes_to_orders
from haulcast.operators.filters import (
    TimeWindow,
    filter_by_customers,
    filter_occurred_events,
    filter_positioned_pings,
)
from haulcast.operators.joins import join_skewed, prefilter_by_keys
from haulcast.sources.scratch import Scratch
from haulcast.sources.warehouse import Warehouse


def prune_warehouse_for_pings(
    warehouse: Warehouse,
    customers: Sequence[str],
    window: TimeWindow | None,
    scratch: Scratch,
) -> Warehouse:
    """Prune the warehouse to pings in the window that have a position, and their lookup rows.

    Without a window, pings are prefiltered with a Bloom filter of the customers' order routes.
    """
    pings = _materialize_if_windowed(
        filter_positioned_pings(warehouse.updated_in("tracking_updates", window)),
        window,
        scratch,
    )
    orders, stops = run_concurrently(
        pings.sparkSession,
        lambda: scratch.keep(_find_related_orders(pings, warehouse, customers)),
        lambda: scratch.keep(pings.selectExpr("stop_id AS route_stop_id").distinct()),
    )
    warehouse = _prune_tables(warehouse, stops, "route_stop_id", "route_stops")
    warehouse = _prune_tables(
        warehouse, orders, "route_id", "stop_events", "driver_assignments"
    )
    if window is None:
        pings = prefilter_by_keys(pings, orders, "route_id")
    return _prune_routes_and_orders(warehouse, orders).with_table(
        "tracking_updates", pings
    )


def prune_warehouse_for_events(
    warehouse: Warehouse,
    customers: Sequence[str],
    window: TimeWindow | None,
    scratch: Scratch,
) -> Warehouse:
    """Prune the warehouse to events in the window that have occurred, and their lookup rows."""
    events = _materialize_if_windowed(
        filter_occurred_events(warehouse.updated_in("stop_events", window)),
        window,
        scratch,
    )
    stop_ids = events.select("route_stop_id").distinct()
    visited_stops = warehouse["route_stops"].join(
        stop_ids, "route_stop_id", "left_semi"
    )
    orders, stops = run_concurrently(
        events.sparkSession,
        lambda: scratch.keep(_find_related_orders(visited_stops, warehouse, customers)),
        lambda: scratch.keep(stop_ids),
    )
    warehouse = _prune_tables(warehouse, stops, "route_stop_id", "route_stops")
    return _prune_routes_and_orders(warehouse, orders).with_table("stop_events", events)


def _materialize_if_windowed(
    df: DataFrame, window: TimeWindow | None, scratch: Scratch
) -> DataFrame:
    return df if window is None else scratch.keep(df)


def _find_related_orders(
    df: DataFrame, warehouse: Warehouse, customers: Sequence[str]
) -> DataFrame:
    """Return `route_id` and `order_id` for the customers' orders on the routes in `df`."""
    routes = warehouse["routes"].join(
        df.select("route_id").distinct(), "route_id", "left_semi"
    )
    orders = filter_by_customers(warehouse["freight_orders"], customers)
    return join_routes_to_orders(routes, orders).select("route_id", "order_id")


def _prune_routes_and_orders(warehouse: Warehouse, orders: DataFrame) -> Warehouse:
    warehouse = _prune_tables(warehouse, orders, "route_id", "routes")
    return _prune_tables(
        warehouse, orders, "order_id", "freight_orders", "order_references"
    )


def _prune_tables(
    warehouse: Warehouse, keys_df: DataFrame, join_key: str, *tables: str
) -> Warehouse:
    key_values = keys_df.select(join_key)
    for name in tables:
        pruned = join_skewed(warehouse[name], key_values, join_key, "left_semi")
        warehouse = warehouse.with_table(name, pruned)
    return warehouse
