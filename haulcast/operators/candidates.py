"""Audit the rows that extracts silently drop because an order has no Ship ID.

A candidate is a source row paired with an order on its route's load. Totals are computed by
multiplying the per-load counts of both sides, which avoids materializing the pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from haulcast.operators.extracts import join_routes_to_orders
from haulcast.operators.filters import filter_by_customers
from haulcast.operators.joins import join_skewed
from haulcast.operators.references import flag_ship_id
from haulcast.sources.warehouse import Warehouse


def get_customer_orders(warehouse: Warehouse, customers: Sequence[str]) -> DataFrame:
    """Return the given customers' orders with a `has_ship_id` flag."""
    orders = filter_by_customers(warehouse["freight_orders"], customers)
    return flag_ship_id(orders, warehouse["order_references"])


def count_rows_per_load(
    df: DataFrame, routes: DataFrame, *group_cols: str
) -> DataFrame:
    """Count rows across each load's routes as `source_rows`, also grouping by `group_cols`."""
    route_counts = df.groupBy("route_id", *group_cols).count()
    return (
        route_counts.join(routes.select("route_id", "load_number"), "route_id")
        .groupBy("load_number", *group_cols)
        .agg(F.sum("count").alias("source_rows"))
    )


def count_orders_per_load(flagged_orders: DataFrame, *group_cols: str) -> DataFrame:
    """Count all `orders` and those with a Ship ID (`covered_orders`) by load and `group_cols`."""
    return flagged_orders.groupBy("load_number", *group_cols).agg(
        count("*").alias("orders"), count_if("has_ship_id").alias("covered_orders")
    )


def count_candidates(
    df: DataFrame, warehouse: Warehouse, customers: Sequence[str]
) -> DataFrame:
    """Return a single row of candidate counts: total, with a Ship ID and without one."""
    order_counts = count_orders_per_load(get_customer_orders(warehouse, customers))
    load_counts = count_rows_per_load(df, warehouse["routes"]).join(
        order_counts, "load_number"
    )
    candidate_count = zeroifnull(F.sum(col("source_rows") * col("orders")))
    covered_count = zeroifnull(F.sum(col("source_rows") * col("covered_orders")))
    return load_counts.agg(
        candidate_count.alias("rows_before_ship_id_filter"),
        covered_count.alias("rows_with_ship_id"),
        (candidate_count - covered_count).alias("rows_without_ship_id"),
    )


def find_candidates_without_ship_id(
    df: DataFrame, source_id_col: str, warehouse: Warehouse, customers: Sequence[str]
) -> DataFrame:
    """Return the distinct candidates in `df` whose order has no Ship ID."""
    orders = get_customer_orders(warehouse, customers).filter("NOT has_ship_id")
    return (
        join_skewed(df, join_routes_to_orders(warehouse["routes"], orders), "route_id")
        .withColumnRenamed(source_id_col, "source_id")
        .select(
            "source_id", "order_id", "load_number", "customer_code", "updated_at_utc"
        )
        .distinct()
    )
