"""Reports on dropped rows and join fan-out between the source tables and the extracts.

Pings are pre-aggregated per route before any join, so large routes do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, when

from haulcast.functions.times import utc_date
from haulcast.operators.candidates import count_orders_per_load, count_rows_per_load
from haulcast.operators.filters import (
    filter_not_null,
    filter_by_customers,
    filter_not_deleted,
    filter_positioned_pings,
)
from haulcast.operators.joins import join_skewed
from haulcast.operators.references import flag_ship_id, usable_ship_ids
from haulcast.sources.warehouse import Warehouse


def compute_daily_coverage(warehouse: Warehouse) -> DataFrame:
    """Count ping-order pairs per customer and day, and compute the fraction with a Ship ID."""
    pings = filter_not_null(
        filter_positioned_pings(warehouse["tracking_updates"]), "updated_at_utc"
    )
    pings = pings.withColumn("update_day", utc_date(col("updated_at_utc")))
    orders = flag_ship_id(warehouse["freight_orders"], warehouse["order_references"])
    counts_by_load = join_skewed(
        count_orders_per_load(orders, "customer_code"),
        count_rows_per_load(pings, warehouse["routes"], "update_day"),
        "load_number",
    )
    candidate_count = F.sum(col("source_rows") * col("orders"))
    covered_count = F.sum(col("source_rows") * col("covered_orders"))
    return counts_by_load.groupBy("customer_code", "update_day").agg(
        candidate_count.alias("candidates"),
        covered_count.alias("covered"),
        (covered_count / candidate_count).alias("coverage"),
        # Each order belongs to one load, so summing across loads does not double-count orders.
        F.sum(col("orders") - col("covered_orders")).alias("uncovered_orders"),
    )


def compute_fanout_by_route(
    warehouse: Warehouse, customers: Sequence[str]
) -> DataFrame:
    """Return routes where joining orders and crews produces more extract rows than pings."""
    orders_with_ship_id = (
        usable_ship_ids(warehouse["order_references"]).select("order_id").distinct()
    )
    orders = filter_by_customers(warehouse["freight_orders"], customers).join(
        orders_with_ship_id, "order_id"
    )
    pings = filter_positioned_pings(warehouse["tracking_updates"])
    crews = filter_not_deleted(warehouse["driver_assignments"])
    order_counts = _count_by_key(orders, "load_number", "order_count")
    return (
        join_skewed(warehouse["routes"], order_counts, "load_number")
        .join(_count_by_key(pings, "route_id", "ping_rows"), "route_id")
        .join(_count_by_key(crews, "route_id", "crews"), "route_id", "left")
        .selectExpr(
            "route_id",
            "load_number",
            "ping_rows",
            "order_count",
            "coalesce(crews, 0) AS assignment_rows",
            "ping_rows * order_count * coalesce(crews, 1) AS extract_rows",
        )
        .filter("extract_rows > ping_rows")
    )


def build_drop_funnel(warehouse: Warehouse, customers: Sequence[str]) -> DataFrame:
    """Count pings per day by the first stage that drops them from the trace extract."""
    ping_drop_reason = expr("""CASE WHEN is_deleted IS NOT FALSE THEN 'not_live'
                WHEN current_location_latitude IS NULL OR current_location_longitude IS NULL
                THEN 'no_position' END""")
    update_day = utc_date(col("updated_at_utc")).alias("update_day")
    ping_counts = (
        warehouse["tracking_updates"]
        .groupBy("route_id", update_day, ping_drop_reason.alias("fault"))
        .count()
    )

    is_selected_customer = col("customer_code").isin(*customers)
    load_stage = (
        when(bool_or(is_selected_customer & col("has_ship_id")), "eligible")
        .when(bool_or(is_selected_customer), "no_ship_id")
        .otherwise("other_customer")
    )
    orders = flag_ship_id(warehouse["freight_orders"], warehouse["order_references"])
    loads = orders.groupBy("load_number").agg(load_stage.alias("load_stage"))
    routes = join_skewed(warehouse["routes"], loads, "load_number", "left").selectExpr(
        "route_id", "coalesce(load_stage, 'no_order') AS route_stage"
    )

    stage = coalesce("fault", "route_stage", lit("no_route")).alias("stage")
    daily_total = F.sum("ping_rows").over(Window.partitionBy("update_day"))
    return (
        ping_counts.join(routes, "route_id", "left")
        .groupBy("update_day", stage)
        .agg(F.sum("count").alias("ping_rows"))
        .withColumn("day_share", col("ping_rows") / daily_total)
    )


def _count_by_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(count_column))
