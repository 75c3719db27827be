"""Operators for order references and Ship IDs, the receiver's shipment identifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from haulcast.functions.times import EPOCH, timestamp_ntz_literal
from haulcast.operators.filters import filter_not_null, filter_not_deleted
from haulcast.operators.joins import join_skewed
from haulcast.operators.ordered import scan_in_order

SHIP_ID_LABEL = "Ship ID"


def get_ship_id_references(references: DataFrame) -> DataFrame:
    """Return `order_id`, `ship_id` and `updated_at_utc` for non-deleted Ship ID references."""
    return (
        filter_not_null(filter_not_deleted(references), "order_id")
        .filter(col("reference_type") == SHIP_ID_LABEL)
        .selectExpr("order_id", "reference_value AS ship_id", "updated_at_utc")
    )


def usable_ship_ids(references: DataFrame) -> DataFrame:
    """Return non-blank Ship ID references without trimming their values."""
    return get_ship_id_references(references).filter("trim(ship_id) <> ''")


def get_timestamped_ship_ids(references: DataFrame) -> DataFrame:
    """Return usable references with a timestamp; only these can become an order's Ship ID."""
    return filter_not_null(usable_ship_ids(references), "updated_at_utc")


def get_latest_ship_ids(references: DataFrame) -> DataFrame:
    """Return the latest Ship ID and its update time for each order with a usable reference.

    Timestamp ties are broken by the greatest value. An order whose references all lack a
    timestamp is kept with a null `ship_id`, so that its events are quarantined rather than
    silently dropped.
    """
    updated_at = col("updated_at_utc")
    latest = F.max(when(updated_at.isNotNull(), struct(updated_at, "ship_id")))
    return (
        usable_ship_ids(references)
        .groupBy("order_id")
        .agg(
            latest["ship_id"].alias("ship_id"),
            F.max(updated_at).alias("updated_at_utc"),
            F.min(updated_at).alias("first_ship_id_at"),
            count_distinct("ship_id").alias("distinct_values"),
        )
    )


def flag_ship_id(orders: DataFrame, references: DataFrame) -> DataFrame:
    """Add a `has_ship_id` flag to each order."""
    orders_with_ship_id = (
        get_timestamped_ship_ids(references).select("order_id").distinct()
    )
    flagged = orders.join(
        orders_with_ship_id.withColumn("has_ship_id", lit(True)), "order_id", "left"
    )
    return flagged.fillna({"has_ship_id": False})


def get_ship_id_updates(references: DataFrame) -> DataFrame:
    """Return each order's Ship ID at each update timestamp."""
    return (
        get_timestamped_ship_ids(references)
        .groupBy("order_id", "updated_at_utc")
        .agg(F.max("ship_id").alias("ship_id"))
    )


def build_ship_id_periods(references: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 Ship ID history with contiguous [valid_from, valid_to)."""
    updates = scan_in_order(
        get_ship_id_updates(references),
        ["order_id"],
        ["updated_at_utc"],
        previous={"replaced": col("ship_id")},
    )
    changes = updates.filter("ship_id IS DISTINCT FROM replaced").selectExpr(
        "order_id", "ship_id", "updated_at_utc AS valid_from"
    )
    periods = scan_in_order(
        changes.withColumn("age", timestamp_ntz_literal(EPOCH) - col("valid_from")),
        ["order_id"],
        ["age"],
        previous={"valid_to": col("valid_from")},
        before={"later_versions": lit(1)},
        total={"versions": lit(1)},
    )
    version_no = (
        (col("versions") - col("later_versions")).cast("int").alias("version_no")
    )
    return periods.select("order_id", version_no, "ship_id", "valid_from", "valid_to")


def lookup_ship_ids(
    ship_ids: DataFrame, references: DataFrame, orders: DataFrame, routes: DataFrame
) -> DataFrame:
    """Look up the orders, routes and carriers for each `ship_id` in `ship_ids`.

    Matching is exact and includes superseded Ship IDs. Orders without a route are kept.
    """
    distinct_ids = ship_ids.select("ship_id").distinct()
    matched = join_skewed(
        get_ship_id_references(references), distinct_ids, "ship_id", "left_semi"
    )
    with_orders = join_skewed(matched, orders, "order_id")
    return join_skewed(with_orders, routes, "load_number", "left").select(
        "ship_id",
        "order_id",
        "order_number",
        "customer_order_number",
        "load_number",
        "customer_name",
        "customer_code",
        "route_id",
        "carrier_name",
        "carrier_code",
        "carrier_id",
    )


def rank_reference_types(references: DataFrame) -> DataFrame:
    """Count non-deleted references by type and rank the types by descending row count.

    Types are free text with unbounded cardinality, but n rows yield at most about sqrt(2n)
    distinct counts, so the ranking window runs over those counts instead.
    """
    type_counts = (
        filter_not_deleted(references)
        .groupBy("reference_type")
        .agg(count("*").alias("row_count"))
    )
    preceding_frame = Window.orderBy(desc("row_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (
        (zeroifnull(F.sum("count").over(preceding_frame)) + 1)
        .cast("int")
        .alias("type_rank")
    )
    ranks = type_counts.groupBy("row_count").count().select("row_count", rank)
    return join_skewed(type_counts, ranks, "row_count").select(
        "reference_type", "row_count", "type_rank"
    )


def search_references(references: DataFrame, substring: str, limit: int) -> DataFrame:
    """Return the first `limit` non-deleted references whose type contains `substring`.

    Matching is case-insensitive.
    """
    return (
        filter_not_deleted(references)
        .filter(lower("reference_type").contains(substring.lower()))
        .drop("is_deleted", "updated_at_utc")
        .distinct()
        .orderBy("order_reference_id")
        .limit(limit)
    )
