"""Shipment status, timelines and linked orders from the receiver's perspective."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    zeroifnull,
)

from haulcast.feeds import MILESTONE, TRACE
from haulcast.functions.codes import event_code
from haulcast.operators.components import label_components
from haulcast.operators.documents import build_document_index
from haulcast.operators.joins import join_skewed
from haulcast.operators.ledger import join_ledger
from haulcast.operators.ordered import scan_in_order
from haulcast.operators.references import usable_ship_ids
from haulcast.sources.scratch import materialize


def get_last_known_status(
    trace_rows: DataFrame, milestone_rows: DataFrame
) -> DataFrame:
    """Return the latest position and milestone per shipment from the extracted documents."""
    sort_key = struct("event_time", "natural_key")
    latitude_col = "current_location_latitude"
    longitude_col = "current_location_longitude"
    traces = build_document_index(
        TRACE, trace_rows, carry=[latitude_col, longitude_col]
    )
    milestones = build_document_index(MILESTONE, milestone_rows, carry=["event_type"])
    latest_position = max_by(struct(latitude_col, longitude_col), sort_key)
    positions = traces.groupBy("ship_id").agg(
        count("*").alias("trace_documents"),
        latest_position[latitude_col].alias("last_latitude"),
        latest_position[longitude_col].alias("last_longitude"),
        F.max("event_time").alias("last_position_time"),
    )
    events = milestones.groupBy("ship_id").agg(
        count("*").alias("milestone_documents"),
        event_code(max_by("event_type", sort_key)).alias("last_event_code"),
        F.max("event_time").alias("last_event_time"),
    )
    return positions.join(events, "ship_id", "full").select(
        "ship_id",
        zeroifnull("trace_documents").alias("trace_documents"),
        zeroifnull("milestone_documents").alias("milestone_documents"),
        "last_event_code",
        "last_event_time",
        "last_latitude",
        "last_longitude",
        "last_position_time",
    )


def build_timeline_entries(milestones: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per milestone document with its delivery status."""
    return join_ledger(milestones, ledger, "left").selectExpr(
        "ship_id",
        "natural_key",
        "event_time",
        "payload.eventCode AS event_code",
        "payload.eventCity AS event_city",
        "delivery_status",
    )


def build_timelines(entries: DataFrame) -> DataFrame:
    """Collect the `build_timeline_entries` output into one sorted array per shipment.

    Each array must fit in a single task's memory. Use `paginate_timelines` for large shipments.
    """
    return entries.groupBy("ship_id").agg(*_timeline_aggregates())


def paginate_timelines(entries: DataFrame, page_size: int) -> DataFrame:
    """Build shipment timelines in pages of at most `page_size` milestones, numbered from 1."""
    numbered_entries = scan_in_order(
        entries, ["ship_id"], ["event_time", "natural_key"], before={"position": lit(1)}
    )
    page_no = expr(f"position DIV {page_size} + 1").alias("page_no")
    return numbered_entries.groupBy("ship_id", page_no).agg(*_timeline_aggregates())


def group_linked_orders(orders: DataFrame, references: DataFrame) -> DataFrame:
    """Group orders into connected components linked by shared loads or Ship IDs.

    Orders on the same load are first collapsed into one node, and nodes that share a Ship ID are
    linked to the minimum node ID among them. The graph therefore only needs edges between loads
    and avoids generating all pairs for a shared value.
    """
    loads = orders.groupBy("load_number").agg(F.min("order_id").alias("node"))
    nodes = materialize(
        join_skewed(orders, loads, "load_number", "left").selectExpr(
            "order_id", "coalesce(node, order_id) AS node"
        )
    )
    node_references = join_skewed(usable_ship_ids(references), nodes, "order_id")
    ship_id_nodes = node_references.select("ship_id", "node").distinct()
    shared_ship_ids = (
        ship_id_nodes.groupBy("ship_id")
        .agg(F.min("node").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_skewed(ship_id_nodes, shared_ship_ids, "ship_id").select(
        "node", "first_holder"
    )
    return label_components(nodes, "node", edges).selectExpr(
        "order_id", "component AS group_id", "component_size AS group_size"
    )


def _timeline_aggregates() -> list[Column]:
    status = coalesce("delivery_status", lit("undelivered")).alias("delivery_status")
    entry = struct("natural_key", "event_time", "event_code", "event_city", status)
    milestones = sort_array(collect_list(struct("event_time", entry.alias("entry"))))[
        "entry"
    ]
    return [
        count("*").alias("milestone_count"),
        count_if(col("delivery_status").isNull()).alias("undelivered_count"),
        milestones.alias("milestones"),
    ]
