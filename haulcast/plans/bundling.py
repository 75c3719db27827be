"""Batch traces to reduce the number of requests needed for a large backlog."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from haulcast.feeds import TRACE
from haulcast.functions.keys import natural_key
from haulcast.operators.documents import prepare_documents, render_documents
from haulcast.operators.ledger import filter_not_in_ledger
from haulcast.operators.ordered import scan_in_order
from haulcast.sources.files import Location
from haulcast.sources.outbox import OverwriteOutbox
from haulcast.sources.state import format_run_label

BATCH_SIZE = 100

BATCH_COLUMNS = {
    "ship_id": "string",
    "batch_no": "int",
    "trace_count": "int",
    "first_event_time": "timestamp_ntz",
    "last_event_time": "timestamp_ntz",
    "natural_keys": "array<string>",
}


def batch_documents(documents: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Split each shipment's trace documents into time-ordered batches with one `payload` each.

    Documents are numbered before grouping, so no group exceeds `batch_size`.
    """
    traces = documents.selectExpr(
        "ship_id",
        "event_time",
        "natural_key",
        "payload.source",
        "payload.traces[0] AS trace",
    )
    numbered = scan_in_order(
        traces, ["ship_id"], ["event_time", "natural_key"], before={"position": lit(1)}
    )
    batch_no = expr(f"int(position DIV {batch_size} + 1)").alias("batch_no")
    batches = numbered.groupBy("ship_id", "source", batch_no).agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        sort_array(collect_list(struct("position", "natural_key", "trace"))).alias(
            "members"
        ),
    )
    keys = col("members.natural_key")
    payload = struct(
        col("ship_id").alias("loadNumber"),
        "source",
        col("members.trace").alias("traces"),
    )
    return batches.withColumns(
        {
            "trace_count": size("members"),
            "natural_keys": keys,
            "natural_key": natural_key(array_join(keys, "|")),
            "endpoint": lit(TRACE.endpoint),
            "payload": payload,
        }
    ).drop("members", "source")


def queue_trace_batches(
    df: DataFrame, ledger: DataFrame, location: Location, run_started: datetime
) -> DataFrame:
    """Batch extracted traces not yet in the ledger, write them to the outbox and read them back."""
    envelope = {"natural_key": "string", "endpoint": "string", **BATCH_COLUMNS}
    outbox = OverwriteOutbox(location, envelope=envelope)
    run_label = format_run_label(run_started)
    pending = filter_not_in_ledger(prepare_documents(TRACE, df), ledger)
    outbox.replace(
        batch_documents(render_documents(TRACE, pending)),
        TRACE.name,
        run_label,
        ["ship_id", "batch_no"],
    )
    return outbox.read(TRACE.name, run_label)
