"""Maintain a table of current Ship IDs incrementally, so only new references need to be read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from haulcast.operators.filters import filter_not_null
from haulcast.operators.references import get_latest_ship_ids
from haulcast.plans.merging import upsert_if_newer
from haulcast.sources.files import Location
from haulcast.sources.stored_table import StoredTable

_SHIP_ID_SCHEMA = {
    "order_id": "bigint",
    "ship_id": "string",
    "updated_at_utc": "timestamp_ntz",
}


def get_ship_id_table(location: Location) -> StoredTable:
    """Return the table of each order's current Ship ID and its update timestamp."""
    return StoredTable(location, _SHIP_ID_SCHEMA, ["order_id"])


def merge_references(table: StoredTable, references: DataFrame) -> None:
    """Upsert each order's latest Ship ID. References may be repeated or arrive out of order.

    Deletes are not propagated: removing an already merged reference requires a rebuild.
    """
    latest = filter_not_null(get_latest_ship_ids(references), "updated_at_utc").select(
        *_SHIP_ID_SCHEMA
    )
    upsert_if_newer(table, latest, struct("updated_at_utc", "ship_id"))


def diff_ship_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of `after` with `previous_ship_id` and `change_kind` added."""
    previous_ship_id = col("previous_ship_id")
    change_kind = (
        when(previous_ship_id.isNull(), "inserted")
        .when(previous_ship_id != col("ship_id"), "updated")
        .otherwise("unchanged")
    )
    previous_df = before.selectExpr("order_id", "ship_id AS previous_ship_id")
    return after.join(previous_df, "order_id", "left").withColumn(
        "change_kind", change_kind
    )
