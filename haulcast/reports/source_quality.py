"""Data quality checks on the source tables, upstream of the feeds."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    trim,
    upper,
    when,
)

from haulcast.functions.codes import event_code, is_mapped, reason_code
from haulcast.operators.joins import union_all
from haulcast.sources.literals import create_string_df
from haulcast.sources.warehouse import Warehouse


class ForeignKey(NamedTuple):
    """A child column whose values should exist in a parent table's column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


ID_FOREIGN_KEYS = (
    ForeignKey("tracking_updates", "route_id", "routes", "route_id"),
    ForeignKey("stop_events", "route_id", "routes", "route_id"),
    ForeignKey("route_stops", "route_id", "routes", "route_id"),
    ForeignKey("driver_assignments", "route_id", "routes", "route_id"),
    ForeignKey("tracking_updates", "stop_id", "route_stops", "route_stop_id"),
    ForeignKey("stop_events", "route_stop_id", "route_stops", "route_stop_id"),
    ForeignKey("order_references", "order_id", "freight_orders", "order_id"),
)
TEXT_FOREIGN_KEYS = (
    ForeignKey("routes", "load_number", "freight_orders", "load_number"),
    ForeignKey("freight_orders", "load_number", "routes", "load_number"),
)

# Each cell goes into one of three typed columns: IDs and timestamps group faster than strings.
# Adding zero normalizes -0.0 to 0.0 so that they count as the same value.
_TEXT_CELL_TEMPLATE = "string({}), bigint(NULL), NULL::timestamp_ntz"
_CELL_TEMPLATES = {
    "double": "string({} + 0), bigint(NULL), NULL::timestamp_ntz",
    "bigint": "string(NULL), bigint({}), NULL::timestamp_ntz",
    "timestamp_ntz": "string(NULL), bigint(NULL), {}::timestamp_ntz",
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, blank and distinct counts per table and column.

    Each table is scanned once. Values are partially aggregated before the shuffle and then
    partitioned by value, so neither constant nor unique columns cause skew.
    """
    label_columns = ["table_name", "column_name"]
    columns = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]
    cells = union_all(
        _unpivot_table(table, columns.index((name, table.columns[0])))
        for name, table in tables.items()
    )
    counts = (
        cells.groupBy(*cells.columns)
        .count()
        .withColumn("is_null", expr("text IS NULL AND whole IS NULL AND time IS NULL"))
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("is_null"), col("count"))).alias("null_count"),
            F.sum(when(trim("text") == "", col("count"))).alias("blank_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
    )
    labels = create_string_df(cells.sparkSession, label_columns, columns)
    return labels.join(counts, "position", "left").drop("position").fillna(0)


def count_orphans(warehouse: Warehouse) -> DataFrame:
    """Count null and orphaned rows for each foreign key that the feeds join on."""
    return union_all(
        _check_foreign_keys(warehouse, keys)
        for keys in (ID_FOREIGN_KEYS, TEXT_FOREIGN_KEYS)
    )


def audit_customer_selection(orders: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Count matching orders and loads per customer code, and orders missed due to case or padding."""
    customer_code = col("customer_code")
    normalized_code = upper(trim(customer_code))
    exact_matches = orders.filter(customer_code.isin(*codes)).select(
        customer_code, "load_number", lit(1).alias("exact")
    )
    near_misses = orders.filter(
        normalized_code.isin(*codes) & (normalized_code != customer_code)
    ).select(normalized_code.alias("customer_code"), lit(1).alias("near"))
    requested_codes = create_string_df(
        orders.sparkSession, ["customer_code"], [(code,) for code in codes]
    )
    return (
        union_all([requested_codes, exact_matches, near_misses])
        .groupBy("customer_code")
        .agg(
            count("exact").alias("order_count"),
            count_distinct("load_number").alias("load_count"),
            count("near").alias("near_miss_count"),
        )
    )


def summarize_code_usage(stop_events: DataFrame) -> DataFrame:
    """Count events per event type and delay reason, with the codes sent to the receiver."""
    event_type = col("event_type")
    reason = reason_code(col("late_arrival_reason_code")).alias("reason_code")
    return stop_events.groupBy(event_type, reason).agg(
        event_code(event_type).alias("event_code"),
        is_mapped(event_type).alias("is_mapped"),
        count_distinct("stop_event_id").alias("event_count"),
    )


def _unpivot_table(table: DataFrame, first_position: int) -> DataFrame:
    """Unpivot to one row per cell. `position` is the column's index among all profiled columns."""
    cell_structs = ", ".join(
        f"struct({position}, {_CELL_TEMPLATES.get(dtype, _TEXT_CELL_TEMPLATE).format(name)})"
        for position, (name, dtype) in enumerate(table.dtypes, first_position)
    )
    return table.selectExpr(
        f"inline(array({cell_structs})) AS (position, text, whole, time)"
    )


def _check_foreign_keys(
    warehouse: Warehouse, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Check foreign keys of the same data type together, sharing one aggregation and one join."""
    parents = list(dict.fromkeys(fk[2:] for fk in foreign_keys))
    parent_values = union_all(
        warehouse[table].selectExpr(
            f"{column} AS value", f"{parent_index} AS parent", "true AS known"
        )
        for parent_index, (table, column) in enumerate(parents)
    ).distinct()
    child_values = union_all(
        warehouse[fk.child_table].selectExpr(
            f"{fk.child_column} AS value",
            f"{parents.index(fk[2:])} AS parent",
            f"{position} AS position",
        )
        for position, fk in enumerate(foreign_keys)
    )
    is_orphan = col("value").isNotNull() & col("known").isNull()
    counts = (
        child_values.groupBy(*child_values.columns)
        .count()
        .join(parent_values, ["value", "parent"], "left")
        .groupBy("position")
        .agg(
            F.sum("count").alias("child_rows"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )
    labels = create_string_df(
        child_values.sparkSession,
        ForeignKey._fields[:2],
        [fk[:2] for fk in foreign_keys],
    )
    return labels.join(counts, "position", "left").drop("position").fillna(0)
