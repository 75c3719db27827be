"""Declared schemas for all input tables. Timestamps are timezone-naive and represent UTC."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulcast.functions.times import to_utc

Columns = Mapping[str, str]

SOURCE_TABLES: dict[str, Columns] = {
    "tracking_updates": {
        "tracking_update_id": "bigint",
        "route_id": "bigint",
        "stop_id": "bigint",
        "current_location_city": "string",
        "current_location_state": "string",
        "current_location_latitude": "double",
        "current_location_longitude": "double",
        "source_created_at_utc": "timestamp_ntz",
        "source_created_at_timezone": "string",
        "trailer_number": "string",
        "is_deleted": "boolean",
        "updated_at_utc": "timestamp_ntz",
    },
    "stop_events": {
        "stop_event_id": "bigint",
        "route_stop_id": "bigint",
        "route_id": "bigint",
        "event_type": "string",
        "late_arrival_reason_code": "string",
        "actual_event_at_utc": "timestamp_ntz",
        "actual_timezone": "string",
        "trailer_numbers": "string",
        "tractor_number": "string",
        "updated_at_utc": "timestamp_ntz",
    },
    "route_stops": {
        "route_stop_id": "bigint",
        "route_id": "bigint",
        "stop_sequence": "int",
        "locality": "string",
        "administrative_area1_code": "string",
    },
    "routes": {
        "route_id": "bigint",
        "load_number": "string",
        "carrier_id": "bigint",
        "carrier_code": "string",
        "carrier_name": "string",
    },
    "freight_orders": {
        "order_id": "bigint",
        "order_number": "string",
        "customer_order_number": "string",
        "load_number": "string",
        "customer_code": "string",
        "customer_name": "string",
    },
    "order_references": {
        "order_reference_id": "bigint",
        "order_id": "bigint",
        "order_number": "string",
        "reference_type": "string",
        "reference_value": "string",
        "edi_qualifier": "string",
        "is_deleted": "boolean",
        "updated_at_utc": "timestamp_ntz",
    },
    "driver_assignments": {
        "driver_assignment_id": "bigint",
        "route_id": "bigint",
        "tractor_identifier": "string",
        "driver1_name": "string",
        "is_deleted": "boolean",
    },
}

DELIVERY_TABLES: dict[str, Columns] = {
    "delivery_ledger": {
        "feed": "string",
        "natural_key": "string",
        "delivery_status": "string",
        "response_code": "int",
        "response_body": "string",
        "sent_at_utc": "timestamp_ntz",
        "failed_at_utc": "timestamp_ntz",
    },
    "delivery_attempts": {
        "feed": "string",
        "natural_key": "string",
        "run_started_utc": "timestamp_ntz",
        "attempt_no": "int",
        "attempted_at_utc": "timestamp_ntz",
        "response_code": "int",
        "response_body": "string",
    },
    "job_logs": {
        "log_id": "bigint",
        "collected_at_utc": "timestamp_ntz",
        "log_line": "string",
    },
    "feed_watermarks": {
        "feed": "string",
        "last_synced_at_utc": "timestamp_ntz",
        "last_run_status": "string",
        "last_run_at_utc": "timestamp_ntz",
    },
    "feed_runs": {
        "run_id": "bigint",
        "feed": "string",
        "run_started_utc": "timestamp_ntz",
    },
}

TABLE_SCHEMAS = SOURCE_TABLES | DELIVERY_TABLES

_INTEGRAL_TYPE_PATTERN = r"tinyint|smallint|int|bigint|decimal\(\d+,0\)"
# Maps each declared type to a regex matching the source types that can be converted to it.
_CONVERTIBLE_TYPES = {
    "timestamp_ntz": "timestamp",
    "int": _INTEGRAL_TYPE_PATTERN,
    "bigint": _INTEGRAL_TYPE_PATTERN,
    "double": rf"{_INTEGRAL_TYPE_PATTERN}|float|decimal\(\d+,\d+\)",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def get_declared_columns(table_name: str, *column_names: str) -> Columns:
    """Return a subset of a table's declared columns, in the given order."""
    return {name: TABLE_SCHEMAS[table_name][name] for name in column_names}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(
    df: DataFrame, table_name: str, convert: bool = False
) -> DataFrame:
    """Validate `df` against the table's schema and select the declared columns.

    With `convert`, timezone-aware timestamps are converted to UTC, integral types (including
    zero-scale decimals) are cast to the declared integer type, and numeric values in double
    columns are cast to the nearest double. Other mismatches and missing columns still raise
    `SchemaMismatch`.
    """
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    mismatched = {
        column: dtype
        for column, dtype in TABLE_SCHEMAS[table_name].items()
        if actual_types.get(column) != dtype
    }
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in mismatched.items()
        if not (
            convert
            and re.fullmatch(
                _CONVERTIBLE_TYPES.get(dtype, dtype), actual_types.get(column, "")
            )
        )
    ]
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")
    casts = {
        column: (
            to_utc(col(column)) if dtype == "timestamp_ntz" else col(column).cast(dtype)
        )
        for column, dtype in mismatched.items()
    }
    return df.select(*TABLE_SCHEMAS[table_name]).withColumns(casts)
