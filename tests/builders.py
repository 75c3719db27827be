"""Builders for small synthetic tables. Rows use default values unless a test overrides them."""

import hashlib
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulcast.settings import Settings
from haulcast.sources.schemas import TABLE_SCHEMAS, to_ddl
from haulcast.sources.warehouse import Warehouse

NOW = datetime(2026, 4, 2, 12)
CUSTOMERS = ("ACME",)
SETTINGS = Settings(CUSTOMERS, diagnostics=False)

_DEFAULT_ROW_VALUES = {
    "tracking_updates": {
        "route_id": 1,
        "stop_id": 1,
        "current_location_city": "Springfield",
        "current_location_state": "IL",
        "current_location_latitude": 39.8,
        "current_location_longitude": -89.65,
        "source_created_at_utc": NOW,
        "source_created_at_timezone": "America/Chicago",
        "trailer_number": "T1",
        "is_deleted": False,
        "updated_at_utc": NOW,
    },
    "stop_events": {
        "route_stop_id": 1,
        "route_id": 1,
        "event_type": "Driver Arrival",
        "actual_event_at_utc": NOW,
        "actual_timezone": "America/Chicago",
        "updated_at_utc": NOW,
    },
    "route_stops": {
        "route_id": 1,
        "stop_sequence": 1,
        "locality": "Springfield",
        "administrative_area1_code": "IL",
    },
    "routes": {"load_number": "L1", "carrier_id": 1},
    "freight_orders": {"load_number": "L1", "customer_code": "ACME"},
    "order_references": {
        "order_id": 1,
        "reference_type": "Ship ID",
        "reference_value": "S1",
        "is_deleted": False,
        "updated_at_utc": NOW - timedelta(days=1),
    },
    "driver_assignments": {"route_id": 1, "is_deleted": False},
    "delivery_ledger": {"feed": "trace", "delivery_status": "sent", "sent_at_utc": NOW},
    "delivery_attempts": {
        "feed": "trace",
        "natural_key": "k",
        "run_started_utc": NOW,
        "attempt_no": 1,
        "attempted_at_utc": NOW,
        "response_code": 200,
    },
    "job_logs": {"collected_at_utc": NOW},
    "feed_watermarks": {
        "feed": "trace",
        "last_run_status": "success",
        "last_run_at_utc": NOW,
    },
    "feed_runs": {"feed": "trace"},
}
_SINGLE_SHIPMENT_ROWS = dict.fromkeys(
    ("routes", "route_stops", "freight_orders", "order_references"), [{}]
)


def at(minutes: float) -> datetime:
    """Return `NOW` offset by the given number of minutes."""
    return NOW + timedelta(minutes=minutes)


def hash_key(*parts: str) -> str:
    return hashlib.sha256("|".join(parts).encode()).hexdigest()


def trace_key(subject: str = "T1", time: datetime = NOW) -> str:
    return hash_key("trace", "S1", subject, time.isoformat())


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def table(
    spark: SparkSession, name: str, row_overrides: Sequence[Mapping]
) -> DataFrame:
    """Build a table in `TABLE_SCHEMAS` from per-row overrides. IDs default to 1, 2, 3, etc."""
    schema = TABLE_SCHEMAS[name]
    id_column = next(iter(schema))
    assert all(set(overrides) <= set(schema) for overrides in row_overrides)
    rows = [
        {id_column: n} | _DEFAULT_ROW_VALUES[name] | dict(overrides)
        for n, overrides in enumerate(row_overrides, 1)
    ]
    return create_df(
        spark, to_ddl(schema), [[row.get(column) for column in schema] for row in rows]
    )


def warehouse(spark: SparkSession, **tables: Sequence[Mapping]) -> Warehouse:
    """Build a warehouse from `tables`, defaulting to one route, stop and order with Ship ID S1."""
    rows_by_table = _SINGLE_SHIPMENT_ROWS | tables
    return Warehouse(lambda name: table(spark, name, rows_by_table.get(name, [])))


class StubReceiver:
    """Records the keys it receives and responds with their status code in `codes` (default 200)."""

    portion: int | None = None

    def __init__(self, codes: Mapping[str, int | None] | None = None) -> None:
        self.codes = dict(codes or {})
        self.received: list[str] = []

    def answer(
        self, documents_df: DataFrame, feed: str, run_started: datetime
    ) -> DataFrame:
        keys = sorted(row.natural_key for row in documents_df.collect())
        self.received += keys
        run_fields = {"feed": feed, "run_started_utc": run_started}
        attempts = [
            run_fields | {"natural_key": k, "response_code": self.codes.get(k, 200)}
            for k in keys
        ]
        return table(documents_df.sparkSession, "delivery_attempts", attempts)
