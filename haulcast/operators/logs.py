"""Parse JSON job logs into typed rows and derive run summaries and document outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    max_by,
    schema_of_variant,
    struct,
    when,
)

from haulcast.functions.json_text import parse_json_object
from haulcast.functions.responses import REJECTED, SENT
from haulcast.functions.times import parse_iso
from haulcast.operators.filters import filter_not_null
from haulcast.operators.outcomes import status_to_outcome, summarize_outcomes
from haulcast.sources.state import RUN_KEY

# Maps each parsed column to its source JSON field and data type.
_LOG_FIELDS = {
    "feed": ("feed", "string"),
    "run_started_utc": ("run_started", "timestamp_ntz"),
    "logged_at_utc": ("timestamp", "timestamp_ntz"),
    "event_name": ("event", "string"),
    "log_level": ("level", "string"),
    "natural_key": ("natural_key", "string"),
    "delivery_status": ("status", "string"),
    "response_code": ("response_code", "int"),
    "attempts": ("attempts", "int"),
}
PARSED_COLUMNS = {column: dtype for column, (_, dtype) in _LOG_FIELDS.items()}

RESPONSE_EVENT = "receiver_response"


def parse_logs(logs: DataFrame) -> DataFrame:
    """Parse and deduplicate log lines, adding `is_malformed` and the PARSED_COLUMNS.

    Only malformed lines keep their `log_line`. Fields are cast individually, so an invalid value
    nulls only its own column. String fields are read as VARIANT, because Spark would otherwise
    return an object or array as its JSON string.
    """
    schema = ", ".join(
        f"{field} {'VARIANT' if dtype == 'string' else 'STRING'}"
        for field, dtype in _LOG_FIELDS.values()
    )
    line = col("line")
    typed_columns = {
        column: _cast_field(line[field], dtype)
        for column, (field, dtype) in _LOG_FIELDS.items()
    }
    # Explode a single-element array to block predicate pushdown, which would re-parse the JSON.
    parsed = explode(array(parse_json_object(col("log_line"), schema)))
    return (
        logs.withColumn("line", parsed)
        .select(
            "log_id",
            "collected_at_utc",
            line.isNull().alias("is_malformed"),
            when(line.isNull(), col("log_line")).alias("log_line"),
            *(value.alias(column) for column, value in typed_columns.items()),
        )
        .distinct()
    )


def _cast_field(field: Column, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return parse_iso(field)
    if dtype == "string":
        field = when(~schema_of_variant(field).rlike("^(OBJECT|ARRAY)"), field)
    return field.try_cast(dtype)


def summarize_logged_runs(parsed_logs: DataFrame) -> DataFrame:
    """Compute each run's status and counters from the one outcome logged per extracted row."""
    event = col("event_name")
    outcome = (
        when(event == RESPONSE_EVENT, status_to_outcome(col("delivery_status")))
        .when(event == "row_skipped_dedup", "dedup")
        .when(event == "row_skipped_invalid", "invalid")
        .when(event == "row_failed_unexpected", "dlq")
    )
    deltas = parsed_logs.select(
        *RUN_KEY, outcome.alias("outcome"), lit(1).alias("row_count")
    )
    return summarize_outcomes(filter_not_null(deltas, *RUN_KEY, "outcome"), *RUN_KEY)


def get_logged_outcomes(parsed_logs: DataFrame) -> DataFrame:
    """Return each document's latest terminal status and the first and last time one was logged."""
    is_terminal = (col("event_name") == RESPONSE_EVENT) & col("delivery_status").isin(
        SENT, REJECTED
    )
    return (
        filter_not_null(parsed_logs, "feed", "natural_key", "logged_at_utc")
        .filter(is_terminal)
        .groupBy("natural_key", "feed")
        .agg(
            max_by("delivery_status", struct("logged_at_utc", "log_id")).alias(
                "log_status"
            ),
            F.min("logged_at_utc").alias("first_logged_utc"),
            F.max("logged_at_utc").alias("last_logged_utc"),
        )
    )
