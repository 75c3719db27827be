"""Audits for documents that are silently skipped, missed, merged or incomplete."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    lit,
    size,
    when,
)

from haulcast.feeds import MILESTONE, TRACE, Feed
from haulcast.functions.times import timestamp_ntz_literal
from haulcast.operators.documents import document_key, get_valid_rows
from haulcast.operators.filters import filter_not_null
from haulcast.operators.joins import join_skewed
from haulcast.operators.ledger import terminal_time, filter_not_in_ledger, join_ledger
from haulcast.operators.ordered import join_as_of
from haulcast.operators.references import get_ship_id_updates
from haulcast.operators.watermarks import Cursor


def find_recorded_duplicates(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find documents that a replay would skip as duplicates, with their prior delivery outcome."""
    return join_ledger(documents, ledger).select(
        "feed",
        "natural_key",
        "ship_id",
        "event_time",
        col("copies").alias("rows_skipped"),
        col("delivery_status").alias("prior_status"),
        "response_code",
        terminal_time().alias("recorded_at_utc"),
    )


def find_missed_documents(
    documents: DataFrame, ledger: DataFrame, cursor: Cursor, overlap: timedelta
) -> DataFrame:
    """Find documents not in the ledger that precede the feed's next window, with a miss reason."""
    updated_at = col("last_updated_utc")
    miss_reason = (
        when(updated_at.isNull(), "no_update_time")
        .when(
            updated_at <= timestamp_ntz_literal(cursor.watermark) - overlap,
            "behind_watermark",
        )
        .otherwise("beyond_lookback")
    )
    before_window = documents.filter(
        updated_at.isNull() | (updated_at <= timestamp_ntz_literal(cursor.window.opens))
    )
    return filter_not_in_ledger(before_window, ledger).select(
        "feed",
        "natural_key",
        "ship_id",
        "event_time",
        updated_at,
        miss_reason.alias("miss_reason"),
    )


def find_key_collisions(feed: Feed, extract_rows: DataFrame) -> DataFrame:
    """Find natural keys shared by extract rows with different payloads. Only one payload is sent."""
    input_columns = [
        "natural_key",
        "source_id",
        "order_id",
        "ship_id",
        *feed.payload_columns,
    ]
    variants = get_valid_rows(feed, extract_rows).select(*input_columns).distinct()
    duplicate_keys = variants.groupBy("natural_key").count().filter("count > 1")
    payloads = feed.with_payload(
        join_skewed(variants, duplicate_keys, "natural_key", "left_semi")
    )
    return (
        payloads.groupBy("natural_key")
        .agg(
            count_distinct("payload").alias("payload_variants"),
            count_distinct("source_id").alias("source_rows"),
            count_distinct("order_id").alias("order_count"),
            F.min("source_id").alias("first_source_id"),
        )
        .filter("payload_variants > 1")
        .select(lit(feed.name).alias("feed"), "*")
    )


def find_schema_violations(feed: Feed, documents: DataFrame) -> DataFrame:
    """Find documents that violate the receiver's published schema and list the failed checks."""
    checks = sorted(_CHECKS_BY_FEED[feed.name](col("payload")).items())
    violations = array_compact(
        array(*(when(is_violated, name) for name, is_violated in checks))
    )
    check_results = documents.select(
        "feed", "natural_key", "ship_id", violations.alias("violations")
    )
    return check_results.filter(size("violations") > 0)


def find_drifted_keys(milestone_rows: DataFrame, references: DataFrame) -> DataFrame:
    """Find events whose order's Ship ID changed after ingestion, with the old and current keys."""
    ship_id_updates = get_ship_id_updates(references)
    changed_orders = (
        ship_id_updates.groupBy("order_id")
        .agg((F.min("ship_id") != F.max("ship_id")).alias("renamed"))
        .filter("renamed")
    )
    events = filter_not_null(milestone_rows, "ship_id", "updated_at_utc").select(
        "stop_event_id",
        "order_id",
        "ship_id",
        "event_type",
        MILESTONE.event_time,
        "updated_at_utc",
    )
    events_as_of = join_as_of(
        join_skewed(events, changed_orders, "order_id", "left_semi").distinct(),
        join_skewed(ship_id_updates, changed_orders, "order_id", "left_semi"),
        key="order_id",
        time="updated_at_utc",
        row_id=["stop_event_id"],
        into="landed_under",
    )
    natural_key = document_key(MILESTONE)
    return (
        events_as_of.filter("landed_under.ship_id <> ship_id")
        .withColumns({"ship_id_now": col("ship_id"), "key_now": natural_key})
        .withColumn("ship_id", col("landed_under.ship_id"))
        .select(
            "stop_event_id",
            "order_id",
            col("ship_id").alias("ship_id_then"),
            "ship_id_now",
            natural_key.alias("key_then"),
            "key_now",
        )
    )


def _trace_checks(payload: Column) -> dict[str, Column]:
    trace = payload["traces"][0]
    return {
        "missing_city": payload["eventCity"].isNull(),
        "missing_state": payload["eventState"].isNull(),
        "bad_state": ~payload["eventState"].rlike(r"\A[A-Za-z]{2}\z"),
        "missing_resource": trace["resourceId"].isNull(),
        "missing_sequence": trace["stopsequenceNumber"].isNull(),
    }


def _milestone_checks(payload: Column) -> dict[str, Column]:
    return {"missing_sequence": payload["stopsequenceNumber"].isNull()}


_CHECKS_BY_FEED = {TRACE.name: _trace_checks, MILESTONE.name: _milestone_checks}
