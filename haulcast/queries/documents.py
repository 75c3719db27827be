"""Queries that build and audit documents over the full history, without delivering them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulcast.feeds import MILESTONE, TRACE, Feed
from haulcast.functions.json_text import to_json_string
from haulcast.operators.documents import (
    IDENTITY_COLUMNS,
    build_document_index,
    documents,
    extract_quarantine_entries,
    preview_documents,
    get_valid_rows,
)
from haulcast.operators.filters import TimeWindow
from haulcast.operators.ledger import filter_not_in_ledger, join_ledger
from haulcast.queries.scenario import (
    CUSTOMERS,
    RESUME_AT,
    SETTINGS,
    union_feed_results,
    create_temp_location,
    get_next_cursor,
)
from haulcast.reports import document_audit
from haulcast.sources.state import FeedState
from haulcast.sources.warehouse import Warehouse


def trace_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and nested payload of every valid trace row, before deduplication."""
    return _build_payloads(Warehouse.from_folder(spark, data_dir), TRACE)


def milestone_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and nested payload of every valid milestone row, before deduplication."""
    return _build_payloads(Warehouse.from_folder(spark, data_dir), MILESTONE)


def feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both feeds, deduplicated to one JSON document per key."""
    return _build_json_documents(spark, Warehouse.from_folder(spark, data_dir))


def check_documents_against_ledger(
    warehouse: Warehouse, ledger: DataFrame
) -> DataFrame:
    """Return a warehouse's documents with `in_ledger`, to validate its keys before a cutover."""
    documents_df = _build_json_documents(ledger.sparkSession, warehouse)
    in_ledger = col("delivery_status").isNotNull().alias("in_ledger")
    return join_ledger(documents_df, ledger, "left").select(
        "feed", "natural_key", *IDENTITY_COLUMNS, "copies", in_ledger, "payload_json"
    )


def sample_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each feed's first row of the last day, with its document or validation error."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    window = TimeWindow(RESUME_AT - timedelta(hours=24), RESUME_AT)
    return union_feed_results(
        spark,
        lambda feed: preview_documents(
            feed, feed.extract(warehouse, CUSTOMERS, window)
        ),
    )


def invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine extract rows that fail validation, and return them with the failure reason."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    quarantine = FeedState(create_temp_location(spark)).quarantine
    quarantine.upsert(
        union_feed_results(
            spark,
            lambda feed: extract_quarantine_entries(
                feed, feed.extract(warehouse, CUSTOMERS)
            ),
        )
    )
    return quarantine.read().drop("source_values")


def undelivered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of documents that are not in the ledger, regardless of age."""
    warehouse = Warehouse.from_folder(spark, data_dir)

    def find_undelivered(feed: Feed) -> DataFrame:
        index = build_document_index(feed, feed.extract(warehouse, CUSTOMERS))
        return filter_not_in_ledger(index, warehouse["delivery_ledger"]).select(
            *index.columns
        )

    return union_feed_results(spark, find_undelivered)


def ledger_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that a full replay would skip, with their recorded outcome."""
    warehouse = Warehouse.from_folder(spark, data_dir)

    def find_duplicates(feed: Feed) -> DataFrame:
        index = build_document_index(feed, feed.extract(warehouse, CUSTOMERS))
        return document_audit.find_recorded_duplicates(
            index, warehouse["delivery_ledger"]
        )

    return union_feed_results(spark, find_duplicates)


def missed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undelivered documents that no future run will extract."""
    warehouse = Warehouse.from_folder(spark, data_dir)

    def find_missed(feed: Feed) -> DataFrame:
        cursor = get_next_cursor(warehouse, feed)
        index = build_document_index(feed, feed.extract(warehouse, CUSTOMERS))
        return document_audit.find_missed_documents(
            index, warehouse["delivery_ledger"], cursor, SETTINGS.overlap
        )

    return union_feed_results(spark, find_missed)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys for which deduplication drops documents with different content."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return union_feed_results(
        spark,
        lambda feed: document_audit.find_key_collisions(
            feed, feed.extract(warehouse, CUSTOMERS)
        ),
    )


def payload_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that would be sent despite violating the receiver's schema."""
    warehouse = Warehouse.from_folder(spark, data_dir)

    def find_violations(feed: Feed) -> DataFrame:
        documents_df = documents(feed, feed.extract(warehouse, CUSTOMERS))
        return document_audit.find_schema_violations(feed, documents_df)

    return union_feed_results(spark, find_violations)


def ship_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop events that a replay would resend because their Ship ID has changed."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    extract_df = MILESTONE.extract(warehouse, CUSTOMERS)
    return document_audit.find_drifted_keys(extract_df, warehouse["order_references"])


def _build_json_documents(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    def serialize_documents(feed: Feed) -> DataFrame:
        payload = to_json_string(col("payload")).alias("payload_json")
        return documents(feed, feed.extract(warehouse, CUSTOMERS)).select(
            "feed",
            "natural_key",
            *IDENTITY_COLUMNS,
            "copies",
            "last_updated_utc",
            payload
        )

    return union_feed_results(spark, serialize_documents)


def _build_payloads(warehouse: Warehouse, feed: Feed) -> DataFrame:
    payloads_df = feed.with_payload(
        get_valid_rows(feed, feed.extract(warehouse, CUSTOMERS))
    )
    return payloads_df.select(
        feed.source_id,
        "order_id",
        *feed.tie_breakers,
        "updated_at_utc",
        "natural_key",
        "payload"
    )
