"""Jobs that write documents to an outbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, when

from haulcast.feeds import TRACE, Feed
from haulcast.feeds.assignment import AssignmentFeed
from haulcast.operators.documents import with_natural_key
from haulcast.plans import bundling, catch_up, dispatch
from haulcast.queries.scenario import (
    CUSTOMERS,
    RESUME_AT,
    union_feed_results,
    create_state_from_ledger,
    create_temp_location,
    get_next_cursor,
)
from haulcast.sources.outbox import OverwriteOutbox
from haulcast.sources.scratch import Scratch
from haulcast.sources.state import FeedState, format_run_label
from haulcast.sources.warehouse import Warehouse

_TIME_FIELD_DDL = "time STRUCT<dateTime STRING>"
_PAYLOAD_SUMMARY_DDL = f"loadNumber STRING, eventCity STRING, {_TIME_FIELD_DDL}, traces ARRAY<STRUCT<{_TIME_FIELD_DDL}>>"


def outbox_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pending documents for both feeds' next runs as JSON files and read them back."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    outbox = OverwriteOutbox(create_temp_location(spark))

    def write_feed(feed: Feed) -> DataFrame:
        extract_df = feed.extract(
            warehouse, CUSTOMERS, get_next_cursor(warehouse, feed).window
        )
        return catch_up.write_pending(
            feed, extract_df, warehouse["delivery_ledger"], outbox, RESUME_AT
        )

    outbox_df = union_feed_results(spark, write_feed).withColumn(
        "payload", from_json("payload_json", _PAYLOAD_SUMMARY_DDL)
    )
    return outbox_df.selectExpr(
        "feed",
        "natural_key",
        "endpoint",
        "payload.loadNumber AS load_number",
        "coalesce(payload.time, payload.traces[0].time).dateTime AS date_time",
        "payload.eventCity AS event_city",
        "payload_json",
    )


def feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue all undelivered documents from the full history and return a daily summary."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    state = FeedState(create_temp_location(spark))

    def backfill_feed(feed: Feed) -> DataFrame:
        extract_df = feed.extract(warehouse, CUSTOMERS)
        return catch_up.backfill(feed, extract_df, warehouse["delivery_ledger"], state)

    return union_feed_results(spark, backfill_feed)


def late_reference_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue documents that were dropped because of a late-arriving Ship ID."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    state = FeedState(create_temp_location(spark))
    references = warehouse["order_references"]
    ledger = warehouse["delivery_ledger"]

    def recover_feed(feed: Feed) -> DataFrame:
        extract_df = feed.extract(warehouse, CUSTOMERS)
        return catch_up.recover_late_references(
            feed, extract_df, references, ledger, state, RESUME_AT
        )

    return union_feed_results(spark, recover_feed).select(
        "feed",
        "natural_key",
        "order_id",
        "ship_id",
        "first_ship_id_at",
        "waited_seconds",
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild rejected documents from the current source data and requeue them."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    state = create_state_from_ledger(spark, warehouse)

    def redrive_feed(feed: Feed) -> DataFrame:
        return catch_up.redrive_rejected(
            feed, feed.extract(warehouse, CUSTOMERS), state, RESUME_AT
        )

    return union_feed_results(spark, redrive_feed)


def trace_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each shipment's undelivered pings in batches of up to 100 traces per document."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    extract_df = TRACE.extract(warehouse, CUSTOMERS)
    ledger = warehouse["delivery_ledger"]
    batches = bundling.queue_trace_batches(
        extract_df, ledger, create_temp_location(spark), RESUME_AT
    )
    return batches.select(*bundling.BATCH_COLUMNS)


def custom_feed_plugin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a custom crew assignment feed via the shared pipeline and return each row's outcome."""
    feed = AssignmentFeed()
    warehouse = Warehouse.from_folder(spark, data_dir)
    extract_df = feed.extract(warehouse, CUSTOMERS)
    state = create_state_from_ledger(spark, warehouse)
    queued = dispatch.queue(
        feed, extract_df, state, format_run_label(RESUME_AT), Scratch(spark)
    )
    outcome = (
        when(col("natural_key").isNull(), "invalid")
        .when(col("payload_json").isNull(), "dedup")
        .otherwise("queued")
    )
    return (
        with_natural_key(feed, extract_df)
        .select("source_id", "natural_key")
        .distinct()
        .join(queued.documents.select("source_id", "payload_json"), "source_id", "left")
        .select("source_id", "natural_key", outcome.alias("outcome"), "payload_json")
        .withColumnRenamed("source_id", feed.source_id)
    )
