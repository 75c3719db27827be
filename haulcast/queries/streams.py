"""Queries that replay tables through the streaming jobs in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from haulcast.delivery.receivers import ReplayReceiver
from haulcast.feeds import MILESTONE, TRACE, Feed
from haulcast.queries.scenario import (
    CUSTOMERS,
    SETTINGS,
    create_state_from_ledger,
    create_temp_location,
    create_resumed_deployment,
)
from haulcast.sources.schemas import TABLE_SCHEMAS
from haulcast.sources.scratch import Scratch
from haulcast.sources.warehouse import Warehouse
from haulcast.streaming.answers import DeliveryHealth, LedgerStream
from haulcast.streaming.base import StreamJob
from haulcast.streaming.dedup import StreamDeduplicator
from haulcast.streaming.feed import FeedStream
from haulcast.streaming.held_events import HeldEvents
from haulcast.streaming.replay import Replay
from haulcast.streaming.tracking import (
    LatestPositions,
    TrackingSessions,
    UnconfirmedEvents,
)


def stream_trace_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trace feed as a stream and return the queued documents with their outcomes."""
    return _run_feed_stream(spark, data_dir, TRACE)


def stream_milestone_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the milestone feed as a stream and return the queued documents with their outcomes."""
    return _run_feed_stream(spark, data_dir, MILESTONE)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trace documents in the ping stream and count how often each key is emitted."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    job = StreamDeduplicator(TRACE, warehouse, SETTINGS, create_temp_location(spark))
    with Scratch(spark) as scratch:
        replay = Replay(warehouse, [TRACE.source_table], scratch)
        replay.run(job.writer(*replay.streams()), job.filter_writer())
    return (
        job.passed()
        .groupBy("natural_key")
        .agg(
            F.min("ship_id").alias("ship_id"),
            F.min("event_time").alias("event_time"),
            count("*").alias("times_passed"),
        )
    )


def stream_held_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer stop events until their order's Ship ID arrives; return held and released events."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    job = HeldEvents(warehouse, CUSTOMERS, create_temp_location(spark))
    _replay_tables(job, warehouse, "stop_events", "order_references")
    return job.pairs().drop("released_in_batch")


def stream_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivery attempts into a copy of the ledger and return the merged result."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    state = create_state_from_ledger(spark, warehouse)
    _replay_tables(LedgerStream(state), warehouse, "delivery_attempts")
    return (
        state.ledger.read()
        .select(*TABLE_SCHEMAS["delivery_ledger"])
        .drop("response_body")
    )


def stream_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses over one-hour sliding windows and flag low acceptance rates."""
    job = DeliveryHealth(create_temp_location(spark))
    _replay_tables(job, Warehouse.from_folder(spark, data_dir), "delivery_attempts")
    return job.windows.read()


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's latest position after replaying the ping stream."""
    job = LatestPositions(create_temp_location(spark))
    _replay_tables(job, Warehouse.from_folder(spark, data_dir), "tracking_updates")
    return job.positions.read()


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's continuous tracking sessions after replaying the ping stream."""
    job = TrackingSessions(create_temp_location(spark))
    _replay_tables(job, Warehouse.from_folder(spark, data_dir), "tracking_updates")
    return job.sessions()


def stream_unconfirmed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop events with no matching ping after replaying both streams."""
    job = UnconfirmedEvents(create_temp_location(spark))
    _replay_tables(
        job, Warehouse.from_folder(spark, data_dir), "stop_events", "tracking_updates"
    )
    return job.events.read()


def _run_feed_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    deployment = create_resumed_deployment(spark, data_dir, dated=True)
    receiver = ReplayReceiver(deployment.warehouse["delivery_attempts"], any_run=True)
    job = FeedStream(feed, deployment._replace(receiver=receiver))
    _replay_tables(job, deployment.warehouse, feed.source_table)
    return job.queued_documents()


def _replay_tables(job: StreamJob, warehouse: Warehouse, *table_names: str) -> None:
    with Scratch(job.spark) as scratch:
        replay = Replay(warehouse, list(table_names), scratch)
        replay.run(job.writer(*replay.streams()))
