"""Shared scenario for the built-in queries: a deployment with two stalled feeds about to resume."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulcast.concurrency import run_concurrently
from haulcast.delivery.receivers import ReplayReceiver
from haulcast.feeds import FEEDS, Feed
from haulcast.operators.joins import union_all
from haulcast.operators.watermarks import Cursor, read_cursor
from haulcast.plans.dispatch import Deployment
from haulcast.plans.ledger_merge import with_event_days
from haulcast.settings import Settings, parse_customer_codes
from haulcast.sources.files import Location
from haulcast.sources.scratch import Scratch
from haulcast.sources.state import FeedState
from haulcast.sources.warehouse import Warehouse

CUSTOMER_SETTING = " ALVOQ,BRUNTIX,, CEVARO"
CUSTOMERS = parse_customer_codes(CUSTOMER_SETTING)
SETTINGS = Settings(CUSTOMERS)
RESUME_AT = datetime(2026, 3, 10)


def create_temp_location(spark: SparkSession) -> Location:
    """Create an empty temporary directory that lasts for the lifetime of the application."""
    return Scratch(spark).folder


def get_next_cursor(warehouse: Warehouse, feed: Feed) -> Cursor:
    """Return the feed's watermark from the warehouse and the window for its run at RESUME_AT."""
    return read_cursor(warehouse["feed_watermarks"], feed.name, RESUME_AT, SETTINGS)


def create_state_from_ledger(spark: SparkSession, warehouse: Warehouse) -> FeedState:
    """Create a feed state seeded with a copy of the warehouse's delivery ledger."""
    state = FeedState(create_temp_location(spark))
    state.take_over(warehouse["delivery_ledger"])
    return state


def create_resumed_deployment(
    spark: SparkSession, data_dir: str, dated: bool = False
) -> Deployment:
    """Create a deployment from copies of the input ledger and watermarks, using recorded responses.

    If `dated` is true, the ledger copy is partitioned by event day. This costs one scan of the
    history but lets later runs skip most of the ledger, so use it when running more than once.
    """
    warehouse = Warehouse.from_folder(spark, data_dir)
    state = FeedState(create_temp_location(spark))
    ledger = warehouse["delivery_ledger"]
    if dated:
        ledger = with_event_days(ledger, warehouse, CUSTOMERS)
    state.take_over(ledger, warehouse["feed_watermarks"])
    return Deployment(
        warehouse, state, ReplayReceiver(warehouse["delivery_attempts"]), SETTINGS
    )


def union_feed_results(
    spark: SparkSession, process_feed: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Run `process_feed` concurrently for the trace and milestone feeds and union the results."""
    return union_all(
        run_concurrently(
            spark, *(partial(process_feed, feed) for feed in FEEDS.values())
        )
    )
