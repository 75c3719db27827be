"""End-to-end runs of the scheduled jobs, including their persisted state."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from haulcast import cli
from haulcast.delivery.receivers import ReplayReceiver
from haulcast.feeds import MILESTONE, TRACE, Feed
from haulcast.functions.times import timestamp_ntz_literal
from haulcast.operators.joins import join_skewed, union_all
from haulcast.operators.ledger import terminal_time
from haulcast.operators.outcomes import count_outcomes_per_key
from haulcast.plans.cleanup import clean_ledger, vacuum_ledger
from haulcast.plans.dispatch import Deployment
from haulcast.plans.feed_run import FeedRun, run_feed
from haulcast.plans.ledger_merge import merge_attempts
from haulcast.queries.scenario import (
    CUSTOMER_SETTING,
    RESUME_AT,
    SETTINGS,
    union_feed_results,
    create_state_from_ledger,
    create_temp_location,
    create_resumed_deployment,
)
from haulcast.sources.schemas import TABLE_SCHEMAS
from haulcast.sources.scratch import Scratch
from haulcast.sources.state import RUN_COUNT_COLUMNS, RUN_KEY, FeedState
from haulcast.sources.warehouse import Warehouse

CLEANUP_AT = datetime(2026, 4, 1)


def trace_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trace feed once and count rows by key and outcome."""
    return _run_feed_once(spark, data_dir, TRACE)


def milestone_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the milestone feed once and count rows by key and outcome."""
    return _run_feed_once(spark, data_dir, MILESTONE)


def row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both feeds once and return the outcome of every extracted row."""
    settings = replace(SETTINGS, row_outcomes=True)
    deployment = create_resumed_deployment(spark, data_dir)._replace(settings=settings)

    def run_and_read_outcomes(feed: Feed) -> DataFrame:
        run_feed(feed, deployment, RESUME_AT)
        return deployment.state.row_outcomes(feed.name, RESUME_AT).read()

    return union_feed_results(spark, run_and_read_outcomes)


def first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both feeds from a cold start, with no existing ledger or watermark."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    state = FeedState(create_temp_location(spark))
    receiver = ReplayReceiver(warehouse["delivery_attempts"])

    def run_and_summarize(feed: Feed) -> DataFrame:
        run_feed(feed, Deployment(warehouse, state, receiver, SETTINGS), RESUME_AT)
        return _filter_by_feed(state.runs.read(), feed).select(
            "feed",
            "cursor_start",
            *RUN_COUNT_COLUMNS,
            _filter_by_feed(state.ledger.read(), feed)
            .groupBy()
            .count()
            .scalar()
            .alias("ledger_rows"),
            _read_stored_watermark(state, feed),
        )

    return union_feed_results(spark, run_and_summarize)


def trace_replay_after_stall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trace feed three times; a transient failure stalls the watermark until a retry succeeds."""
    deployment = create_resumed_deployment(spark, data_dir, dated=True)
    for minutes in (0, 15, 30):
        run_feed(TRACE, deployment, RESUME_AT + timedelta(minutes=minutes))
    summaries = deployment.state.runs.read()
    return summaries.select(
        "run_started_utc", "cursor_start", *RUN_COUNT_COLUMNS, "watermark_after"
    )


def milestone_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute five hourly runs with overlapping windows and report which recorded each new key."""
    deployment = create_resumed_deployment(spark, data_dir, dated=True)
    for hours in range(5):
        run_feed(MILESTONE, deployment, RESUME_AT + timedelta(hours=hours))
    state = deployment.state
    delivery_counts = state.outbox.read(MILESTONE.name).groupBy("natural_key").count()
    return (
        join_skewed(state.ledger.read(), state.runs.read(), RUN_KEY)
        .join(delivery_counts, "natural_key")
        .select(
            "natural_key",
            "run_started_utc",
            "cursor_start",
            "delivery_status",
            "response_code",
            col("count").alias("runs_delivered"),
        )
    )


def milestone_crash_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crashes after the outbox and ledger writes, then rerun and return the ledger."""
    deployment = create_resumed_deployment(spark, data_dir)
    with Scratch(spark) as scratch:
        FeedRun(MILESTONE, deployment, RESUME_AT, scratch).queue()
    with Scratch(spark) as scratch:
        second_run = FeedRun(MILESTONE, deployment, RESUME_AT, scratch)
        second_run.deliver(second_run.queue())
    run_feed(MILESTONE, deployment, RESUME_AT)
    ledger_entries = _filter_by_feed(deployment.state.ledger.read(), MILESTONE)
    watermark = _read_stored_watermark(deployment.state, MILESTONE)
    return ledger_entries.select(*TABLE_SCHEMAS["delivery_ledger"], watermark).drop(
        "feed"
    )


def ledger_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retention job and report deleted and retained rows per feed."""
    state = create_state_from_ledger(spark, Warehouse.from_folder(spark, data_dir))
    return clean_ledger(state, CLEANUP_AT, SETTINGS.retention)


def ledger_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge attempts into the ledger, purge and vacuum it, and report the keys left in storage."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    state = create_state_from_ledger(spark, warehouse)
    merge_attempts(state, warehouse["delivery_attempts"])
    clean_ledger(state, CLEANUP_AT, SETTINGS.retention)
    vacuum_ledger(state, grace=timedelta(0))
    return (
        state.ledger.stored_rows()
        .groupBy("feed", "natural_key")
        .agg(
            F.max("delivery_status").alias("delivery_status"),
            F.max("response_code").alias("response_code"),
            F.max(terminal_time()).alias("terminal_at_utc"),
            count("*").alias("stored_copies"),
        )
    )


def job_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three jobs through the CLI against shared state and report their stored counts."""
    state = create_resumed_deployment(spark, data_dir).state
    options = {
        "state": state.location.uri,
        "tables": data_dir,
        "receiver": "recorded",
        "customers": CUSTOMER_SETTING,
        "overlap-minutes": 5,
        "lookback-hours": 72,
        "retention-days": 180,
        "now": RESUME_AT.isoformat(),
    }
    reports = []
    for job in ("trace", "milestone", "cleanup"):
        if cli.main(
            [job, *(f"--{name}={value}" for name, value in options.items())], spark
        ):
            raise RuntimeError(f"the {job} job failed; its log line says why")
        if job == "cleanup":
            rows_deleted = zeroifnull(F.sum("rows_deleted")).alias("rows_deleted")
            report = state.cleanups.read().agg(rows_deleted)
        else:
            report = state.runs.read().filter(col("feed") == job)
        ledger_row_count = state.ledger.read().groupBy().count().scalar()
        reports.append(
            report.withColumns({"job": lit(job), "ledger_rows": ledger_row_count})
        )
    return union_all(reports).select(
        "job", *RUN_COUNT_COLUMNS, "rows_deleted", "ledger_rows"
    )


def _run_feed_once(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    run = FeedRun(
        feed, create_resumed_deployment(spark, data_dir), RESUME_AT, Scratch(spark)
    )
    delivery_results = run.deliver(run.queue())
    watermark = run.finish()["watermark_after"]
    return count_outcomes_per_key(delivery_results).withColumn(
        "watermark_after", timestamp_ntz_literal(watermark)
    )


def _read_stored_watermark(state: FeedState, feed: Feed) -> Column:
    watermark = state.watermark_of(feed.name).select("last_synced_at_utc")
    return watermark.scalar().alias("watermark_after")


def _filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    return df.filter(col("feed") == feed.name)
