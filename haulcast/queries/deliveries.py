"""Queries over receiver responses, the ledger and the job logs."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.feeds import Feed
from haulcast.operators.attempts import aggregate_attempts
from haulcast.operators.documents import build_document_index, get_valid_rows
from haulcast.operators.logs import parse_logs
from haulcast.plans.ledger_merge import diff_ledger, merge_attempts
from haulcast.plans.log_load import LogStore
from haulcast.queries.scenario import (
    CUSTOMERS,
    SETTINGS,
    union_feed_results,
    create_state_from_ledger,
    create_temp_location,
)
from haulcast.reports import backlog, deliveries, run_history
from haulcast.sources.warehouse import Warehouse


def attempt_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result per delivery, using its first terminal response within five attempts."""
    return aggregate_attempts(
        Warehouse.from_folder(spark, data_dir)["delivery_attempts"]
    )


def response_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts and documents per feed, day and response code, and classify each code."""
    return deliveries.count_responses_by_code(
        Warehouse.from_folder(spark, data_dir)["delivery_attempts"]
    )


def receiver_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive runs in which most attempts failed transiently."""
    return run_history.find_outages(
        Warehouse.from_folder(spark, data_dir)["delivery_attempts"]
    )


def watermark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's window and watermark, including stalls and the time lost to them."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    runs = warehouse["feed_runs"]
    watermarks = warehouse["feed_watermarks"]
    return run_history.replay_watermarks(
        runs, watermarks, warehouse["delivery_attempts"], SETTINGS
    )


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and age of the document backlog at each scheduled run."""
    warehouse = Warehouse.from_folder(spark, data_dir)

    def extract_keyed_rows(feed: Feed) -> DataFrame:
        valid_df = get_valid_rows(feed, feed.extract(warehouse, CUSTOMERS))
        return valid_df.select("feed", "natural_key", "ship_id", "updated_at_utc")

    ledger = warehouse["delivery_ledger"]
    attempts = warehouse["delivery_attempts"]
    wait_intervals = backlog.compute_wait_intervals(
        union_feed_results(spark, extract_keyed_rows), ledger, attempts
    )
    return backlog.compute_backlog_by_run(
        warehouse["feed_runs"], wait_intervals, SETTINGS.lookback
    )


def double_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that the receiver accepted more than once."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    attempts = warehouse["delivery_attempts"]
    ledger = warehouse["delivery_ledger"]
    return deliveries.find_duplicate_deliveries(attempts, ledger)


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all terminal results into a ledger copy and return each entry with its change kind."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    state = create_state_from_ledger(spark, warehouse)
    before = state.ledger.read()
    merge_attempts(state, warehouse["delivery_attempts"])
    return diff_ledger(before, state.ledger.read())


def dead_letter_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rejected documents by the errors that the receiver returned."""
    return deliveries.group_rejections_by_error(
        Warehouse.from_folder(spark, data_dir)["delivery_ledger"]
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-to-delivery latency percentiles per feed, customer and day."""
    warehouse = Warehouse.from_folder(spark, data_dir)

    def compute_feed_latencies(feed: Feed) -> DataFrame:
        index = build_document_index(
            feed, feed.extract(warehouse, CUSTOMERS), carry=["customer_code"]
        )
        return deliveries.compute_latencies(index, warehouse["delivery_ledger"])

    return deliveries.compute_latency_percentiles(
        union_feed_results(spark, compute_feed_latencies)
    )


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store the raw log lines, quarantine malformed ones, and return all lines."""
    store = LogStore(create_temp_location(spark))
    store.load_lines(Warehouse.from_folder(spark, data_dir)["job_logs"])
    return store.all_lines()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row-level log lines into per-run counters, then store and return them."""
    store = LogStore(create_temp_location(spark))
    store.load_run_metrics(Warehouse.from_folder(spark, data_dir)["job_logs"])
    return store.run_metrics.read()


def ledger_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost ledger writes, mismatched outcomes, and ledger entries missing from the logs."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return deliveries.reconcile_logs_with_ledger(
        parse_logs(warehouse["job_logs"]), warehouse["delivery_ledger"]
    )
