"""Delivery reports: receiver responses, latency, and reconciliation of ledger, attempts and logs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    forall,
    inline_outer,
    when,
)

from haulcast.functions.json_text import parse_json_object
from haulcast.functions.responses import REJECTED, SENT, delivery_status, is_accepted
from haulcast.functions.times import seconds_between, utc_date
from haulcast.operators.attempts import deduplicate_attempts
from haulcast.operators.filters import filter_not_null
from haulcast.operators.ledger import terminal_time, join_ledger
from haulcast.operators.logs import get_logged_outcomes
from haulcast.operators.quantiles import compute_exact_percentiles
from haulcast.sources.scratch import materialize
from haulcast.sources.state import LEDGER_KEY

# Each feed's schedule interval, which is also its latency target.
CADENCE = {"trace": timedelta(minutes=15), "milestone": timedelta(hours=1)}


def count_responses_by_code(attempts: DataFrame) -> DataFrame:
    """Count attempts, retries and documents per feed, day and response code."""
    attempt_day = utc_date(col("attempted_at_utc")).alias("attempt_day")
    return (
        deduplicate_attempts(attempts)
        .groupBy("feed", attempt_day, "response_code")
        .agg(
            delivery_status(col("response_code")).alias("response_class"),
            count("*").alias("attempt_count"),
            count_if(col("attempt_no") > 1).alias("retry_count"),
            count_distinct("natural_key").alias("document_count"),
        )
    )


def find_duplicate_deliveries(attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find documents accepted more than once. A 'sent' ledger entry counts as a prior acceptance."""
    acceptances = (
        deduplicate_attempts(attempts.filter(is_accepted(col("response_code"))))
        .groupBy(*LEDGER_KEY)
        .agg(
            count("*").alias("accepted"),
            count_distinct("run_started_utc").alias("run_count"),
            F.min("attempted_at_utc").alias("first_attempt_utc"),
            F.max("attempted_at_utc").alias("last_attempt_utc"),
        )
    )
    in_ledger = col("delivery_status").isNotNull()
    return (
        join_ledger(acceptances, ledger.filter(col("delivery_status") == SENT), "left")
        .select(
            "feed",
            "natural_key",
            (col("accepted") + in_ledger.cast("long")).alias("acceptances"),
            in_ledger.alias("in_ledger"),
            "run_count",
            "first_attempt_utc",
            "last_attempt_utc",
        )
        .filter("acceptances > 1")
    )


def reconcile_logs_with_ledger(log_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return documents whose status differs between the parsed logs and the ledger."""
    logged_outcomes = materialize(get_logged_outcomes(log_lines))
    log_start = logged_outcomes.agg(F.min("first_logged_utc")).scalar()
    log_end = logged_outcomes.agg(F.max("last_logged_utc")).scalar()
    log_status = col("log_status")
    ledger_status = col("delivery_status")
    finding = (
        when(ledger_status.isNull(), "not_in_ledger")
        .when(log_status != ledger_status, "status_differs")
        .when(
            log_status.isNull() & terminal_time().between(log_start, log_end),
            "not_in_logs",
        )
    )
    comparison = join_ledger(logged_outcomes, ledger, "full").select(
        "feed",
        "natural_key",
        finding.alias("finding"),
        log_status,
        ledger_status.alias("ledger_status"),
    )
    return filter_not_null(comparison, "finding")


def group_rejections_by_error(ledger: DataFrame) -> DataFrame:
    """Group rejected ledger entries by the errors in their response bodies.

    Bodies without a valid error list get a null error code and field.
    """
    body = parse_json_object(
        col("response_body"), "errors ARRAY<STRUCT<code STRING, field STRING>>"
    )
    errors = col("errors")
    valid_errors = when(
        forall(errors, lambda error: error.isNotNull()), array_distinct(errors)
    )
    return (
        ledger.filter(col("delivery_status") == REJECTED)
        .withColumn("errors", body["errors"])
        .select("*", inline_outer(valid_errors).alias("error_code", "error_field"))
        .groupBy("feed", "response_code", "error_code", "error_field")
        .agg(
            count("*").alias("entry_count"),
            F.min("failed_at_utc").alias("first_failed_utc"),
            F.max("failed_at_utc").alias("last_failed_utc"),
        )
    )


def compute_latencies(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the event-to-delivery latency in seconds for each sent document.

    `documents` must include a `customer_code` column.
    """
    sent_entries = filter_not_null(ledger, "sent_at_utc").filter(
        col("delivery_status") == SENT
    )
    return join_ledger(documents, sent_entries).select(
        "feed",
        "customer_code",
        utc_date(col("sent_at_utc")).alias("sent_day"),
        seconds_between(col("event_time"), col("sent_at_utc")).alias("seconds"),
    )


def compute_latency_percentiles(latencies: DataFrame) -> DataFrame:
    """Compute exact percentiles of the `compute_latencies` output per feed, customer and day."""
    group_keys = ["feed", "customer_code", "sent_day"]
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    cadence_seconds = coalesce(
        *(
            when(col("feed") == feed, interval.total_seconds())
            for feed, interval in CADENCE.items()
        )
    )
    within_cadence_count = when(
        col("seconds") <= cadence_seconds, col("frequency")
    ).otherwise(0)
    return compute_exact_percentiles(
        latencies,
        group_keys,
        "seconds",
        percentiles,
        F.sum("frequency").alias("documents"),
        F.sum(within_cadence_count).alias("within_cadence"),
    ).select(*group_keys, "documents", *percentiles, "within_cadence")
