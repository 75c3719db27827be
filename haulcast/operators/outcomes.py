"""Assign and summarize outcomes for a run's extracted rows. Each row has exactly one outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    sequence,
    struct,
    substring,
    when,
    zeroifnull,
)

from haulcast.feeds.base import Feed
from haulcast.functions.responses import REJECTED, SENT, TRANSIENT
from haulcast.operators.documents import build_document_index, with_natural_key
from haulcast.operators.joins import join_skewed

# Response bodies in row outcomes are truncated to this many characters.
MAX_ROW_BODY_LENGTH = 2_000

# Maps each outcome to its counter column in the run summary.
OUTCOME_COUNTERS = {
    "sent": "rows_sent",
    "dedup": "rows_skipped_dedup",
    "dlq": "rows_dlq",
    "invalid": "rows_skipped_invalid",
    "transient": "rows_transient_failed",
}


def status_to_outcome(delivery_status: Column) -> Column:
    """Map a delivery status to a row outcome, or null if the status is unknown."""
    return (
        when(delivery_status == SENT, "sent")
        .when(delivery_status == REJECTED, "dlq")
        .when(delivery_status == TRANSIENT, "transient")
    )


def build_outcome_deltas(classified: DataFrame, results: DataFrame) -> DataFrame:
    """Build signed `row_count` deltas to be summed by `natural_key` and `outcome`.

    Every valid row is first counted as a duplicate. Each delivery then subtracts one duplicate
    for its key and adds one to its actual outcome. This avoids joining rows to results.
    """
    initial_counts = classified.select(
        "natural_key",
        when(col("natural_key").isNull(), "invalid")
        .otherwise("dedup")
        .alias("outcome"),
        col("copies").alias("row_count"),
    )
    adjustments = create_map(
        status_to_outcome(col("delivery_status")), lit(1), lit("dedup"), lit(-1)
    )
    delivery_deltas = results.select(
        "natural_key", explode(adjustments).alias("outcome", "row_count")
    )
    return initial_counts.unionByName(delivery_deltas)


def count_outcomes_per_key(deltas: DataFrame) -> DataFrame:
    """Sum the deltas by key and outcome, keeping only positive row counts."""
    return (
        deltas.groupBy("natural_key", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
        .filter("row_count > 0")
    )


def assign_row_outcomes(feed: Feed, df: DataFrame, results: DataFrame) -> DataFrame:
    """Return each extracted row with its `outcome`, skip `reason` and delivery response.

    The first row for each key is the one that was delivered. Duplicate rows are collapsed to a
    count and exploded again at the end, so one can be selected without sorting within the key.
    """
    id_cols = ["source_id", "order_id", *feed.tie_breakers]
    grouped = with_natural_key(feed, df).groupBy(
        *id_cols, "ship_id", "natural_key", "skip_reason"
    )
    first_rows = build_document_index(feed, df, carry=feed.tie_breakers).select(
        "natural_key", struct(*id_cols).alias("first_row")
    )
    deliveries = first_rows.join(results, "natural_key")
    exploded = join_skewed(
        grouped.count(), deliveries, "natural_key", "left"
    ).withColumn("copy", explode(sequence(lit(1), "count")))
    is_invalid = col("skip_reason").isNotNull()
    is_delivered = struct(*id_cols).eqNullSafe(col("first_row")) & (col("copy") == 1)
    dedup_reason = when(col("first_row").isNull(), "in_ledger").otherwise("same_run")
    outcome_cols = {
        "outcome": when(is_invalid, "invalid")
        .when(is_delivered, status_to_outcome(col("delivery_status")))
        .otherwise("dedup"),
        "reason": coalesce("skip_reason", when(~is_delivered, dedup_reason)),
        "response_code": when(is_delivered, col("response_code")),
        "attempts": when(is_delivered, col("attempts")),
        "response_body": when(
            is_delivered, substring("response_body", 1, MAX_ROW_BODY_LENGTH)
        ),
    }
    return exploded.withColumns(outcome_cols).select(
        *id_cols, "ship_id", "natural_key", *outcome_cols
    )


def summarize_outcomes(deltas: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `run_status`, `rows_seen` and the five outcome counters per group.

    Without `group_cols`, the result always has exactly one row.
    """
    counters = {
        name: zeroifnull(F.sum(when(col("outcome") == outcome, col("row_count"))))
        for outcome, name in OUTCOME_COUNTERS.items()
    }
    rows_seen = zeroifnull(F.sum("row_count"))
    status = (
        when(counters["rows_transient_failed"] > 0, TRANSIENT)
        .when(rows_seen == 0, "no_data")
        .otherwise("success")
    )
    return deltas.groupBy(*group_cols).agg(
        status.alias("run_status"),
        rows_seen.alias("rows_seen"),
        *(counter.alias(name) for name, counter in counters.items()),
    )
