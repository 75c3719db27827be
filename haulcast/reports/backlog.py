"""Document backlog at the start of each run.

Each document's wait interval is converted to a +1 delta at its start and a -1 delta at its end.
Deltas are aggregated between consecutive runs, and a running total gives the backlog. The cost
therefore scales with the number of documents plus the number of runs, rather than their product.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, least, when, zeroifnull

from haulcast.functions.responses import TRANSIENT
from haulcast.operators.attempts import aggregate_attempts
from haulcast.operators.filters import filter_not_null
from haulcast.operators.joins import union_all
from haulcast.operators.ledger import filter_not_in_ledger
from haulcast.operators.ordered import join_as_of, scan_in_order
from haulcast.sources.scratch import materialize
from haulcast.sources.state import LEDGER_KEY

_COUNT_COLUMNS = ("waiting_documents", "waiting_shipments", "overdue_documents")


def compute_wait_intervals(
    keyed_df: DataFrame, ledger: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return the wait interval for each document that is not in the ledger.

    `landed` is its arrival time and `settled` the time of its first terminal response, if any.
    """
    documents = (
        filter_not_null(keyed_df, "updated_at_utc")
        .groupBy(*LEDGER_KEY)
        .agg(F.min("ship_id").alias("ship_id"), F.min("updated_at_utc").alias("landed"))
    )
    terminal_times = (
        aggregate_attempts(attempts)
        .filter(col("delivery_status") != TRANSIENT)
        .groupBy(*LEDGER_KEY)
        .agg(F.min("finished_at_utc").alias("settled"))
    )
    return filter_not_in_ledger(documents, ledger).join(
        terminal_times, LEDGER_KEY, "left"
    )


def compute_backlog_by_run(
    runs: DataFrame, wait_intervals: DataFrame, overdue_after: timedelta
) -> DataFrame:
    """Compute pending document and shipment counts and backlog age at the start of each run."""
    wait_intervals = materialize(
        wait_intervals.filter("settled IS NULL OR settled > landed")
    )
    landed_at = col("landed")
    overdue_at = col("landed") + overdue_after
    deltas = union_all(
        [
            _changes(wait_intervals, landed_at, "waiting_documents"),
            _changes(wait_intervals, overdue_at, "overdue_documents"),
            _get_shipment_backlog_changes(
                _changes(wait_intervals, landed_at, "change")
            ),
            wait_intervals.select(
                "feed", least("settled", overdue_at).alias("at"), "landed"
            ),
        ]
    )
    agg_exprs = [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("landed").alias("landed"),
    ]
    deltas_by_time = deltas.groupBy("feed", "at").agg(*agg_exprs)

    # A delta applies from the first run starting at or after it, so bucket it under the previous
    # run's start time plus one microsecond.
    bucket_start = col("run_started_utc") + timedelta(microseconds=1)
    buckets = runs.select("feed", bucket_start.alias("at")).distinct()
    bucketed_deltas = join_as_of(deltas_by_time, buckets, "feed", "at", [], "start")
    bucket_totals = bucketed_deltas.groupBy(
        "feed", col("start.at").alias("run_started_utc")
    ).agg(*agg_exprs)

    # These windows process only two rows per scheduled run, regardless of the document count.
    cumulative_window = Window.partitionBy("feed").orderBy("run_started_utc")
    reverse_window = Window.partitionBy("feed").orderBy(
        desc("run_started_utc"), isnull("run_id")
    )
    oldest_landed_at = F.min("landed").over(reverse_window)
    return (
        union_all([runs, bucket_totals])
        .select(
            *runs.columns,
            *(
                zeroifnull(F.sum(name).over(cumulative_window)).alias(name)
                for name in _COUNT_COLUMNS
            ),
            when(oldest_landed_at <= col("run_started_utc"), oldest_landed_at).alias(
                "oldest_recent_utc"
            ),
        )
        .filter("run_id IS NOT NULL")
    )


def _changes(
    wait_intervals: DataFrame, start_time: Column, delta_column: str
) -> DataFrame:
    """Emit +1 in `delta_column` at each interval's start and -1 at its end, timestamped by `at`."""
    nonempty_intervals = wait_intervals.withColumn("begins", start_time).filter(
        "settled IS NULL OR settled > begins"
    )
    stack_expr = f"stack(2, begins, 1, settled, -1) AS (at, {delta_column})"
    return filter_not_null(
        nonempty_intervals.selectExpr("feed", "ship_id", stack_expr), "at"
    )


def _get_shipment_backlog_changes(deltas: DataFrame) -> DataFrame:
    """Emit +1 when a shipment's document backlog becomes non-empty and -1 when it clears."""
    net_deltas = deltas.groupBy("feed", "ship_id", "at").agg(
        F.sum("change").alias("change")
    )
    running_counts = scan_in_order(
        net_deltas, ["feed", "ship_id"], ["at"], before={"waiting": col("change")}
    )
    return running_counts.selectExpr(
        "feed",
        "at",
        "int(waiting + change > 0) - int(waiting > 0) AS waiting_shipments",
    )
