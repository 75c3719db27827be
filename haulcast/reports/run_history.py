"""Feed run history, reconstructed from delivery attempts.

Attempts are first aggregated to one row per run, so the window functions process only one row
per scheduled run (about 35,000 a year), regardless of feed volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    unix_micros,
    when,
)

from haulcast.functions.responses import TRANSIENT, is_transient
from haulcast.functions.times import seconds_between, to_zoned
from haulcast.operators.attempts import deduplicate_attempts, aggregate_attempts
from haulcast.operators.joins import join_skewed
from haulcast.operators.watermarks import compute_window_start
from haulcast.settings import Settings
from haulcast.sources.state import RUN_KEY


def replay_watermarks(
    runs: DataFrame, watermarks: DataFrame, attempts: DataFrame, settings: Settings
) -> DataFrame:
    """Reconstruct each run's window, resulting watermark and time lost to the lookback limit."""
    delivery_counts = (
        aggregate_attempts(attempts, settings.max_attempts)
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("deliveries"),
            count_if(col("delivery_status") == TRANSIENT).alias("transient_deliveries"),
        )
    )
    run_start = col("run_started_utc")
    prior_watermark = col("prior_watermark")
    has_advanced = col("transient_deliveries") == 0
    window_start = compute_window_start(prior_watermark, run_start, settings)
    return (
        runs.join(delivery_counts, RUN_KEY, "left")
        .fillna(0, ["deliveries", "transient_deliveries"])
        .join(watermarks, "feed", "left")
        .withColumn(
            "prior_watermark",
            coalesce(_previous_run_start(has_advanced), "last_synced_at_utc"),
        )
        .select(
            "run_id",
            *RUN_KEY,
            window_start.alias("cursor_start"),
            "deliveries",
            "transient_deliveries",
            has_advanced.alias("advanced"),
            when(has_advanced, run_start)
            .otherwise(prior_watermark)
            .alias("watermark_after"),
            greatest(seconds_between(prior_watermark, window_start), lit(0.0)).alias(
                "lost_seconds"
            ),
        )
    )


def find_outages(attempts: DataFrame) -> DataFrame:
    """Find each feed's sequences of consecutive runs in which most attempts failed transiently."""
    attempts = deduplicate_attempts(attempts)
    transient_count = count_if(is_transient(col("response_code")))
    runs = attempts.groupBy(*RUN_KEY).agg(
        (2 * transient_count > count("*")).alias("degraded")
    )

    # Group degraded runs into outages by the start of the next healthy run (null if ongoing).
    newest_first = Window.partitionBy("feed").orderBy(desc("run_started_utc"))
    recovered_at = F.min(when(~col("degraded"), col("run_started_utc"))).over(
        newest_first
    )
    degraded_runs = runs.withColumn("recovered_run_utc", recovered_at).filter(
        "degraded"
    )
    metrics = {
        "first_run_utc": F.min("run_started_utc"),
        "last_run_utc": F.max("run_started_utc"),
        "run_count": count_distinct("run_started_utc"),
        "attempt_count": count("*"),
        "transient_count": transient_count,
        "document_count": count_distinct("natural_key"),
    }
    return (
        join_skewed(attempts, degraded_runs, RUN_KEY)
        .groupBy("feed", "recovered_run_utc")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("feed", *metrics, "recovered_run_utc")
    )


def _previous_run_start(condition: Column) -> Column:
    """Return the start time of the feed's latest strictly earlier run that meets `condition`."""
    run_start = col("run_started_utc")
    feed_window = Window.partitionBy("feed").orderBy(unix_micros(to_zoned(run_start)))
    preceding_window = feed_window.rangeBetween(Window.unboundedPreceding, -1)
    return F.max(when(condition, run_start)).over(preceding_window)
