"""Ledger retention and vacuuming."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulcast.events import log_event
from haulcast.feeds import FEEDS
from haulcast.functions.times import timestamp_ntz_literal
from haulcast.operators.joins import union_all
from haulcast.operators.ledger import is_expired, terminal_time
from haulcast.sources.literals import create_single_row_df
from haulcast.sources.state import FeedState

_DROPPED_COUNTS_SCHEMA = {"feed": "string", "dropped": "bigint"}


def clean_ledger(
    state: FeedState,
    now: datetime,
    retention: timedelta,
    feeds: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """Delete entries of `feeds` finalized more than `retention` ago, and return per-feed stats.

    Retained entries are written as a new snapshot, which is committed only when complete.
    If nothing has expired, only the feed and timestamp columns are read and the ledger is not
    rewritten.
    """
    cutoff = now - retention
    expired = is_expired(feeds, cutoff)
    deleted_counts = dict(
        state.ledger.read().filter(expired).groupBy("feed").count().collect()
    )
    if deleted_counts:
        state.ledger.rewrite(lambda entries: entries.filter(~expired))

    retained_df = state.ledger.read().withColumns(
        {"kept": lit(True), "dropped": lit(0)}
    )
    deleted_count_dfs = (
        create_single_row_df(
            state.spark, _DROPPED_COUNTS_SCHEMA, {"feed": feed, "dropped": count}
        )
        for feed, count in deleted_counts.items()
    )
    state.cleanups.upsert(
        union_all([retained_df, *deleted_count_dfs])
        .groupBy("feed")
        .agg(
            F.sum("dropped").alias("rows_deleted"),
            F.count("kept").alias("rows_kept"),
            F.min(terminal_time()).alias("oldest_kept_utc"),
            lit(sum(deleted_counts.values())).alias("total_deleted"),
            timestamp_ntz_literal(now).alias("cleaned_at_utc"),
        )
    )
    log_event("cleanup_complete", cutoff=cutoff, deleted=deleted_counts)
    report = state.cleanups.read().filter(
        col("cleaned_at_utc") == timestamp_ntz_literal(now)
    )
    return report.drop("cleaned_at_utc")


def vacuum_ledger(state: FeedState, grace: timedelta) -> list[str]:
    """Reclaim storage from deleted and replaced entries that have been superseded for `grace`.

    Only directories written by this job are deleted. Those from earlier jobs are no longer read,
    and are logged and returned so that the storage owner can expire them.
    """
    state.ledger.compact()
    expirable_dirs = state.ledger.vacuum(grace)
    log_event("vacuum_complete", expirable=expirable_dirs)
    return expirable_dirs
