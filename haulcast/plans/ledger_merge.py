"""Merge a log of delivery attempts into the ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from haulcast.feeds import FEEDS
from haulcast.functions.keys import pack_keys, pack_hex_key, unpack_keys
from haulcast.functions.times import utc_date
from haulcast.operators.documents import get_valid_rows
from haulcast.operators.filters import build_day_partition_filter
from haulcast.operators.ledger import get_latest_outcomes, attempt_precedence
from haulcast.plans.merging import upsert_if_newer
from haulcast.settings import MAX_ATTEMPTS
from haulcast.sources.schemas import TABLE_SCHEMAS
from haulcast.sources.scratch import Scratch
from haulcast.sources.state import LEDGER_KEY, LEDGER_LINEAGE_COLUMNS, FeedState
from haulcast.sources.warehouse import Warehouse


def with_event_days(
    df: DataFrame, warehouse: Warehouse, customers: Sequence[str]
) -> DataFrame:
    """Add `event_day` to ledger entries or attempts by key; null if the key has no source row.

    This computes keys for the full history, so use it to migrate a ledger, not on every run.
    """
    packed_key = pack_hex_key(col("natural_key")).alias("natural_key")
    event_day = utc_date(col("event_time")).alias("_day")
    scratch = Scratch(df.sparkSession)
    enriched = pack_keys(df).withColumn("event_day", lit(None).cast("date"))
    for feed in FEEDS.values():
        extract_df = feed.extract(
            feed.narrow(warehouse, customers, None, scratch), customers
        )
        # Aggregating directly on the extract lets Spark eliminate outer joins that no key needs.
        grouped = (
            get_valid_rows(feed, extract_df)
            .select(packed_key, event_day)
            .groupBy("natural_key")
        )
        enriched = enriched.join(
            grouped.agg(F.max("_day").alias("_day")), "natural_key", "left"
        )
        feed_day = when(col("feed") == feed.name, col("_day"))
        enriched = enriched.withColumn(
            "event_day", coalesce(feed_day, "event_day")
        ).drop("_day")
    return unpack_keys(enriched)


def merge_attempts(
    state: FeedState, attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> None:
    """Upsert each document's latest terminal result into the ledger.

    Each entry records the run and attempt that produced it, so attempts can be merged in any
    order, in batches, and more than once. Updated entries keep their `event_day`. If the attempts
    have an `event_day`, new entries use it, and if it is never null, the ledger partitions for
    other days are pruned.
    """
    entries = get_latest_outcomes(attempts, max_attempts)
    event_day = col("event_day")
    partition_filter = None
    if "event_day" in attempts.columns:
        days_by_key = attempts.groupBy(*LEDGER_KEY).agg(
            F.max(event_day).alias("event_day")
        )
        entries = entries.join(days_by_key, LEDGER_KEY)
        if attempts.filter(event_day.isNull()).isEmpty():
            partition_filter = event_day.isNull() | build_day_partition_filter(
                attempts, "event_day", event_day
            )
    else:
        entries = entries.withColumn("event_day", lit(None).cast("date"))
    upsert_if_newer(
        state.ledger,
        entries,
        attempt_precedence("attempts"),
        ["event_day"],
        partition_filter,
    )


def diff_ledger(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the entries of `after` with their `change_kind` relative to `before`."""
    lineage = struct(*LEDGER_LINEAGE_COLUMNS)
    previous_lineage = col("earlier_origin")
    change_kind = (
        when(previous_lineage.isNull(), "inserted")
        .when(previous_lineage == lineage, "kept")
        .otherwise("replaced")
    )
    previous_df = before.select(*LEDGER_KEY, lineage.alias("earlier_origin"))
    return after.join(previous_df, LEDGER_KEY, "left").select(
        *TABLE_SCHEMAS["delivery_ledger"], change_kind.alias("change_kind")
    )
