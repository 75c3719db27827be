"""Jobs that queue documents outside the scheduled runs. None of them advances a watermark.

Each job is idempotent: restarting it with the same start time queues no duplicates.
`deliver_queued` then delivers the queued documents.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, when

from haulcast.concurrency import run_concurrently
from haulcast.events import log_event
from haulcast.feeds import Feed
from haulcast.functions.responses import REJECTED
from haulcast.functions.times import seconds_between, utc_date
from haulcast.operators.documents import (
    filter_valid_documents,
    prepare_documents,
    to_quarantine_entries,
    render_documents,
    validate_and_deduplicate,
)
from haulcast.operators.joins import join_skewed
from haulcast.operators.ledger import filter_not_in_ledger, join_ledger
from haulcast.operators.references import get_latest_ship_ids
from haulcast.plans.dispatch import Deployment, deliver, not_in_ledger
from haulcast.sources.literals import create_single_row_df
from haulcast.sources.outbox import ENVELOPE_SCHEMA, Outbox, OverwriteOutbox
from haulcast.sources.scratch import Scratch, materialize
from haulcast.sources.state import LEDGER_KEY, FeedState, format_run_label

CATCH_UP_KINDS = ("backfill", "late-ship-ids", "rejected")


def run_catch_up(
    kind: str, feed: Feed, deployment: Deployment, started_at: datetime
) -> None:
    """Queue and deliver documents from the feed's full history for one of `CATCH_UP_KINDS`."""
    warehouse, state, _, settings = deployment
    extract_df = feed.extract(warehouse, settings.customers)
    ledger = state.ledger.read()
    match kind:
        case "backfill":
            backfill(feed, extract_df, ledger, state)
            outbox = state.backfilled
        case "late-ship-ids":
            references = warehouse["order_references"]
            recover_late_references(
                feed, extract_df, references, ledger, state, started_at
            )
            outbox = state.recovered
        case "rejected":
            redrive_rejected(feed, extract_df, state, started_at)
            outbox = state.redriven
        case _:
            raise ValueError(f"{kind!r} is not one of {CATCH_UP_KINDS}")
    counts = deliver_queued(feed, outbox, deployment, started_at)
    log_event(
        "catch_up_complete", feed=feed.name, run_started=started_at, kind=kind, **counts
    )


def deliver_queued(
    feed: Feed, outbox: Outbox, deployment: Deployment, started_at: datetime
) -> dict[str, int]:
    """Deliver and record outbox documents not yet in the ledger, and return counts by status."""
    state = deployment.state
    with Scratch(state.spark) as scratch:
        queued = scratch.keep(
            outbox.newest(feed.name).select(*ENVELOPE_SCHEMA, "payload_json")
        )
        pending = not_in_ledger(queued, feed, state)
        results = deliver(
            feed, pending, deployment, started_at, scratch.folder / "results"
        )
        return dict(results.groupBy("delivery_status").count().collect())


def write_pending(
    feed: Feed,
    extract_df: DataFrame,
    ledger: DataFrame,
    outbox: OverwriteOutbox,
    started_at: datetime,
) -> DataFrame:
    """Write and return a run's documents that are not in the ledger, without delivering them.

    A rerun overwrites only that run's files.
    """
    run_label = format_run_label(started_at)
    pending = filter_not_in_ledger(prepare_documents(feed, extract_df), ledger)
    outbox.replace(
        render_documents(feed, pending), feed.name, run_label, feed.file_order
    )
    return outbox.read(feed.name, run_label)


def backfill(
    feed: Feed, extract_df: DataFrame, ledger: DataFrame, state: FeedState
) -> DataFrame:
    """Queue all documents not in the ledger, partitioned by event day, and return daily counts."""
    outbox = state.backfilled
    event_day = utc_date(col("event_time")).alias("event_day")
    recorded = ledger.filter(col("feed") == feed.name).select(
        "natural_key", "delivery_status"
    )
    validated = materialize(
        join_skewed(
            validate_and_deduplicate(feed, extract_df), recorded, "natural_key", "left"
        )
    )
    documents = filter_valid_documents(validated)
    pending = render_documents(feed, documents.filter("delivery_status IS NULL"))
    run_concurrently(
        state.spark,
        lambda: outbox.add_divided(
            pending, feed.name, event_day.cast("string"), feed.file_order
        ),
        lambda: state.quarantine.upsert(to_quarantine_entries(validated)),
    )

    document_counts = documents.groupBy("feed", event_day).agg(
        count("*").alias("documents"),
        count("delivery_status").alias("already_recorded"),
    )
    queued_counts = (
        outbox.read(feed.name)
        .groupBy("feed", event_day)
        .agg(
            count("*").alias("queued"),
            count_distinct("ship_id").alias("queued_shipments"),
        )
    )
    return document_counts.join(queued_counts, ["feed", "event_day"], "left").fillna(0)


def recover_late_references(
    feed: Feed,
    extract_df: DataFrame,
    references: DataFrame,
    ledger: DataFrame,
    state: FeedState,
    started_at: datetime,
) -> DataFrame:
    """Queue pending documents whose order got its first Ship ID after their last update.

    These rows had no Ship ID to join to when first extracted, and fall outside all later windows.
    """
    outbox = state.recovered
    first_ship_id_times = get_latest_ship_ids(references).select(
        "order_id", "first_ship_id_at"
    )
    pending = filter_not_in_ledger(prepare_documents(feed, extract_df), ledger)
    wait_seconds = seconds_between(col("last_updated_utc"), col("first_ship_id_at"))
    late_documents = (
        join_skewed(pending, first_ship_id_times, "order_id")
        .filter("first_ship_id_at > last_updated_utc")
        .withColumn("waited_seconds", wait_seconds)
    )
    run_label = format_run_label(started_at)
    outbox.add(
        render_documents(feed, late_documents), feed.name, run_label, feed.file_order
    )
    return outbox.read(feed.name, run_label)


def redrive_rejected(
    feed: Feed, extract_df: DataFrame, state: FeedState, started_at: datetime
) -> DataFrame:
    """Rebuild and requeue the feed's rejected documents, then delete their ledger entries.

    Returns each rejected entry with its `disposition`: 'requeued', or 'no_source' if the sources
    no longer produce its key. Ledger deletes are based on the outbox rather than the sources. An
    interrupted redrive resumes under its original run label, regardless of the next start time.
    """
    interrupted = state.open_redrives.lookup(where=col("feed") == feed.name).first()
    outbox = state.redriven
    run_label = interrupted.run if interrupted else format_run_label(started_at)
    redrive_marker = create_single_row_df(
        state.spark, state.open_redrives.columns, {"feed": feed.name, "run": run_label}
    )
    state.open_redrives.upsert(redrive_marker)
    is_rejected = (col("feed") == feed.name) & (col("delivery_status") == REJECTED)
    entries = state.ledger.read().filter(is_rejected)
    rejected = materialize(entries.select(*LEDGER_KEY, "response_code"))

    rebuilt = join_ledger(prepare_documents(feed, extract_df, keys=rejected), rejected)
    outbox.add(render_documents(feed, rebuilt), feed.name, run_label, feed.file_order)
    requeued = outbox.read(feed.name, run_label)
    state.ledger.remove(rejected.join(requeued, "natural_key", "left_semi"))
    state.open_redrives.remove(redrive_marker)

    unmatched = rejected.join(requeued, "natural_key", "left_anti")
    disposition = when(col("payload_json").isNull(), "no_source").otherwise("requeued")
    return requeued.unionByName(unmatched, allowMissingColumns=True).select(
        "feed",
        "natural_key",
        "response_code",
        disposition.alias("disposition"),
        "ship_id",
        "event_time",
        "payload_json",
    )
