"""Queueing and delivery steps shared by scheduled runs and streams."""

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from haulcast.concurrency import run_concurrently
from haulcast.delivery.receivers import Receiver
from haulcast.feeds import Feed
from haulcast.functions.keys import pack_keys, unpack_keys
from haulcast.functions.responses import TRANSIENT
from haulcast.functions.times import utc_date
from haulcast.operators.documents import (
    filter_valid_documents,
    to_quarantine_entries,
    render_documents,
    validate_and_deduplicate,
)
from haulcast.operators.filters import build_day_partition_filter
from haulcast.operators.joins import prefilter_by_keys
from haulcast.operators.ledger import to_ledger_entries, get_delivery_results
from haulcast.settings import Settings
from haulcast.sources.files import ZSTD_PARQUET_OPTIONS, Location
from haulcast.sources.scratch import Scratch
from haulcast.sources.state import LEDGER_SCHEMA, LEDGER_KEY, FeedState
from haulcast.sources.stored_table import StoredTable
from haulcast.sources.warehouse import Warehouse


class Deployment(NamedTuple):
    """The source warehouse, persistent state, receiver and settings used by the jobs."""

    warehouse: Warehouse
    state: FeedState
    receiver: Receiver
    settings: Settings


class QueueResult(NamedTuple):
    """Extracted rows, their `validate_and_deduplicate` output, and the pending outbox documents."""

    rows: DataFrame
    triaged: DataFrame
    documents: DataFrame


def not_in_ledger(
    df: DataFrame, feed: Feed, state: FeedState, nor_in: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key is in neither the feed's ledger entries nor `nor_in`.

    Partition pruning limits the scan to the rows' event days, a few out of the months retained.
    """
    event_day = col("event_day")
    ledger_filter = (col("feed") == feed.name) & (
        event_day.isNull() | build_day_partition_filter(df, "event_time", event_day)
    )

    def prefilter_entries(entries: DataFrame) -> DataFrame:
        # Repartition by the key alone so version deduplication and the join share one shuffle.
        return pack_keys(prefilter_by_keys(entries, df, "natural_key")).repartition(
            "natural_key"
        )

    unmatched = _exclude_known_keys(
        pack_keys(df),
        state.ledger.lookup(where=ledger_filter, shrink=prefilter_entries),
    )
    return unpack_keys(
        unmatched
        if nor_in is None
        else _exclude_known_keys(unmatched, pack_keys(nor_in))
    )


def queue(
    feed: Feed,
    extract_df: DataFrame,
    state: FeedState,
    run_label: str,
    scratch: Scratch,
    already_queued: DataFrame | None = None,
    compression: str | None = None,
) -> QueueResult:
    """Quarantine invalid extract rows and write documents not in the ledger to the outbox.

    The extract is materialized once, so downstream steps see the same rows even if the sources
    change or executors are lost. The call is idempotent for a given `run_label`, and skips the
    keys in `already_queued`. `compression` sets the codec for the outbox files.
    """
    validated = scratch.keep(
        validate_and_deduplicate(feed, extract_df), ZSTD_PARQUET_OPTIONS
    )

    def write_outbox() -> DataFrame:
        pending = not_in_ledger(
            filter_valid_documents(validated), feed, state, nor_in=already_queued
        )
        return state.outbox.add(
            render_documents(feed, pending),
            feed.name,
            run_label,
            feed.file_order,
            compression,
        )

    documents, _ = run_concurrently(
        state.spark,
        write_outbox,
        lambda: state.quarantine.upsert(to_quarantine_entries(validated)),
    )
    return QueueResult(extract_df, validated, documents)


def deliver(
    feed: Feed,
    documents: DataFrame,
    deployment: Deployment,
    started_at: datetime,
    journal: Location,
) -> DataFrame:
    """Deliver all documents in chunks, recording each chunk's results before sending the next.

    At most one chunk is resent after an interruption. Results are persisted at `journal`, and a
    retry with the same journal skips documents that already have a result.

    Returns:
        The journal, with every document's result in the ledger schema, including transient ones.
    """
    _, state, receiver, settings = deployment
    results = StoredTable(journal, LEDGER_SCHEMA, LEDGER_KEY, compact_after=None)
    if results.exists():
        state.ledger.upsert(to_ledger_entries(results.read()))
        documents = documents.join(results.read(), "natural_key", "left_anti")

    for chunk in _iter_chunks(documents, receiver.portion):
        attempts = pack_keys(receiver.answer(chunk, feed.name, started_at))
        responses = get_delivery_results(
            attempts, settings.max_attempts, ["natural_key"]
        )
        requests = pack_keys(chunk.select("natural_key", "event_time"))
        chunk_results = unpack_keys(requests.join(responses, "natural_key", "left"))
        derived_columns = {
            "feed": lit(feed.name),
            "delivery_status": coalesce("delivery_status", lit(TRANSIENT)),
            "event_day": utc_date(col("event_time")),
        }
        state.ledger.upsert(
            to_ledger_entries(
                results.upsert(chunk_results.withColumns(derived_columns))
            )
        )
    return results.read()


def _exclude_known_keys(df: DataFrame, known_keys: DataFrame) -> DataFrame:
    # Avoid an anti-join: Spark would push it below the key packing and shuffle the long keys.
    flagged_keys = known_keys.select("natural_key", lit(True).alias("_known"))
    # With no known keys, `_known IS NULL` alone is a constant, which breaks Spark's JSON reader.
    is_unmatched = "_known IS NULL OR natural_key IS NULL"
    return (
        df.join(flagged_keys, "natural_key", "left").filter(is_unmatched).drop("_known")
    )


def _iter_chunks(documents: DataFrame, chunk_size: int | None) -> Iterator[DataFrame]:
    """Yield chunks of at most `chunk_size` documents by event time, or all at once if None."""
    if chunk_size is None:
        yield documents
        return
    reader = documents.sparkSession.read.schema(documents.schema)
    with Scratch(documents.sparkSession) as scratch:
        sorted_df = documents.orderBy("event_time", "natural_key")
        for file in sorted(
            scratch.keep(sorted_df, {"maxRecordsPerFile": str(chunk_size)}).inputFiles()
        ):
            yield reader.parquet(unquote(file))
