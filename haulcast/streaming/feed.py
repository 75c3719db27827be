"""Run a feed as a streaming job."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from haulcast.feeds import Feed
from haulcast.functions.keys import pack_keys, unpack_keys
from haulcast.functions.responses import TRANSIENT
from haulcast.functions.times import as_utc
from haulcast.operators.joins import prefilter_by_keys, union_all
from haulcast.operators.ledger import join_ledger
from haulcast.operators.outcomes import (
    status_to_outcome,
    summarize_outcomes,
    build_outcome_deltas,
)
from haulcast.plans import dispatch
from haulcast.plans.dispatch import Deployment
from haulcast.sources.files import ZSTD_PARQUET_OPTIONS
from haulcast.sources.literals import create_empty_df
from haulcast.sources.outbox import ENVELOPE_SCHEMA
from haulcast.sources.schemas import TABLE_SCHEMAS
from haulcast.sources.scratch import Scratch
from haulcast.sources.state import RUN_COUNT_COLUMNS
from haulcast.sources.stored_table import StoredTable
from haulcast.streaming.base import StreamJob, extract_batch, run_available

# Batch IDs restart with each new checkpoint, but the query ID changes too, so the pair is unique.
_BATCH_KEY = {"query_id": "string", "batch_id": "bigint"}


class FeedStream(StreamJob):
    """Processes each micro-batch of source rows with the same steps as a scheduled run.

    The checkpoint replaces the watermark, so late rows are never dropped. A stream cannot replay
    a time window, so documents with transient failures are stored in `pending` and retried with
    every later batch. Each batch persists its delivery results first, then derives the ledger,
    `pending` and its `summaries` row from them, which makes those updates idempotent on replay.
    Batch size is not bounded by a time window, so outbox files are gzipped.
    """

    def __init__(self, feed: Feed, deployment: Deployment) -> None:
        super().__init__(deployment.state.location / "streams" / feed.name)
        self._feed = feed
        self._deployment = deployment
        self._batches_applied = 0
        self.pending = StoredTable(
            self.location / "pending", ENVELOPE_SCHEMA | {"payload_json": "string"}
        )
        self.summaries = StoredTable(
            self.location / "summaries",
            _BATCH_KEY | RUN_COUNT_COLUMNS,
            list(_BATCH_KEY),
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self._process(batch_df, query_id or "direct", batch_id)
        self._batches_applied += 1

    def run_once(self, source_df: DataFrame) -> None:
        """Process all available data and stop. If there is none, retry the pending documents."""
        initial_batch_count = self._batches_applied
        run_available(self.writer(source_df))
        if (
            self._batches_applied == initial_batch_count
            and not self.pending.read().isEmpty()
        ):
            empty_df = create_empty_df(
                self.spark, TABLE_SCHEMAS[self._feed.source_table]
            )
            self._process(empty_df, f"idle-{uuid4()}", 0)

    def queued_documents(self) -> DataFrame:
        """Return the feed's outbox documents with their `outcome`: sent, dlq or pending."""
        state = self._deployment.state
        feed_name = self._feed.name
        ledger_df = state.ledger.lookup(
            where=col("feed") == feed_name, shrink=pack_keys
        )
        documents_df = join_ledger(
            pack_keys(state.outbox.read(feed_name)), ledger_df, "left"
        )
        outcome = coalesce(status_to_outcome(col("delivery_status")), lit("pending"))
        return unpack_keys(documents_df).select(
            "natural_key",
            "ship_id",
            "event_time",
            outcome.alias("outcome"),
            "payload_json",
        )

    def _process(self, batch_df: DataFrame, query_id: str, batch_id: int) -> None:
        feed = self._feed
        deployment = self._deployment
        batch_label = f"{query_id}-{batch_id:08d}"
        warehouse, state, _, settings = deployment
        pending_df = self.pending.read()
        now = as_utc(datetime.now(UTC))
        results_location = self.location / "results" / batch_label
        is_replay = (
            state.outbox.begun(feed.name, batch_label) or results_location.exists()
        )
        with Scratch(self.spark) as scratch:
            extracted_df = extract_batch(
                feed, batch_df, warehouse, settings.customers, scratch
            )
            triaged_df = dispatch.queue(
                feed, extracted_df, state, batch_label, scratch, pending_df, "gzip"
            ).triaged
            queued_df = state.outbox.read(feed.name, batch_label).select(
                *pending_df.columns
            )
            if is_replay:
                documents_df = queued_df.unionByName(
                    pending_df.join(queued_df, "natural_key", "left_anti")
                )
                to_deliver_df = dispatch.not_in_ledger(documents_df, feed, state)
            else:
                # Newly queued documents come from this batch and are not in the ledger or pending.
                retries_df = scratch.keep(
                    dispatch.not_in_ledger(pending_df, feed, state),
                    ZSTD_PARQUET_OPTIONS,
                )
                documents_df = to_deliver_df = queued_df.unionByName(retries_df)
            results_df = dispatch.deliver(
                feed, to_deliver_df, deployment, now, results_location
            )

            failed_keys_df = results_df.filter(
                col("delivery_status") == TRANSIENT
            ).select("natural_key")
            candidates_df = pack_keys(
                prefilter_by_keys(documents_df, failed_keys_df, "natural_key")
            )
            self.pending.replace(
                unpack_keys(
                    candidates_df.join(pack_keys(failed_keys_df), "natural_key")
                )
            )

            # Count each document that was not queued from this batch's rows as one extra row seen.
            if is_replay:
                batch_documents_df = queued_df.join(
                    triaged_df, "natural_key", "left_semi"
                )
                retries_df = results_df.join(
                    batch_documents_df, "natural_key", "left_anti"
                )
            seen_df = union_all(
                [triaged_df, retries_df.selectExpr("natural_key", "1 AS copies")]
            )
            batch_key = {"query_id": lit(query_id), "batch_id": lit(batch_id)}
            self.summaries.upsert(
                summarize_outcomes(
                    build_outcome_deltas(seen_df, results_df)
                ).withColumns(batch_key)
            )
