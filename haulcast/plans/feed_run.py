"""Orchestration of a single scheduled feed run."""

import logging
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from haulcast.concurrency import run_concurrently
from haulcast.events import log_event
from haulcast.feeds import Feed
from haulcast.functions.responses import TRANSIENT
from haulcast.functions.times import as_utc, timestamp_ntz_literal
from haulcast.operators.candidates import count_candidates
from haulcast.operators.filters import TimeWindow
from haulcast.operators.outcomes import (
    assign_row_outcomes,
    summarize_outcomes,
    build_outcome_deltas,
)
from haulcast.operators.watermarks import read_cursor
from haulcast.plans import dispatch
from haulcast.plans.dispatch import Deployment
from haulcast.sources.literals import create_single_row_df
from haulcast.sources.scratch import Scratch
from haulcast.sources.state import (
    CANDIDATE_COUNT_COLUMNS,
    RUN_SUMMARY_SCHEMA,
    format_run_label,
)
from haulcast.sources.warehouse import Warehouse


class FeedRun:
    """A feed run with three steps: `queue`, `deliver` and `finish`.

    The steps write the outbox, the ledger and the watermark, in that order. A run interrupted at
    any point can therefore restart from persisted state alone: the watermark has not advanced, so
    the same rows are extracted, and those already in the ledger are skipped.
    """

    def __init__(
        self, feed: Feed, deployment: Deployment, started_at: datetime, scratch: Scratch
    ) -> None:
        self._feed = feed
        self._deployment = deployment
        self._warehouse, self._state, _, self._settings = deployment
        self._started = as_utc(started_at)
        self._scratch = scratch
        self._summary: dict[str, Any] = {
            "feed": feed.name,
            "run_started_utc": self._started,
        }

    def queue(self) -> dispatch.QueueResult:
        """Extract the next window based on the watermark, and write the quarantine and outbox."""
        feed = self._feed
        state = self._state
        settings = self._settings
        state.create()
        stored_watermark = state.watermark_of(feed.name)
        watermark, window = read_cursor(
            stored_watermark, feed.name, self._started, settings
        )
        self._summary.update(cursor_start=window.opens, watermark_after=watermark)
        self._log("run_start", cursor_start=window.opens)
        warehouse = feed.narrow(
            self._warehouse, settings.customers, window, self._scratch
        )

        def extract_and_queue() -> dispatch.QueueResult:
            extract_df = feed.enrich(warehouse, settings.customers)
            if settings.row_outcomes:
                extract_df = self._scratch.keep(extract_df)
            return dispatch.queue(
                feed, extract_df, state, format_run_label(self._started), self._scratch
            )

        queued, candidate_counts = run_concurrently(
            state.spark, extract_and_queue, lambda: self._diagnose(warehouse, window)
        )
        self._summary.update(candidate_counts)
        return queued

    def deliver(self, queued: dispatch.QueueResult) -> DataFrame:
        """Deliver pending documents, update the ledger, and return outcome deltas for all rows."""
        journal = self._scratch.folder / uuid4().hex
        results = dispatch.deliver(
            self._feed, queued.documents, self._deployment, self._started, journal
        )
        if self._settings.row_outcomes:
            self._store_outcomes(assign_row_outcomes(self._feed, queued.rows, results))
        outcome_deltas = build_outcome_deltas(queued.triaged, results)
        self._summary.update(summarize_outcomes(outcome_deltas).first().asDict())
        return outcome_deltas

    def finish(self) -> dict[str, Any]:
        """Store and return the summary, advancing the watermark unless a failure was transient."""
        state, summary = self._state, self._summary
        is_complete = summary["run_status"] != TRANSIENT
        if is_complete:
            state.advance_watermark(self._feed.name, self._started)
            summary["watermark_after"] = self._started
        state.runs.upsert(
            create_single_row_df(state.spark, RUN_SUMMARY_SCHEMA, summary)
        )
        self._log(
            "run_complete", logging.INFO if is_complete else logging.WARNING, **summary
        )
        return dict(summary)

    def _store_outcomes(self, outcomes: DataFrame) -> None:
        """Write the per-row outcomes. Like the summary, they are overwritten on a rerun."""
        table = self._state.row_outcomes(self._feed.name, self._started)
        missing_columns = dict.fromkeys(
            table.columns.keys() - outcomes.columns, lit(None)
        )
        run_columns = {
            "feed": lit(self._feed.name),
            "run_started_utc": timestamp_ntz_literal(self._started),
        }
        table.replace(outcomes.withColumns(missing_columns | run_columns))

    def _diagnose(
        self, warehouse: Warehouse, window: TimeWindow
    ) -> dict[str, int | None]:
        """Return candidate counts. They are informational, so errors are logged, not raised."""
        try:
            candidates = self._feed.candidates(warehouse, window)
            if self._settings.diagnostics and candidates is not None:
                counts = count_candidates(
                    candidates, warehouse, self._settings.customers
                ).first()
                self._log("candidates", **counts.asDict())
                return counts.asDict()
        except Exception as error:
            self._log("candidates_failed", logging.WARNING, error=error)
        return dict.fromkeys(CANDIDATE_COUNT_COLUMNS)

    def _log(self, event: str, level: int = logging.INFO, **members: object) -> None:
        log_event(
            event,
            level,
            **{"feed": self._feed.name, "run_started": self._started} | members
        )


def run_feed(
    feed: Feed, deployment: Deployment, started_at: datetime
) -> dict[str, Any]:
    """Run the feed end to end and return the stored run summary."""
    with Scratch(deployment.state.spark) as scratch:
        run = FeedRun(feed, deployment, started_at, scratch)
        run.deliver(run.queue())
        return run.finish()
