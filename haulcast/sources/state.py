"""Deployment state persisted between runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulcast.concurrency import run_concurrently
from haulcast.sources.files import Location
from haulcast.sources.literals import create_single_row_df
from haulcast.sources.outbox import ENVELOPE_SCHEMA, AppendOnlyOutbox
from haulcast.sources.schemas import TABLE_SCHEMAS
from haulcast.sources.stored_table import StoredTable

LEDGER_KEY = ["natural_key", "feed"]
RUN_KEY = ["feed", "run_started_utc"]

# The run and attempt that set an entry's status; null for entries imported from another ledger.
LEDGER_LINEAGE_COLUMNS = {"run_started_utc": "timestamp_ntz", "attempts": "int"}
# The key determines `event_day`, so lookups can prune to the requested day partitions plus the
# null partition, which holds the entries that were not derived from a document.
LEDGER_SCHEMA = {
    **TABLE_SCHEMAS["delivery_ledger"],
    **LEDGER_LINEAGE_COLUMNS,
    "event_day": "date",
}

QUARANTINE_SCHEMA = {
    "feed": "string",
    "source_id": "bigint",
    "order_id": "bigint",
    "skip_reason": "string",
    "row_count": "bigint",
    "source_values": "string",
}

RUN_COUNT_COLUMNS = {
    "run_status": "string",
    "rows_seen": "bigint",
    "rows_sent": "bigint",
    "rows_skipped_dedup": "bigint",
    "rows_dlq": "bigint",
    "rows_skipped_invalid": "bigint",
    "rows_transient_failed": "bigint",
}
CANDIDATE_COUNT_COLUMNS = {
    "rows_before_ship_id_filter": "bigint",
    "rows_with_ship_id": "bigint",
    "rows_without_ship_id": "bigint",
}
RUN_SUMMARY_SCHEMA = {
    "feed": "string",
    "run_started_utc": "timestamp_ntz",
    "cursor_start": "timestamp_ntz",
    **RUN_COUNT_COLUMNS,
    "watermark_after": "timestamp_ntz",
    **CANDIDATE_COUNT_COLUMNS,
}

ROW_OUTCOME_SCHEMA = {
    "feed": "string",
    "run_started_utc": "timestamp_ntz",
    "source_id": "bigint",
    "order_id": "bigint",
    "driver_assignment_id": "bigint",
    "ship_id": "string",
    "natural_key": "string",
    "outcome": "string",
    "reason": "string",
    "response_code": "int",
    "attempts": "int",
    "response_body": "string",
}

CLEANUP_SUMMARY_SCHEMA = {
    "cleaned_at_utc": "timestamp_ntz",
    "feed": "string",
    "rows_deleted": "bigint",
    "rows_kept": "bigint",
    "oldest_kept_utc": "timestamp_ntz",
    "total_deleted": "bigint",
}

# Extra envelope columns that record why a document is in the redrive or recovery outbox.
REJECTION_COLUMNS = {"response_code": "int"}
LATE_SHIP_ID_COLUMNS = {
    "order_id": "bigint",
    "first_ship_id_at": "timestamp_ntz",
    "waited_seconds": "double",
}


def format_run_label(run_started: datetime) -> str:
    """Format a run's start time as its partition value."""
    return f"{run_started:%Y%m%dT%H%M%S}"


class FeedState:
    """A deployment's state tables and outboxes, stored under a single root location."""

    def __init__(self, location: Location) -> None:
        self.spark = location.spark
        self.location = location
        # Only the compaction and cleanup jobs rewrite these two large tables; feed runs never do.
        self.ledger = StoredTable(
            location / "ledger",
            LEDGER_SCHEMA,
            LEDGER_KEY,
            divide_by=["feed", "event_day"],
            compact_after=None,
        )
        self.quarantine = StoredTable(
            location / "quarantine",
            QUARANTINE_SCHEMA,
            ["source_id", "order_id", "feed"],
            compact_after=None,
        )
        self.watermarks = StoredTable(
            location / "watermarks", TABLE_SCHEMAS["feed_watermarks"], ["feed"]
        )
        self.runs = StoredTable(location / "runs", RUN_SUMMARY_SCHEMA, RUN_KEY)
        self.cleanups = StoredTable(
            location / "cleanups", CLEANUP_SUMMARY_SCHEMA, ["cleaned_at_utc", "feed"]
        )
        self.outbox = AppendOnlyOutbox(location / "outbox")
        self.backfilled = AppendOnlyOutbox(
            location / "backfilled", division="event_day"
        )
        self.recovered = AppendOnlyOutbox(
            location / "recovered", envelope=ENVELOPE_SCHEMA | LATE_SHIP_ID_COLUMNS
        )
        self.redriven = AppendOnlyOutbox(
            location / "redriven", envelope=ENVELOPE_SCHEMA | REJECTION_COLUMNS
        )
        self.open_redrives = StoredTable(
            location / "open_redrives", {"feed": "string", "run": "string"}, ["feed"]
        )

    def row_outcomes(self, feed: str, run_started: datetime) -> StoredTable:
        """Return the table that records the outcome of each row extracted by a run."""
        run_dir = (
            self.location
            / "row_outcomes"
            / f"feed={feed}"
            / f"run={format_run_label(run_started)}"
        )
        return StoredTable(run_dir, ROW_OUTCOME_SCHEMA)

    def compact(self) -> None:
        """Compact the ledger and quarantine tables to keep lookups fast."""
        run_concurrently(self.spark, self.ledger.compact, self.quarantine.compact)

    def create(self) -> None:
        """Create the ledger and watermark tables if they do not exist."""
        run_concurrently(self.spark, self.ledger.create, self.watermarks.create)

    def take_over(
        self, ledger_df: DataFrame, watermarks_df: DataFrame | None = None
    ) -> None:
        """Bootstrap state from a previous deployment's ledger and, optionally, its watermarks.

        Entries without an `event_day` are scanned by every later run; use `with_event_days` to
        populate it.
        """
        entries_df = ledger_df.withColumns(
            dict.fromkeys(LEDGER_SCHEMA.keys() - ledger_df.columns, lit(None))
        )
        writes = [lambda: self.ledger.replace(entries_df)]
        if watermarks_df is not None:
            writes.append(lambda: self.watermarks.replace(watermarks_df))
        run_concurrently(self.spark, *writes)

    def watermark_of(self, feed: str) -> DataFrame:
        """Return the feed's watermark row, or an empty DataFrame if it has none."""
        return self.watermarks.lookup(where=col("feed") == feed)

    def advance_watermark(self, feed: str, run_started: datetime) -> None:
        """Mark the feed as fully processed up to `run_started`."""
        record = {
            "feed": feed,
            "last_synced_at_utc": run_started,
            "last_run_status": "success",
            "last_run_at_utc": run_started,
        }
        self.watermarks.upsert(
            create_single_row_df(self.spark, self.watermarks.columns, record)
        )
