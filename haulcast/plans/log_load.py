"""Load raw log lines into typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulcast.concurrency import run_concurrently
from haulcast.functions.times import utc_date
from haulcast.operators.joins import union_all
from haulcast.operators.logs import PARSED_COLUMNS, parse_logs, summarize_logged_runs
from haulcast.sources.files import Location
from haulcast.sources.schemas import TABLE_SCHEMAS
from haulcast.sources.scratch import Scratch
from haulcast.sources.state import RUN_COUNT_COLUMNS, RUN_KEY
from haulcast.sources.stored_table import StoredTable


class LogStore:
    """Tables for parsed lines (partitioned by collection day), malformed lines and run metrics.

    All three are upserted by key, so reloading the same lines is idempotent.
    """

    def __init__(self, location: Location) -> None:
        self._spark = location.spark
        self.lines = StoredTable(
            location / "lines",
            {"log_id": "bigint", **PARSED_COLUMNS, "collected_day": "date"},
            ["log_id"],
            divide_by=["collected_day"],
            compact_after=1000,
        )
        self.quarantine = StoredTable(
            location / "malformed", TABLE_SCHEMAS["job_logs"], ["log_id"]
        )
        self.run_metrics = StoredTable(
            location / "run_metrics",
            {"feed": "string", "run_started_utc": "timestamp_ntz", **RUN_COUNT_COLUMNS},
            RUN_KEY,
        )

    def load_lines(self, logs: DataFrame) -> None:
        """Parse and store well-formed lines, and quarantine malformed ones with their raw text."""
        collected_day = utc_date(col("collected_at_utc"))
        with Scratch(self._spark) as scratch:
            parsed = scratch.keep(parse_logs(logs)).withColumn(
                "collected_day", collected_day
            )
            run_concurrently(
                self._spark,
                lambda: self.lines.upsert(parsed.filter("NOT is_malformed")),
                lambda: self.quarantine.upsert(parsed.filter("is_malformed")),
            )

    def load_run_metrics(self, logs: DataFrame) -> None:
        """Upsert metrics for the runs in `logs`, which must contain all lines of those runs."""
        self.run_metrics.upsert(summarize_logged_runs(parse_logs(logs)))

    def all_lines(self) -> DataFrame:
        """Return all stored lines. Malformed lines have null in every parsed column."""
        parsed = self.lines.read().withColumn("is_malformed", lit(False))
        malformed = self.quarantine.read().withColumn("is_malformed", lit(True))
        return union_all([parsed, malformed]).select(
            "log_id", "is_malformed", *PARSED_COLUMNS
        )
