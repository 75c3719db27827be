"""Streaming jobs that process delivery responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from haulcast.functions.responses import is_accepted, is_transient
from haulcast.operators.attempts import ATTEMPT_KEY, filter_terminal_attempts
from haulcast.plans.ledger_merge import merge_attempts
from haulcast.settings import MAX_ATTEMPTS
from haulcast.sources.files import Location
from haulcast.sources.schemas import get_declared_columns
from haulcast.sources.state import FeedState
from haulcast.streaming.base import DailyStateTable, StreamJob

MIN_ACCEPTANCE_PERCENT = 80


class LedgerStream(StreamJob):
    """Merges terminal delivery attempts into the ledger.

    The ledger is the job's only state, so state size is bounded by ledger retention.
    """

    def __init__(self, state: FeedState, max_attempts: int = MAX_ATTEMPTS) -> None:
        super().__init__(state.location / "streams" / "answers")
        self._state = state
        self._max_attempts = max_attempts

    def prepare(self, attempts_df: DataFrame) -> DataFrame:
        return filter_terminal_attempts(attempts_df, self._max_attempts)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_attempts(self._state, batch_df, self._max_attempts)


class DeliveryHealth(StreamJob):
    """Counts responses in one-hour windows sliding every 15 minutes and flags low acceptance rates.

    No watermark is used, because responses must be counted and deduplicated however late they
    arrive. Attempts are stored in daily partitions, and each batch recomputes the affected windows.
    """

    def __init__(self, location: Location) -> None:
        super().__init__(location)
        count_cols = (
            "attempt_count",
            "accepted_count",
            "transient_count",
            "rejected_count",
        )
        key_schema = {"feed": "string", "window_start": "timestamp_ntz"}
        window_schema = {
            **key_schema,
            **dict.fromkeys(count_cols, "bigint"),
            "is_alert": "boolean",
        }
        self.windows = DailyStateTable(
            location / "windows", window_schema, list(key_schema), "window_start"
        )
        attempt_schema = get_declared_columns(
            "delivery_attempts", *ATTEMPT_KEY, "attempted_at_utc", "response_code"
        )
        self._seen = DailyStateTable(
            location / "seen", attempt_schema, ATTEMPT_KEY, "attempted_at_utc"
        )

    def prepare(self, attempts_df: DataFrame) -> DataFrame:
        return attempts_df.select(*self._seen.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self._seen.upsert(batch_df.distinct())
        history_df = self._seen.around(upserted_df, "attempted_at_utc", reach=1)
        affected_df = _count_attempts_by_window(upserted_df).select(
            "feed", "window_start"
        )
        self.windows.upsert(
            _count_attempts_by_window(history_df).join(
                affected_df, affected_df.columns, "left_semi"
            )
        )


def _count_attempts_by_window(attempts_df: DataFrame) -> DataFrame:
    response_code = col("response_code")
    total = count("*")
    accepted = count_if(is_accepted(response_code))
    transient = count_if(is_transient(response_code))
    return (
        attempts_df.groupBy("feed", window("attempted_at_utc", "1 hour", "15 minutes"))
        .agg(
            total.alias("attempt_count"),
            accepted.alias("accepted_count"),
            transient.alias("transient_count"),
            (total - accepted - transient).alias("rejected_count"),
            (100 * accepted < MIN_ACCEPTANCE_PERCENT * total).alias("is_alert"),
        )
        .withColumn("window_start", col("window.start"))
    )
