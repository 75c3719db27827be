"""Operators for the delivery ledger, which has one entry per document with a terminal outcome.

Transient failures are never recorded, because a replay skips every document in the ledger.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct, substring, when

from haulcast.functions.responses import (
    TRANSIENT,
    delivery_status,
    is_accepted,
    is_transient,
)
from haulcast.functions.times import timestamp_ntz_literal
from haulcast.operators.attempts import filter_terminal_attempts
from haulcast.settings import MAX_ATTEMPTS
from haulcast.sources.state import LEDGER_KEY

# Response bodies in ledger entries are truncated to this many characters.
MAX_BODY_LENGTH = 8_000


def get_delivery_results(
    attempts: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    keys: Sequence[str] = LEDGER_KEY,
) -> DataFrame:
    """Return each document's first terminal response from the earliest run that has one.

    The result uses the ledger schema. A document with no terminal response is marked transient
    and has only its last attempt number. If all attempts belong to one feed, `keys` may omit
    the feed column.
    """
    sort_key = when(
        ~is_transient(col("response_code")), struct("run_started_utc", "attempt_no")
    )
    eligible_attempts = attempts.filter(col("attempt_no") <= max_attempts)
    return _aggregate_results(
        eligible_attempts, min_by(_response_struct(), sort_key), keys
    )


def to_ledger_entries(results: DataFrame) -> DataFrame:
    """Convert terminal results to ledger entries, replacing null bodies with empty strings."""
    return results.filter(col("delivery_status") != TRANSIENT).fillna(
        {"response_body": ""}
    )


def get_latest_outcomes(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return a ledger entry per document: the first terminal response in the last run with one."""
    latest_response = max_by(_response_struct(), attempt_precedence("attempt_no"))
    return to_ledger_entries(
        _aggregate_results(
            filter_terminal_attempts(attempts, max_attempts), latest_response
        )
    )


def attempt_precedence(attempt_col: str) -> Column:
    """Return a sort key whose maximum is the earliest attempt of the latest run."""
    return struct(
        "run_started_utc", (-col(attempt_col).cast("long")).alias("earliness")
    )


def terminal_time() -> Column:
    """Return the timestamp at which an entry's delivery succeeded or failed."""
    return coalesce("sent_at_utc", "failed_at_utc")


def filter_not_in_ledger(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return documents with no ledger entry of any status for their feed and key."""
    return documents.join(ledger, LEDGER_KEY, "left_anti")


def join_ledger(
    documents: DataFrame, ledger: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to their ledger entries."""
    return documents.join(ledger, LEDGER_KEY, how)


def is_expired(feeds: Sequence[str], cutoff: datetime) -> Column:
    """Return whether an entry is in `feeds` and ended before `cutoff`; false if it has no time."""
    return (
        col("feed").isin(*feeds) & (terminal_time() < timestamp_ntz_literal(cutoff))
    ).eqNullSafe(True)


def _response_struct() -> Column:
    return struct(
        "run_started_utc",
        col("attempt_no").alias("attempts"),
        "attempted_at_utc",
        "response_code",
        substring("response_body", 1, MAX_BODY_LENGTH).alias("response_body"),
    )


def _aggregate_results(
    attempts: DataFrame, response_agg: Column, keys: Sequence[str] = LEDGER_KEY
) -> DataFrame:
    response_code = col("response_code")
    attempted_at = col("attempted_at_utc")
    return (
        attempts.groupBy(*keys)
        .agg(response_agg.alias("answer"), F.max("attempt_no").alias("last_attempt"))
        .select(*keys, "answer.*", "last_attempt")
        .withColumns(
            {
                "delivery_status": delivery_status(response_code),
                "attempts": coalesce("attempts", "last_attempt"),
                "sent_at_utc": when(is_accepted(response_code), attempted_at),
                "failed_at_utc": when(~is_accepted(response_code), attempted_at),
            }
        )
        .drop("attempted_at_utc", "last_attempt")
    )
