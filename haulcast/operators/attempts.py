"""Aggregate the attempt log into delivery results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, min_by, when

from haulcast.functions.responses import delivery_status, is_transient
from haulcast.functions.text import truncate
from haulcast.settings import MAX_ATTEMPTS

DELIVERY_KEY = ["natural_key", "feed", "run_started_utc"]
ATTEMPT_KEY = [*DELIVERY_KEY, "attempt_no"]

# Response body length limit for delivery results, and the suffix added on truncation.
RESULT_BODY_LIMIT = 32_000
TRUNCATION_MARKER = "...[truncated]"


def deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Drop the response body and deduplicate attempts."""
    return attempts.drop("response_body").distinct()


def aggregate_attempts(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the first terminal response within `max_attempts` for each feed, run and key.

    A delivery with no terminal response is marked transient and finishes at its last attempt.
    """
    attempt_no = col("attempt_no")
    terminal_attempt_no = when(~is_transient(col("response_code")), attempt_no)
    code = min_by("response_code", terminal_attempt_no)
    body = min_by(
        truncate(col("response_body"), RESULT_BODY_LIMIT, TRUNCATION_MARKER),
        terminal_attempt_no,
    )
    finished_at = coalesce(
        min_by("attempted_at_utc", terminal_attempt_no),
        max_by("attempted_at_utc", attempt_no),
    )
    aggregations = {
        "delivery_status": delivery_status(code),
        "response_code": code,
        "response_body": body,
        "attempts": coalesce(F.min(terminal_attempt_no), F.max(attempt_no)),
        "finished_at_utc": finished_at,
    }
    return (
        attempts.filter(attempt_no <= max_attempts)
        .groupBy(*DELIVERY_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select("feed", "run_started_utc", "natural_key", *aggregations)
    )


def filter_terminal_attempts(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Keep attempts within `max_attempts` that were accepted or permanently rejected."""
    return attempts.filter(
        (col("attempt_no") <= max_attempts) & ~is_transient(col("response_code"))
    )
