"""Job settings for extraction, retries and retention."""

from dataclasses import dataclass
from datetime import timedelta

MAX_ATTEMPTS = 5
OVERLAP = timedelta(minutes=5)
LOOKBACK = timedelta(hours=72)
RETENTION = timedelta(days=180)
GRACE_PERIOD = timedelta(days=1)


def parse_customer_codes(text: str) -> tuple[str, ...]:
    """Parse a comma-separated list into trimmed, distinct codes. Raise ValueError if it has none."""
    codes = tuple(dict.fromkeys(filter(None, map(str.strip, text.split(",")))))
    if not codes:
        raise ValueError(f"the customer list {text!r} names no customer")
    return codes


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs in a deployment.

    Attributes:
        customers: codes of the customers whose orders are reported.
        overlap: how far before its watermark a run reads, to pick up late-committed rows.
        lookback: maximum time a run reads back, regardless of the watermark's age.
        retention: how long ledger entries are retained.
        max_attempts: maximum number of delivery attempts per document in one run.
        diagnostics: whether a run also counts the rows dropped for a missing Ship ID.
        row_outcomes: whether a run also stores the outcome of each extracted row.
        grace: how long superseded ledger files are retained for concurrent readers.
    """

    customers: tuple[str, ...]
    overlap: timedelta = OVERLAP
    lookback: timedelta = LOOKBACK
    retention: timedelta = RETENTION
    max_attempts: int = MAX_ATTEMPTS
    diagnostics: bool = True
    row_outcomes: bool = False
    grace: timedelta = GRACE_PERIOD

    def __post_init__(self) -> None:
        if isinstance(self.customers, str) or not self.customers:
            raise ValueError("customers must be a non-empty sequence of codes")
        if self.overlap < timedelta(0) or self.lookback <= timedelta(0):
            raise ValueError(
                "overlap must not be negative and lookback must be positive"
            )
        if self.grace < timedelta(0):
            raise ValueError("grace must not be negative")
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")
        if self.retention <= self.lookback + self.overlap:
            raise ValueError(
                "retention must exceed lookback plus overlap, or a replay would resend documents"
            )
