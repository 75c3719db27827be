"""Compute the time window for a feed's next run from its watermark."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from haulcast.functions.times import as_utc, timestamp_ntz_literal
from haulcast.operators.filters import TimeWindow
from haulcast.settings import Settings


class Cursor(NamedTuple):
    """A feed's watermark (None until its first complete run) and its next time window."""

    watermark: datetime | None
    window: TimeWindow


def compute_window_start(
    watermark: Column, run_started: Column, settings: Settings
) -> Column:
    """Return the later of the watermark minus the overlap and the run start minus the lookback."""
    return greatest(watermark - settings.overlap, run_started - settings.lookback)


def read_cursor(
    watermarks: DataFrame, feed: str, run_started: datetime, settings: Settings
) -> Cursor:
    """Collect a feed's cursor to the driver so the window bounds are pushed down as literals."""
    watermark = F.max("last_synced_at_utc")
    start_expr = compute_window_start(
        watermark, timestamp_ntz_literal(run_started), settings
    )
    last_synced_at, window_start = (
        watermarks.filter(col("feed") == feed).agg(watermark, start_expr).first()
    )
    return Cursor(last_synced_at, TimeWindow(window_start, as_utc(run_started)))
