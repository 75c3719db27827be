"""Streaming jobs over GPS pings. All of them accept arbitrarily late pings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, max_by, struct

from haulcast.functions.times import time_bucket, utc_date
from haulcast.operators.filters import (
    filter_not_null,
    filter_occurred_events,
    filter_trackable_pings,
)
from haulcast.operators.joins import join_skewed
from haulcast.reports.tracks import ping_spans
from haulcast.sources.files import Location
from haulcast.sources.schemas import get_declared_columns
from haulcast.sources.scratch import Scratch
from haulcast.sources.stored_table import StoredTable
from haulcast.streaming.base import (
    DailyStateTable,
    StreamJob,
    multiplex_streams,
    demultiplex_batch,
)

SESSION_GAP = timedelta(minutes=90)
CONFIRMATION_TOLERANCE = timedelta(minutes=30)

_SPAN_COLUMN_TYPES = {
    "route_id": "bigint",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
}
_SPAN_KEY = ["route_id", "first_at"]
_PING_TIME = "source_created_at_utc"
_EVENT_TIME = "actual_event_at_utc"


class LatestPositions(StreamJob):
    """Maintains the latest ping per route. Each batch upserts only the routes it contains."""

    def __init__(self, location: Location) -> None:
        super().__init__(location)
        position_schema = get_declared_columns(
            "tracking_updates",
            "route_id",
            "tracking_update_id",
            "source_created_at_utc",
            "current_location_latitude",
            "current_location_longitude",
            "current_location_city",
        )
        self.positions = StoredTable(
            location / "positions", position_schema, ["route_id"]
        )

    def prepare(self, pings_df: DataFrame) -> DataFrame:
        sort_key = struct("source_created_at_utc", "tracking_update_id")
        latest_ping = max_by(struct(*self.positions.columns), sort_key)
        return (
            filter_trackable_pings(pings_df)
            .groupBy("route_id")
            .agg(latest_ping.alias("ping"))
            .select("ping.*")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.positions.upsert(batch_df)


class TrackingSessions(StreamJob):
    """Sessionizes each route's pings into periods of continuous tracking.

    A late ping can merge two stored sessions, which requires retracting one. Spark's session
    windows cannot emit retractions, so pings are stored by day and each batch recomputes the
    sessions for the affected days and routes. Stored sessions are split at midnight.
    """

    def __init__(self, location: Location) -> None:
        super().__init__(location)
        ping_schema = get_declared_columns(
            "tracking_updates", "tracking_update_id", "route_id", _PING_TIME
        )
        self._seen = DailyStateTable(
            location / "seen", ping_schema, ["tracking_update_id"], _PING_TIME
        )
        self._sessions = DailyStateTable(
            location / "sessions",
            {**_SPAN_COLUMN_TYPES, "ping_count": "bigint"},
            _SPAN_KEY,
            "first_at",
        )

    def prepare(self, pings_df: DataFrame) -> DataFrame:
        return filter_trackable_pings(pings_df).select(*self._seen.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._seen.upsert(batch_df.distinct())
        affected_routes_df = incoming_df.select("route_id").distinct()
        pings_df, stored_sessions_df = (
            join_skewed(
                table.around(incoming_df, _PING_TIME),
                affected_routes_df,
                "route_id",
                "left_semi",
            )
            for table in (self._seen, self._sessions)
        )
        spans_df = ping_spans(pings_df, SESSION_GAP).withColumn(
            "day", utc_date(col("first_at"))
        )
        sessions_df = _merge_spans(spans_df, "route_id", "day").drop("day")
        self._sessions.upsert(
            sessions_df,
            remove=stored_sessions_df.join(sessions_df, _SPAN_KEY, "left_anti"),
        )

    def sessions(self) -> DataFrame:
        return _merge_spans(self._sessions.read(), "route_id").selectExpr(
            "route_id",
            "first_at AS session_start",
            "last_at AS session_end",
            "ping_count",
        )


class UnconfirmedEvents(StreamJob):
    """Tracks stop events with no ping on the same route within `CONFIRMATION_TOLERANCE`.

    A stream-stream join would require a watermark and therefore a limit on lateness. Instead, the
    job stores the first and last ping per route and half-hour bucket, which is enough to classify
    every event exactly. An event stays in `events` until a ping confirms it.
    """

    def __init__(self, location: Location) -> None:
        super().__init__(location)
        event_schema = get_declared_columns(
            "stop_events", "stop_event_id", "route_id", "event_type", _EVENT_TIME
        )
        self.events = DailyStateTable(
            location / "events", event_schema, ["stop_event_id"], _EVENT_TIME
        )
        self._spans = DailyStateTable(
            location / "ping_spans",
            {**_SPAN_COLUMN_TYPES, "slot": "bigint"},
            list(_SPAN_COLUMN_TYPES),
            "first_at",
        )

    def prepare(self, stop_events_df: DataFrame, pings_df: DataFrame) -> DataFrame:
        return multiplex_streams(
            event=filter_not_null(
                filter_occurred_events(stop_events_df), "route_id"
            ).select(*self.events.columns),
            ping=filter_trackable_pings(pings_df).select(
                "route_id", "source_created_at_utc"
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_spans_df = self._spans.upsert(
            ping_spans(demultiplex_batch(batch_df, "ping"), CONFIRMATION_TOLERANCE)
        )
        with Scratch(self.spark) as scratch:
            batch_events_df = scratch.keep(
                demultiplex_batch(batch_df, "event").distinct()
            )
            stored_spans_df = self._spans.around(batch_events_df, _EVENT_TIME, reach=1)
            unconfirmed_df = self.events.around(batch_spans_df, "first_at", reach=1)
            self.events.upsert(
                _join_events_to_spans(batch_events_df, stored_spans_df, "left_anti"),
                remove=_join_events_to_spans(
                    unconfirmed_df, batch_spans_df, "left_semi"
                ),
            )


def _merge_spans(spans_df: DataFrame, *partition_columns: str) -> DataFrame:
    """Merge spans at most `SESSION_GAP` apart. A route has at most one span per gap interval."""
    window_spec = Window.partitionBy(*partition_columns).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("breaks", col("first_at") > max_previous_end + SESSION_GAP)
        .withColumn("session", count_if("breaks").over(window_spec))
        .groupBy(*partition_columns, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("ping_count").alias("ping_count"),
        )
    )


def _join_events_to_spans(
    events_df: DataFrame, spans_df: DataFrame, how: str
) -> DataFrame:
    """Range-join events to spans within the tolerance, using the same and adjacent time buckets."""
    event_time = col("actual_event_at_utc")
    within_tolerance = event_time.between(
        col("first_at") - CONFIRMATION_TOLERANCE,
        col("last_at") + CONFIRMATION_TOLERANCE,
    )
    return join_skewed(
        events_df.withColumn("slot", time_bucket(event_time, CONFIRMATION_TOLERANCE)),
        spans_df.withColumn("slot", expr("explode(array(slot - 1, slot, slot + 1))")),
        ["route_id", "slot"],
        how,
        within_tolerance,
    )
