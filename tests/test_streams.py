"""Tests for streaming jobs with late data, duplicate rows, restarts and replayed batches."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from haulcast.feeds import TRACE
from haulcast.plans.dispatch import Deployment
from haulcast.queries import streams
from haulcast.sources.state import RUN_COUNT_COLUMNS, FeedState
from haulcast.streaming.answers import DeliveryHealth
from haulcast.streaming.base import run_available, read_table_stream
from haulcast.streaming.dedup import StreamDeduplicator
from haulcast.streaming.feed import FeedStream
from haulcast.streaming.held_events import HeldEvents
from haulcast.streaming.tracking import (
    LatestPositions,
    TrackingSessions,
    UnconfirmedEvents,
)
from tests.builders import (
    CUSTOMERS,
    SETTINGS,
    StubReceiver,
    at,
    table,
    trace_key,
    warehouse,
)
from tests.support import (
    assert_same_table,
    override_spark_conf,
    collect_sorted_rows,
    run_named_sql,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class MicroBatchRunner:
    """Run one micro-batch per call, restarting the job from its checkpoint each time."""

    def __init__(self, job, *tables):
        self.job = job
        self.folders = {name: job.location / "arrivals" / name for name in tables}
        for folder in self.folders.values():
            folder.make_folder()

    def __call__(self, **tables):
        for name, rows in tables.items():
            batch_df = table(self.job.spark, name, rows).coalesce(1)
            batch_df.write.mode("append").parquet(self.folders[name].uri)
        inputs = [
            read_table_stream(folder, name) for name, folder in self.folders.items()
        ]
        run_available(self.job.writer(*inputs))

    def stopping_after(self, target, method_name, **tables):
        """Run a micro-batch, inject a failure after `method_name` returns, then restart the job."""
        original_method = getattr(target, method_name)

        def call_then_fail(*args, **kwargs):
            original_method(*args, **kwargs)
            raise InterruptedError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(target, method_name, call_then_fail)
            self(**tables)
        self()


def ping(update_id, minute, **overrides):
    return {
        "tracking_update_id": update_id,
        "source_created_at_utc": at(minute),
        **overrides,
    }


def test_late_ping_does_not_overwrite_newer_position(location):
    job = LatestPositions(location)
    run_batch = MicroBatchRunner(job, "tracking_updates")
    run_batch(tracking_updates=[ping(2, 10), ping(1, 10), ping(3, 0, route_id=2)])
    run_batch(
        tracking_updates=[
            ping(4, 5),
            ping(5, 20, is_deleted=None),
            ping(6, 1, route_id=2),
        ]
    )
    assert collect_sorted_rows(
        job.positions.read(), "route_id", "tracking_update_id"
    ) == [(1, 2), (2, 6)]


def test_late_ping_merges_two_sessions(location):
    job = TrackingSessions(location)
    run_batch = MicroBatchRunner(job, "tracking_updates")
    run_batch(tracking_updates=[ping(1, 0), ping(1, 0), ping(2, 180), ping(3, 270.001)])
    assert job.sessions().count() == 3
    run_batch.stopping_after(
        job, "apply", tracking_updates=[ping(4, 90), ping(2, 180), ping(5, -1)]
    )
    assert collect_sorted_rows(job.sessions()) == [
        (1, at(-1), at(180), 4),
        (1, at(270.001), at(270.001), 1),
    ]


def test_ping_confirms_event_regardless_of_arrival_order(location):
    job = UnconfirmedEvents(location)
    run_batch = MicroBatchRunner(job, "stop_events", "tracking_updates")
    events = [
        {"actual_event_at_utc": at(minute)} for minute in (30, 30.001, 170, 169.999)
    ]
    run_batch(
        tracking_updates=[
            ping(1, 0),
            ping(2, 170, route_id=2),
            ping(3, 170, is_deleted=True),
        ]
    )
    run_batch(stop_events=events)
    assert collect_sorted_rows(job.events.read(), "stop_event_id") == [(2,), (3,), (4,)]
    run_batch.stopping_after(
        job, "apply", tracking_updates=[ping(4, 200)], stop_events=events
    )
    assert collect_sorted_rows(job.events.read(), "stop_event_id") == [(2,), (4,)]


def test_held_event_is_released_once(spark, location):
    job = HeldEvents(warehouse(spark, freight_orders=[{}, {}]), CUSTOMERS, location)
    run_batch = MicroBatchRunner(job, "stop_events", "order_references")
    run_batch(
        stop_events=[{}], order_references=[{"order_id": 2, "reference_value": " "}]
    )
    assert collect_sorted_rows(job.pairs(), "hold_state") == [("held",), ("held",)]
    run_batch.stopping_after(job, "apply", order_references=[{}])
    run_batch(stop_events=[{}, {}], order_references=[{"reference_value": "S2"}])
    assert collect_sorted_rows(job.pairs()) == [
        (1, 1, "released", "S1", 1),
        (1, 2, "held", None, None),
        (2, 1, "released", "S2", 2),
        (2, 2, "held", None, None),
    ]


def test_health_windows_count_late_responses_and_ignore_duplicates(location):
    job = DeliveryHealth(location)
    run_batch = MicroBatchRunner(job, "delivery_attempts")
    accepted = [{"natural_key": key, "attempted_at_utc": at(15)} for key in "abcd"]
    run_batch(delivery_attempts=accepted)
    run_batch.stopping_after(
        job, "apply", delivery_attempts=[*accepted, {"response_code": None}]
    )
    assert collect_sorted_rows(
        job.windows.read(), "window_start", "attempt_count", "is_alert"
    ) == [
        (at(-45), 1, True),
        *((at(minute), 5, False) for minute in (-30, -15, 0)),
        (at(15), 4, False),
    ]


def test_dedup_retains_keys_until_expiry_and_accepts_late_rows(spark, location):
    job = StreamDeduplicator(TRACE, warehouse(spark), SETTINGS, location)
    run_batch = MicroBatchRunner(job, "tracking_updates")
    for batch in (
        {-600_000: "T0"},
        {0: "T1"},
        {71: "T1", 200: "T2"},
        {201: "T1", 1: "T3"},
    ):
        pings = [
            ping(hour, -9e6, trailer_number=trailer, updated_at_utc=at(60 * hour))
            for hour, trailer in batch.items()
        ]
        run_batch(tracking_updates=pings * 2)
        run_available(job.filter_writer())
    assert collect_sorted_rows(job.passed(), "source_id") == [
        (-600_000,),
        (0,),
        (1,),
        (200,),
        (201,),
    ]


def test_future_timestamp_neither_triggers_nor_blocks_key_expiry(spark, location):
    job = StreamDeduplicator(TRACE, warehouse(spark), SETTINGS, location)
    run_batch = MicroBatchRunner(job, "tracking_updates")
    start = datetime(2020, 1, 1)
    for batch in ({0: "T1"}, {9_000_000: "T2"}, {1: "T1"}, {200: "T3"}, {201: "T1"}):
        pings = [
            ping(
                hour,
                0,
                trailer_number=trailer,
                updated_at_utc=start + timedelta(hours=hour),
            )
            for hour, trailer in batch.items()
        ]
        run_batch(tracking_updates=pings)
        run_available(job.filter_writer())
    assert collect_sorted_rows(job.passed(), "source_id") == [
        (0,),
        (200,),
        (201,),
        (9_000_000,),
    ]


@pytest.mark.parametrize(
    "kind", [TrackingSessions, UnconfirmedEvents, DeliveryHealth, HeldEvents]
)
def test_batch_prunes_unrelated_day_partitions(spark, location, kind):
    def make_rows_for_day(day):
        return {
            "tracking_updates": [ping(day, 1440 * day)],
            "stop_events": [
                {"stop_event_id": day, "actual_event_at_utc": at(1440 * day + 99)}
            ],
            "delivery_attempts": [
                {"natural_key": str(day), "attempted_at_utc": at(1440 * day)}
            ],
            "order_references": [{}],
        }

    tables = {
        TrackingSessions: ["tracking_updates"],
        UnconfirmedEvents: ["stop_events", "tracking_updates"],
        DeliveryHealth: ["delivery_attempts"],
        HeldEvents: ["stop_events", "order_references"],
    }[kind]
    job = (
        kind(warehouse(spark), CUSTOMERS, location)
        if kind is HeldEvents
        else kind(location)
    )
    run_batch = MicroBatchRunner(job, *tables)
    run_batch(**{name: make_rows_for_day(0)[name] for name in tables})
    # Corrupt the first day's files so that any read of that partition fails.
    first_day_files = list(Path(location.uri).rglob("day=2026-04-02/*.parquet"))
    for file in first_day_files:
        file.write_bytes(b"x" * file.stat().st_size)
    run_batch(**{name: make_rows_for_day(2)[name] for name in tables})
    assert first_day_files and list(
        Path(location.uri).rglob("day=2026-04-04/*.parquet")
    )


@pytest.fixture
def busy_stream(spark, location):
    receiver = StubReceiver({trace_key("busy"): 503})
    state = FeedState(location)
    job = FeedStream(TRACE, Deployment(warehouse(spark), state, receiver, SETTINGS))
    return job, state, receiver


@pytest.mark.parametrize("write", ["outbox", "ledger", "pending", "summaries"])
def test_restart_after_any_write_preserves_batch_counts(busy_stream, write):
    job, state, receiver = busy_stream
    target, method_name = {
        "outbox": (state.outbox, "add"),
        "ledger": (state.ledger, "upsert"),
        "pending": (job.pending, "replace"),
        "summaries": (job.summaries, "upsert"),
    }[write]
    pings = [{}, {}, {"trailer_number": "busy"}, {"source_created_at_utc": None}]
    MicroBatchRunner(job, "tracking_updates").stopping_after(
        target, method_name, tracking_updates=pings
    )
    assert collect_sorted_rows(job.summaries.read(), *RUN_COUNT_COLUMNS) == [
        ("failed_transient", 4, 1, 1, 0, 1, 1)
    ]
    assert sorted(receiver.received) == sorted([trace_key(), trace_key("busy")])
    assert collect_sorted_rows(job.pending.read(), "natural_key") == [
        (trace_key("busy"),)
    ]


def test_checkpoint_reset_skips_no_rows_and_idle_run_retries_pending(busy_stream):
    job, _, receiver = busy_stream
    run_batch = MicroBatchRunner(job, "tracking_updates")
    run_batch(tracking_updates=[{}])
    (job.location / "progress").move_to(job.location / "earlier_progress")
    run_batch(tracking_updates=[ping(2, 0, trailer_number="busy")])
    assert collect_sorted_rows(job.queued_documents(), "outcome") == [
        ("pending",),
        ("sent",),
    ]
    assert collect_sorted_rows(job.summaries.read(), "batch_id", "rows_seen") == [
        (0, 1),
        (0, 2),
    ]

    receiver.codes.clear()
    job.run_once(
        read_table_stream(run_batch.folders["tracking_updates"], "tracking_updates")
    )
    assert collect_sorted_rows(job.queued_documents(), "outcome") == [
        ("sent",),
        ("sent",),
    ]
    assert receiver.received.count(trace_key()) == 1 and job.pending.read().isEmpty()


def test_feed_stream_enqueues_once_retries_and_refreshes_lookups(spark, location):
    references = [{}]
    tables = warehouse(spark, order_references=references)
    state = FeedState(location)
    receiver = StubReceiver({trace_key("busy"): 503})
    job = FeedStream(TRACE, Deployment(tables, state, receiver, SETTINGS))
    run_batch = MicroBatchRunner(job, "tracking_updates")
    pings = [{}, {"trailer_number": "busy"}, {"source_created_at_utc": None}]

    run_batch.stopping_after(state.ledger, "upsert", tracking_updates=pings)
    assert collect_sorted_rows(job.queued_documents(), "outcome") == [
        ("pending",),
        ("sent",),
    ]
    receiver.codes.clear()
    run_batch.stopping_after(job, "apply", tracking_updates=pings)
    references.append({"reference_value": "S2"})
    run_batch(tracking_updates=[ping(4, 1)])

    outcomes = collect_sorted_rows(job.queued_documents(), "ship_id", "outcome")
    assert outcomes == [("S1", "sent"), ("S1", "sent"), ("S2", "sent")]
    assert receiver.received.count(trace_key()) == 1 and job.pending.read().isEmpty()
    assert collect_sorted_rows(job.summaries.read(), "batch_id", "run_status") == [
        (0, "failed_transient"),
        (1, "success"),
        (2, "success"),
    ]
    assert collect_sorted_rows(state.quarantine.read(), "skip_reason") == [
        ("missing_time",)
    ]


@pytest.mark.parametrize(
    ("feed", "query"),
    [
        ("trace", streams.stream_trace_feed),
        ("milestone", streams.stream_milestone_feed),
    ],
)
def test_streaming_feed_documents_match_batch_output(spark, data_root, feed, query):
    data_dir = f"{data_root}/sf0.001"
    feed_filter = f"WHERE feed = '{feed}'"
    result = query(spark, data_dir)
    expected = run_named_sql(
        data_dir, "streamed_documents", "* EXCLUDE (feed)", feed_filter
    )
    assert_same_table(result.drop("payload_json"), expected)
    candidates = run_named_sql(
        data_dir, "checked_rows", "natural_key, payload_json", feed_filter
    ).to_pylist()
    assert set(collect_sorted_rows(result, "natural_key", "payload_json")) <= {
        (*r.values(),) for r in candidates
    }


def test_stream_dedup_preserves_all_keys(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected = run_named_sql(
        data_dir,
        "checked_rows",
        """natural_key, ship_id, event_time,
           if(max(updated_at_utc) - min(updated_at_utc) < INTERVAL 72 HOUR, 1,
              count(DISTINCT updated_at_utc)) AS most""",
        """WHERE feed = 'trace' AND natural_key IS NOT NULL AND updated_at_utc IS NOT NULL
           GROUP BY ALL ORDER BY natural_key""",
    )
    result = streams.stream_dedup(spark, data_dir)
    assert_same_table(result.drop("times_passed"), expected.drop_columns("most"))
    for row, max_count in zip(
        collect_sorted_rows(result), expected["most"].to_pylist(), strict=True
    ):
        assert 1 <= row[3] <= max_count


def test_events_remain_held_only_when_order_has_no_ship_id(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = run_named_sql(
        data_dir,
        "candidate_pairs",
        """DISTINCT source_id AS stop_event_id, order_id,
           if(ship_id IS NULL, 'held', 'released') AS hold_state""",
        "WHERE feed = 'milestone' AND is_customer",
    )
    result = streams.stream_held_events(spark, data_dir)
    assert_same_table(result.drop("ship_id"), expected)
    valid_ship_ids = run_named_sql(
        data_dir, "usable_ship_ids", "order_id, ship_id"
    ).to_pylist()
    released = collect_sorted_rows(
        result.filter("hold_state = 'released'"), "order_id", "ship_id"
    )
    assert set(released) <= {(*row.values(),) for row in valid_ship_ids}
