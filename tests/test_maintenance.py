"""Tests for maintenance jobs, focusing on idempotency and resuming after interruption."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulcast.feeds import MILESTONE, TRACE
from haulcast.operators.attempts import aggregate_attempts
from haulcast.operators.logs import parse_logs
from haulcast.plans import catch_up
from haulcast.plans.bundling import queue_trace_batches
from haulcast.plans.cleanup import clean_ledger, vacuum_ledger
from haulcast.plans.dispatch import Deployment
from haulcast.plans.ledger_merge import merge_attempts, with_event_days
from haulcast.plans.log_load import LogStore
from haulcast.plans.ship_id_table import merge_references, get_ship_id_table
from haulcast.sources.outbox import OverwriteOutbox
from haulcast.sources.state import FeedState
from tests.builders import (
    CUSTOMERS,
    NOW,
    SETTINGS,
    StubReceiver,
    at,
    table,
    trace_key,
    warehouse,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def state(location):
    return FeedState(location)


def extract(spark, pings):
    return TRACE.extract(warehouse(spark, tracking_updates=pings), CUSTOMERS)


def test_cleanup_deletes_only_entries_completed_before_cutoff(spark, state):
    entries = [
        {"natural_key": "old", "sent_at_utc": at(-61)},
        {"natural_key": "old failure", "sent_at_utc": None, "failed_at_utc": at(-61)},
        {"natural_key": "at cutoff", "sent_at_utc": at(-60)},
        {"natural_key": "sent later", "failed_at_utc": at(-61)},
        {"natural_key": "untimed", "sent_at_utc": None},
        {"natural_key": "other feed", "feed": "tender", "sent_at_utc": at(-61)},
        {"natural_key": "unnamed feed", "feed": "", "sent_at_utc": at(-61)},
    ]
    state.take_over(table(spark, "delivery_ledger", entries))
    assert collect_sorted_rows(clean_ledger(state, NOW, timedelta(hours=1))) == [
        ("", 0, 1, at(-61), 2),
        ("tender", 0, 1, at(-61), 2),
        ("trace", 2, 3, at(-60), 2),
    ]
    assert (
        collect_sorted_rows(
            clean_ledger(state, NOW, timedelta(hours=1)), "total_deleted"
        )
        == [(0,)] * 3
    )
    assert state.ledger.read().filter("natural_key LIKE 'old%'").isEmpty()


def test_cleanup_skips_rewrite_until_expiry_and_reports_emptied_feed(spark, state):
    state.take_over(table(spark, "delivery_ledger", [{"sent_at_utc": at(-60)}]))
    files = set(Path(state.ledger.location.uri).rglob("*"))
    assert collect_sorted_rows(clean_ledger(state, NOW, timedelta(hours=1))) == [
        ("trace", 0, 1, at(-60), 0)
    ]
    assert set(Path(state.ledger.location.uri).rglob("*")) == files
    assert collect_sorted_rows(clean_ledger(state, at(1), timedelta(hours=1))) == [
        ("trace", 1, 0, None, 1)
    ]
    assert state.ledger.read().isEmpty()


def test_vacuum_deletes_only_its_own_stale_files_after_grace_period(spark, state):
    def get_stored_keys_and_size():
        files = list(Path(state.ledger.location.uri).rglob("*.parquet"))
        keys = [
            key for file in files for key in pq.ParquetFile(file).read()["natural_key"]
        ]
        return sorted(map(str, keys)), sum(file.stat().st_size for file in files)

    expired = [
        {"natural_key": trace_key(str(n)), "sent_at_utc": at(-61)} for n in range(200)
    ]
    state.take_over(table(spark, "delivery_ledger", [*expired, {"natural_key": "k"}]))
    _, initial_size = get_stored_keys_and_size()
    merge_attempts(state, table(spark, "delivery_attempts", [{"response_code": 202}]))
    clean_ledger(state, NOW, timedelta(hours=1))
    before = get_stored_keys_and_size()
    assert (
        vacuum_ledger(state, timedelta(hours=1)) == []
        and get_stored_keys_and_size() == before
    )
    assert (
        len(vacuum_ledger(FeedState(state.location), timedelta(0))) == 2
        and get_stored_keys_and_size() == before
    )

    for _ in range(2):
        assert vacuum_ledger(state, timedelta(0)) == []
        assert (
            get_stored_keys_and_size()[0] == ["k"]
            and get_stored_keys_and_size()[1] < initial_size
        )
        assert collect_sorted_rows(
            state.ledger.read(), "natural_key", "response_code"
        ) == [("k", 202)]


def test_ledger_import_and_merge_preserve_source_event_day(spark, state):
    event_times = {
        name: at(-1440 * n) for n, name in enumerate(["kept", "replaced", "inserted"])
    }
    pings = [
        {"trailer_number": name, "source_created_at_utc": time}
        for name, time in event_times.items()
    ]
    tables = warehouse(spark, tracking_updates=pings)
    unchanged, updated, inserted = (
        {"natural_key": trace_key(*item)} for item in event_times.items()
    )
    ledger = table(
        spark, "delivery_ledger", [unchanged, updated, {"natural_key": "sourceless"}]
    )
    state.take_over(with_event_days(ledger, tables, CUSTOMERS))
    merge_attempts(state, table(spark, "delivery_attempts", [updated]))
    attempts = with_event_days(
        table(spark, "delivery_attempts", [inserted]), tables, CUSTOMERS
    )
    merge_attempts(state, attempts)
    assert dict(
        collect_sorted_rows(state.ledger.read(), "natural_key", "event_day")
    ) == {
        "sourceless": None,
        **{trace_key(name, time): time.date() for name, time in event_times.items()},
    }


def test_first_terminal_response_within_attempt_limit_determines_status(spark):
    responses = {
        "late": {5: 503, 6: 200},
        "retried": {1: None, 3: 400, 4: 200},
        "beyond": {6: 200},
    }
    attempts = [
        {
            "natural_key": key,
            "attempt_no": n,
            "attempted_at_utc": at(n),
            "response_code": code,
        }
        | {"response_body": "x" * 32_001}
        for key, codes in responses.items()
        for n, code in codes.items()
    ]
    results = aggregate_attempts(table(spark, "delivery_attempts", attempts * 2))
    assert [row[2:] for row in collect_sorted_rows(results)] == [
        ("late", "failed_transient", None, None, 5, at(5)),
        (
            "retried",
            "failed_permanently",
            400,
            "x" * 32_000 + "...[truncated]",
            3,
            at(3),
        ),
    ]


def test_ledger_merge_handles_out_of_order_attempts(spark, state):
    state.take_over(
        table(spark, "delivery_ledger", [{"natural_key": "k", "sent_at_utc": at(999)}])
    )
    terminal_attempt = {
        "attempt_no": 2,
        "response_code": 400,
        "response_body": "é" * 9000,
    }
    for attempt in (
        {"attempt_no": 3},
        terminal_attempt,
        {"run_started_utc": at(-15)},
        {"run_started_utc": at(15), "response_code": 503},
        terminal_attempt,
    ):
        merge_attempts(state, table(spark, "delivery_attempts", [attempt]))
    expected = (
        "trace",
        "k",
        "failed_permanently",
        400,
        "é" * 8000,
        None,
        NOW,
        NOW,
        2,
        None,
    )
    assert collect_sorted_rows(state.ledger.read()) == [expected]


def test_stale_or_duplicate_reference_does_not_overwrite_ship_id(spark, location):
    ship_ids = get_ship_id_table(location)
    for value, minute in [("a", 1), ("b", 1), ("z", 0), ("b", 1)]:
        reference = {"reference_value": value, "updated_at_utc": at(minute)}
        merge_references(ship_ids, table(spark, "order_references", [reference]))
    assert collect_sorted_rows(ship_ids.read()) == [(1, "b", at(1))]


def test_milestone_file_is_sorted_by_update_time(spark, location):
    events = [
        {"actual_event_at_utc": at(n), "updated_at_utc": at(-n)} for n in range(20)
    ]
    milestones_df = MILESTONE.extract(warehouse(spark, stop_events=events), CUSTOMERS)
    ledger = table(spark, "delivery_ledger", [])
    catch_up.write_pending(
        MILESTONE, milestones_df, ledger, OverwriteOutbox(location), NOW
    )
    (file,) = Path(location.uri, "feed=milestone/run=20260402T120000").rglob("*.json")
    source_ids = [
        json.loads(line)["source_id"] for line in file.read_text().splitlines()
    ]
    assert source_ids == list(range(20, 0, -1))


def test_resumed_backfill_queues_each_key_once(spark, state):
    pings = [
        {"source_created_at_utc": time}
        for time in (at(-1440), at(-1), at(0), at(1), None)
    ]
    ledger = table(spark, "delivery_ledger", [{"natural_key": trace_key()}])
    catch_up.backfill(TRACE, extract(spark, pings[:2]), ledger, state)
    assert collect_sorted_rows(
        catch_up.backfill(TRACE, extract(spark, pings), ledger, state)
    ) == [
        ("trace", at(-1440).date(), 1, 0, 1, 1),
        ("trace", NOW.date(), 3, 1, 2, 1),
    ]
    assert collect_sorted_rows(state.quarantine.read(), "skip_reason") == [
        ("missing_time",)
    ]
    assert not state.ledger.exists() and not state.watermarks.exists()

    receiver = StubReceiver({trace_key(time=at(1)): 503})
    deployment = Deployment(warehouse(spark), state, receiver, SETTINGS)
    results = [
        catch_up.deliver_queued(TRACE, state.backfilled, deployment, at(n))
        for n in (0, 1)
    ]
    assert results == [{"sent": 2, "failed_transient": 1}, {"failed_transient": 1}]


def test_interrupted_redrive_completes_on_rerun(spark, state, monkeypatch):
    def interrupt(_):
        raise InterruptedError

    rejected = {"delivery_status": "failed_permanently"}
    entries = [rejected | {"natural_key": key} for key in (trace_key(), "gone")]
    state.take_over(
        table(spark, "delivery_ledger", [*entries, {"natural_key": trace_key("T2")}])
    )
    traces_df = extract(spark, [{}, {}, {"trailer_number": "T2"}])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(state.ledger, "remove", interrupt)
        catch_up.redrive_rejected(TRACE, traces_df, state, NOW)
    assert state.ledger.read().count() == 3

    for started_at in (at(1), NOW):
        report = catch_up.redrive_rejected(TRACE, traces_df, state, started_at)
        dispositions = collect_sorted_rows(report, "disposition", "natural_key")
        assert dispositions == [("no_source", "gone"), ("requeued", trace_key())]
    assert collect_sorted_rows(state.redriven.read("trace"), "natural_key") == [
        (trace_key(),)
    ]
    assert collect_sorted_rows(state.ledger.read(), "natural_key") == [
        (trace_key("T2"),),
        ("gone",),
    ]


def test_batches_contain_all_traces_in_order(spark, location):
    times = [at(minute) for minute in range(205)]
    traces_df = extract(
        spark, [{"source_created_at_utc": time} for time in reversed(times)]
    )
    batches = queue_trace_batches(
        traces_df, table(spark, "delivery_ledger", []), location, NOW
    )
    payloads = [
        json.loads(text)
        for _, text in collect_sorted_rows(batches, "batch_no", "payload_json")
    ]
    assert [len(payload["traces"]) for payload in payloads] == [100, 100, 5]
    assert {(payload["loadNumber"], payload["source"]) for payload in payloads} == {
        ("S1", "carrier")
    }
    trace_times = [
        trace["time"]["dateTime"] for payload in payloads for trace in payload["traces"]
    ]
    assert trace_times == [f"{time.isoformat()}Z" for time in times]


def test_log_load_is_idempotent(spark, location):
    run_fields = {"feed": "trace", "run_started": "2026-04-02T14:00:00+02:00"}
    response = {"event": "receiver_response", "status": "sent", "attempts": "many"}
    # The last line is intentionally truncated.
    lines = [
        json.dumps(run_fields | response),
        json.dumps(run_fields | {"event": "row_skipped_dedup"}),
        '{"feed',
    ]
    logs = table(spark, "job_logs", [{"log_line": line} for line in lines])
    store = LogStore(location)
    for _ in range(2):
        store.load_lines(logs.union(logs))
        store.load_run_metrics(logs)
    assert collect_sorted_rows(
        store.all_lines(), "log_id", "is_malformed", "delivery_status", "attempts"
    ) == [
        (1, False, "sent", None),
        (2, False, None, None),
        (3, True, None, None),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "log_line") == [('{"feed',)]
    assert collect_sorted_rows(store.run_metrics.read()) == [
        ("trace", NOW, "success", 2, 1, 1, 0, 0, 0)
    ]


def test_parse_logs_nulls_mistyped_fields_and_accepts_timestamps_without_seconds(spark):
    fields = {
        "feed": {"a": 1},
        "event": ["x"],
        "level": "[x]",
        "status": None,
        "attempts": [1],
    }
    times = {"timestamp": "2026-04-02T12:00Z", "run_started": "2026-04-02T07:01-05:00"}
    logs = table(spark, "job_logs", [{"log_line": json.dumps(fields | times)}])
    columns = (
        "is_malformed",
        "feed",
        "event_name",
        "log_level",
        "delivery_status",
        "attempts",
    )
    assert collect_sorted_rows(
        parse_logs(logs), *columns, "logged_at_utc", "run_started_utc"
    ) == [(False, None, None, "[x]", None, None, NOW, at(1))]
