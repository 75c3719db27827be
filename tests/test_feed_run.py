"""Tests for scheduled feed runs: delivery, run metrics and persisted state."""

import json
import logging
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from haulcast.feeds import MILESTONE, TRACE
from haulcast.feeds.assignment import AssignmentFeed
from haulcast.operators.logs import parse_logs
from haulcast.operators.outcomes import summarize_outcomes
from haulcast.operators.watermarks import read_cursor
from haulcast.plans import feed_run
from haulcast.plans.dispatch import Deployment
from haulcast.plans.feed_run import FeedRun, run_feed
from haulcast.settings import Settings, parse_customer_codes
from haulcast.sources.scratch import Scratch
from haulcast.sources.state import CANDIDATE_COUNT_COLUMNS, RUN_COUNT_COLUMNS, FeedState
from tests.builders import NOW, SETTINGS, StubReceiver, at, table, trace_key, warehouse
from tests.support import collect_sorted_rows


@pytest.fixture
def state(location):
    return FeedState(location)


def counts(summary):
    return [summary[name] for name in RUN_COUNT_COLUMNS]


def trailers(*names):
    return [{"trailer_number": name} for name in names]


def test_empty_run_advances_watermark(spark, state, caplog):
    caplog.set_level(logging.INFO, "haulcast")
    deployment = Deployment(warehouse(spark), state, StubReceiver(), SETTINGS)
    assert counts(run_feed(MILESTONE, deployment, NOW)) == ["no_data", 0, 0, 0, 0, 0, 0]
    assert collect_sorted_rows(state.watermarks.read()) == [
        ("milestone", NOW, "success", NOW)
    ]
    assert state.ledger.exists() and state.ledger.read().isEmpty()

    logs = parse_logs(
        table(spark, "job_logs", [{"log_line": line} for line in caplog.messages])
    )
    assert collect_sorted_rows(logs, "event_name", "feed", "run_started_utc") == [
        ("run_complete", "milestone", NOW),
        ("run_start", "milestone", NOW),
    ]


def test_transient_failure_blocks_watermark_until_replay_succeeds(spark, state):
    pings = [
        *trailers("ok", "ok", "known", "bad", "busy"),
        {"source_created_at_timezone": "?"},
    ]
    ledger = [
        {"natural_key": trace_key("known")},
        {"natural_key": trace_key("ok"), "feed": "old"},
    ]
    watermarks = table(spark, "feed_watermarks", [{"last_synced_at_utc": at(-15)}])
    state.take_over(table(spark, "delivery_ledger", ledger), watermarks)
    receiver = StubReceiver({trace_key("bad"): 400, trace_key("busy"): 503})
    settings = replace(SETTINGS, diagnostics=True)
    deployment = Deployment(
        warehouse(spark, tracking_updates=pings), state, receiver, settings
    )

    failed_summary = run_feed(TRACE, deployment, NOW)
    assert counts(failed_summary) == ["failed_transient", 6, 1, 2, 1, 1, 1]
    assert [failed_summary[name] for name in CANDIDATE_COUNT_COLUMNS] == [6, 6, 0]
    assert collect_sorted_rows(state.watermarks.read()) == collect_sorted_rows(
        watermarks
    )
    trace_ledger_df = state.ledger.read().filter("feed = 'trace'")
    assert dict(
        collect_sorted_rows(trace_ledger_df, "natural_key", "delivery_status")
    ) == {
        trace_key("known"): "sent",
        trace_key("ok"): "sent",
        trace_key("bad"): "failed_permanently",
    }

    receiver.codes.clear()
    replay_summary = run_feed(TRACE, deployment, at(15))
    assert counts(replay_summary) == ["success", 6, 1, 4, 0, 1, 0]
    assert sorted(receiver.received) == sorted(
        map(trace_key, ["ok", "bad", "busy", "busy"])
    )
    assert collect_sorted_rows(
        state.runs.read(), "cursor_start", "watermark_after"
    ) == [
        (at(-20), at(-15)),
        (at(-20), at(15)),
    ]
    assert collect_sorted_rows(state.watermarks.read(), "last_synced_at_utc") == [
        (at(15),)
    ]
    assert collect_sorted_rows(state.quarantine.read(), "source_id", "skip_reason") == [
        (6, "bad_zone")
    ]


def test_run_interrupted_between_writes_sends_no_duplicates(spark, state):
    pings = [{"source_created_at_utc": at(-n)} for n in range(8)]
    receiver = StubReceiver({trace_key(): 400})
    deployment = Deployment(
        warehouse(spark, tracking_updates=pings), state, receiver, SETTINGS
    )
    state.advance_watermark("milestone", at(-60))

    with Scratch(spark) as scratch:
        FeedRun(TRACE, deployment, NOW, scratch).queue()
        assert state.outbox.read("trace").count() == 8 and state.ledger.read().isEmpty()
        second_run = FeedRun(TRACE, deployment, NOW, scratch)
        second_run.deliver(second_run.queue())
        assert state.ledger.read().count() == 8 and state.watermarks.read().count() == 1
    run_feed(TRACE, deployment, NOW)

    keys = sorted(trace_key(time=at(-n)) for n in range(8))
    assert receiver.received == keys
    assert collect_sorted_rows(state.outbox.read("trace"), "natural_key") == [
        (key,) for key in keys
    ]
    watermarks = collect_sorted_rows(
        state.watermarks.read(), "feed", "last_synced_at_utc"
    )
    assert watermarks == [("milestone", at(-60)), ("trace", NOW)]
    for file in Path(state.outbox.location.uri).rglob("*.json"):
        times = [
            json.loads(line)["event_time"] for line in file.read_text().splitlines()
        ]
        assert times == sorted(times)


def test_row_outcomes_match_summary_and_are_overwritten_on_rerun(spark, state):
    duplicate = {"tracking_update_id": 1}
    pings = [
        duplicate,
        duplicate,
        *trailers("known", "busy"),
        {"source_created_at_timezone": "?"},
    ]
    state.take_over(
        table(spark, "delivery_ledger", [{"natural_key": trace_key("known")}])
    )
    receiver = StubReceiver({trace_key("busy"): 503})
    settings = replace(SETTINGS, row_outcomes=True)
    deployment = Deployment(
        warehouse(spark, tracking_updates=pings), state, receiver, settings
    )

    def run_and_collect_outcomes():
        summary = run_feed(TRACE, deployment, NOW)
        outcomes_df = state.row_outcomes("trace", NOW).read()
        recomputed = summarize_outcomes(
            outcomes_df.selectExpr("*", "1 AS row_count")
        ).first()
        assert counts(recomputed) == counts(summary)
        return collect_sorted_rows(
            outcomes_df, "source_id", "outcome", "reason", "response_code", "attempts"
        )

    assert run_and_collect_outcomes() == [
        (1, "dedup", "same_run", None, None),
        (1, "sent", None, 200, 1),
        (3, "dedup", "in_ledger", None, None),
        (4, "transient", None, None, 1),
        (5, "invalid", "bad_zone", None, None),
    ]
    assert len(run_and_collect_outcomes()) == 5


def test_diagnostics_failure_does_not_abort_run(spark, state, monkeypatch, caplog):
    def fail(*_):
        raise RuntimeError("warehouse busy")

    monkeypatch.setattr(feed_run, "count_candidates", fail)
    settings = replace(SETTINGS, diagnostics=True)
    deployment = Deployment(
        warehouse(spark, stop_events=[{}]), state, StubReceiver(), settings
    )
    summary = run_feed(MILESTONE, deployment, NOW)
    assert (summary["rows_sent"], summary["rows_with_ship_id"]) == (1, None)
    assert "warehouse busy" in caplog.text


def test_assignment_feed_runs_on_shared_pipeline(spark, state):
    assignments = [{"driver1_name": "Lee"}, {"driver1_name": "Lee"}, {"route_id": 9}]
    tables = warehouse(spark, driver_assignments=assignments)
    deployment = Deployment(tables, state, StubReceiver(), SETTINGS)
    summary = run_feed(AssignmentFeed(), deployment, NOW)
    assert counts(summary) == ["success", 3, 1, 1, 0, 1, 0]
    queued = collect_sorted_rows(state.outbox.read("assignment"), "payload_json")
    assert queued == [('{"loadNumber":"L1","driver":"Lee"}',)]
    assert collect_sorted_rows(state.quarantine.read(), "skip_reason") == [
        ("missing_load_number",)
    ]


@pytest.mark.parametrize(
    ("feed", "opens"),
    [("recent", at(-65)), ("stale", at(-72 * 60)), ("new", at(-72 * 60))],
)
def test_window_overlaps_watermark_within_max_lookback(spark, feed, opens):
    watermarks = {"recent": at(-60), "stale": at(-72 * 60 + 1)}
    rows = [
        {"feed": name, "last_synced_at_utc": time} for name, time in watermarks.items()
    ]
    cursor = read_cursor(table(spark, "feed_watermarks", rows), feed, NOW, SETTINGS)
    assert cursor == (watermarks.get(feed), (opens, NOW))


def test_rejects_settings_that_would_drop_or_resend_documents():
    assert parse_customer_codes(" A, B,,A ") == ("A", "B")
    with pytest.raises(ValueError, match="no customer"):
        parse_customer_codes(" , ")
    with pytest.raises(ValueError, match="sequence"):
        Settings("ACME")
    with pytest.raises(ValueError, match="retention"):
        Settings(("A",), retention=timedelta(days=3))
    with pytest.raises(ValueError, match="overlap"):
        Settings(("A",), overlap=timedelta(minutes=-1))
