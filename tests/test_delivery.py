"""Tests for delivery and retries. Transports and responses are mocked; no connection is opened."""

import http.client
import time
from collections import Counter
from unittest.mock import Mock

import pytest

from haulcast.delivery.posting import (
    UNEXPECTED_ERROR,
    HttpTransport,
    PostingPolicy,
    post_document,
)
from haulcast.delivery.receivers import LiveReceiver
from haulcast.feeds import TRACE
from haulcast.plans.dispatch import Deployment
from haulcast.plans.feed_run import run_feed
from haulcast.sources.state import FeedState
from tests.builders import NOW, SETTINGS, at, trace_key, warehouse
from tests.support import collect_sorted_rows

DOCUMENT = {
    "natural_key": "k",
    "endpoint": "/loads/trace-requests",
    "payload_json": '{"a":"é"}',
}


def simulate_delivery(*responses, policy=PostingPolicy()):
    transport, delays = Mock(), []
    transport.post.side_effect = [
        r if isinstance(r, Exception) else (r, "body") for r in responses
    ]
    attempts = list(post_document(DOCUMENT, transport, policy, delays.append))
    assert [attempt["attempt_no"] for attempt in attempts] == list(
        range(1, len(attempts) + 1)
    )
    return [attempt["response_code"] for attempt in attempts], delays


@pytest.mark.parametrize("code", [200, 202, 400, 401, 102, 600])
def test_terminal_status_is_not_retried(code):
    assert simulate_delivery(code, 200) == ([code], [])


@pytest.mark.parametrize("code", [301, 408, 425, 429, 500, 503])
def test_transient_status_is_retried(code):
    assert simulate_delivery(code, 200, 200)[0] == [code, 200]


def test_exponential_backoff_is_capped_and_stops_at_max_attempts():
    codes, delays = simulate_delivery(
        *[TimeoutError()] * 9, policy=PostingPolicy(max_attempts=7)
    )
    assert codes == [None] * 7
    assert [int(delay) for delay in delays] == [1, 2, 4, 8, 16, 16] and max(
        delays
    ) == 16


def test_unexpected_exception_is_not_retried():
    assert simulate_delivery(KeyError("bug"), 200) == ([UNEXPECTED_ERROR], [])


def test_http_transport_reuses_connection_and_reconnects_after_error(monkeypatch):
    connect = Mock()
    response = Mock(status=301, read=lambda: "déplacé".encode())
    connect.return_value.getresponse.side_effect = [
        response,
        http.client.BadStatusLine("?"),
        response,
    ]
    monkeypatch.setattr(http.client, "HTTPSConnection", connect)
    # Dummy API key, not a real credential.
    transport = HttpTransport(
        "https://receiver.example/v1/", {"X-Api-Key": "not-a-key"}, timeout=7
    )

    assert transport.post("/loads", "k", '"é"') == (301, "déplacé")
    with pytest.raises(OSError, match="BadStatusLine"):
        transport.post("/loads", "k", '"é"')
    connect.assert_called_once_with("receiver.example", None, timeout=7)
    transport.post("/loads", "k", '"é"')
    assert connect.call_count == 2

    method, path, body, headers = connect.return_value.request.call_args.args
    assert (method, path, body) == ("POST", "/v1/loads", '"é"'.encode())
    assert (headers["X-Api-Key"], headers["Idempotency-Key"]) == ("not-a-key", "k")
    with pytest.raises(ValueError, match="http"):
        HttpTransport("receiver.example", {})


def test_run_posts_from_executors_within_concurrency_limit(spark, location, tmp_path):
    failing_key = trace_key("T0")
    request_log = tmp_path / "journal"

    class StubTransport:
        def post(self, endpoint, natural_key, body):
            started_at = time.monotonic()
            time.sleep(0.02)
            with request_log.open("a") as log_file:
                log_file.write(f"{started_at} {time.monotonic()}\n")
            return 503 if natural_key == failing_key else 200, endpoint

        def close(self):
            pass

    tables = warehouse(
        spark, tracking_updates=[{"trailer_number": f"T{n}"} for n in range(40)]
    )
    policy = PostingPolicy(in_flight=3, first_wait=0.001)
    receiver = LiveReceiver(StubTransport(), location / "attempts", policy)
    state = FeedState(location)
    summary = run_feed(TRACE, Deployment(tables, state, receiver, SETTINGS), NOW)

    assert (summary["rows_sent"], summary["rows_transient_failed"]) == (39, 1)
    intervals = [
        tuple(map(float, line.split())) for line in request_log.read_text().splitlines()
    ]
    assert len(intervals) == receiver.attempts().count() == 39 + 5
    assert (
        max(sum(start <= t < end for start, end in intervals) for t, _ in intervals)
        <= 3
    )
    assert state.ledger.read().first().response_body == "/loads/trace-requests"


def test_interrupted_run_resends_one_batch_and_document_error_does_not_block_others(
    spark, location, tmp_path, monkeypatch
):
    keys = [trace_key(time=at(n - 10)) for n in range(10)]
    request_log = tmp_path / "journal"

    class StubTransport:
        def post(self, endpoint, natural_key, body):
            with request_log.open("a") as log_file:
                log_file.write(f"{natural_key}\n")
            if natural_key == keys[1]:
                raise ValueError("cannot encode")
            return 200, ""

        def close(self):
            pass

    def fail_on_second_batch(*args):
        attempts = original_answer(*args)
        if len(request_log.read_text().split()) > 4:
            raise InterruptedError
        return attempts

    pings = [{"source_created_at_utc": at(n - 10)} for n in range(10)]
    receiver = LiveReceiver(
        StubTransport(), location / "attempts", PostingPolicy(portion=4)
    )
    state = FeedState(location)
    original_answer = LiveReceiver.answer
    deployment = Deployment(
        warehouse(spark, tracking_updates=pings), state, receiver, SETTINGS
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LiveReceiver, "answer", fail_on_second_batch)
        run_feed(TRACE, deployment, NOW)
    assert collect_sorted_rows(state.ledger.read(), "natural_key") == [
        (key,) for key in sorted(keys[:4])
    ]

    assert run_feed(TRACE, deployment, at(1))["run_status"] == "success"
    assert Counter(request_log.read_text().split()) == Counter(keys + keys[4:8])
    rejected = state.ledger.read().filter("delivery_status <> 'sent'")
    assert collect_sorted_rows(rejected, "natural_key", "response_body") == [
        (keys[1], "ValueError: cannot encode")
    ]
