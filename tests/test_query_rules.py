"""Tests for report query rules using small synthetic inputs and hand-computed results."""

import json
from datetime import datetime, timedelta

import pytest

from haulcast.sources.warehouse import Warehouse
from tests.builders import NOW, at, hash_key, trace_key, warehouse
from tests.support import QUERIES, collect_sorted_rows

TODAY, YESTERDAY = NOW.date(), at(-1440).date()
IN_SCOPE_CUSTOMER = {"customer_code": "ALVOQ"}
RESUMED = datetime(2026, 3, 10)
TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, monkeypatch):
    """Return a query runner whose tables default to one shipment for an in-scope customer."""

    def run_query(name, *columns, **tables):
        fake_warehouse = warehouse(
            spark, **{"freight_orders": [IN_SCOPE_CUSTOMER]} | tables
        )
        monkeypatch.setattr(Warehouse, "from_folder", lambda *_: fake_warehouse)
        return collect_sorted_rows(QUERIES[name](spark, "unused"), *columns)

    return run_query


def make_rows(column, *values, **common):
    return [{column: value, **common} for value in values]


def milestone_key(event_type="Driver Arrival", time=NOW, ship_id="S1"):
    return hash_key("milestone", ship_id, event_type, time.isoformat())


def test_source_orphans(run):
    actual = run(
        "source_orphans",
        tracking_updates=make_rows("route_id", 1, None, 7, 7, 8, is_deleted=True),
        freight_orders=make_rows("load_number", "L1", "L1", "l1"),
    )
    assert len(actual) == 9 and {
        ("tracking_updates", "route_id", 5, 1, 3, 2),
        ("routes", "load_number", 1, 0, 0, 0),
        ("freight_orders", "load_number", 3, 0, 1, 1),
        ("stop_events", "route_id", 0, 0, 0, 0),
    } <= set(actual)


def test_customer_code_list(run):
    orders = make_rows("load_number", "L1", "L1", "l1", None, **IN_SCOPE_CUSTOMER)
    orders += make_rows("customer_code", " alvoq ", "\tALVOQ", "Cevaro", None)
    assert run("customer_code_list", freight_orders=orders) == [
        ("ALVOQ", 4, 2, 1),
        ("BRUNTIX", 0, 0, 0),
        ("CEVARO", 0, 0, 1),
        ("NOSUCH", 0, 0, 0),
    ]


def test_event_code_usage(run):
    events = make_rows("late_arrival_reason_code", None, "", "NS", " ") + [
        {"stop_event_id": 1}
    ]
    events += make_rows("event_type", None, "", "driver arrival", "Notification")
    assert run("event_code_usage", stop_events=events) == [
        (None, "NS", "A9", False, 1),
        ("", "NS", "A9", False, 1),
        ("Driver Arrival", " ", "X3", True, 1),
        ("Driver Arrival", "NS", "X3", True, 3),
        ("Notification", "NS", "A9", True, 1),
        ("driver arrival", "NS", "A9", False, 1),
    ]


def test_ship_id_lookup(run):
    references = [
        {},
        {"is_deleted": None},
        {"reference_type": "SHIP ID"},
        {"order_id": 9},
    ]
    references += make_rows("reference_value", " ", " ", None, order_id=2)
    tables = {"routes": [{}, {}], "freight_orders": [{}, {"load_number": None}]}
    columns = ("ship_id", "order_id", "route_id")
    actual = run("ship_id_lookup", *columns, order_references=references, **tables)
    assert actual == [(" ", 2, None), (" ", 2, None), ("S1", 1, 1), ("S1", 1, 2)]


def test_reference_type_counts(run):
    references = [
        *make_rows("reference_type", "PO", "PO", None, None, "po"),
        {"is_deleted": None},
    ]
    actual = run("reference_type_counts", order_references=references)
    assert actual == [(None, 2, 1), ("PO", 2, 1), ("po", 1, 3)]


def test_reference_search(run):
    references = [
        {"is_deleted": None},
        *make_rows("reference_type", None, "PO", "ownerSHIP"),
    ]
    references += make_rows(
        "order_reference_id", 5, 5, *range(20, 5, -1), reference_value=None
    )
    actual = run("reference_search", "order_reference_id", order_references=references)
    assert actual == [(n,) for n in range(4, 14)]


def test_route_equipment(run):
    events = [
        {"trailer_numbers": "T9,T1", "tractor_number": "b"},
        {"trailer_numbers": "UNKNOWN ,T1", "tractor_number": "Z"},
        {"route_id": 2, "trailer_numbers": ",T1", "actual_event_at_utc": None},
        *make_rows("route_id", 3, None),
    ]
    assert run("route_equipment", stop_events=events) == [
        (1, "UNKNOWN ,T1", "UNKNOWN ", "b"),
        (2, ",T1", "", None),
        (3, None, None, None),
    ]


def test_milestone_candidates(run):
    start = RESUMED - timedelta(hours=72)
    events = make_rows(
        "updated_at_utc", start, start + TICK, RESUMED, RESUMED + TICK, route_id=9
    )
    events += [{"updated_at_utc": RESUMED, "actual_event_at_utc": None}]
    references = [
        {},
        {"order_id": 2, "updated_at_utc": None},
        {"order_id": 3, "reference_value": " "},
    ]
    tables = {
        "freight_orders": [IN_SCOPE_CUSTOMER, IN_SCOPE_CUSTOMER, IN_SCOPE_CUSTOMER, {}],
        "order_references": references,
    }
    assert run("milestone_candidates", stop_events=events, **tables) == [(6, 2, 4)]
    assert run("milestone_candidates") == [(0, 0, 0)]


def test_unreferenced_rows(run):
    null_time_ping = {"tracking_update_id": 1, "updated_at_utc": None}
    assert run(
        "unreferenced_rows",
        tracking_updates=[
            null_time_ping,
            null_time_ping,
            {"current_location_latitude": None},
        ],
        stop_events=[{"route_id": 9}, {"actual_event_at_utc": None}],
        freight_orders=[IN_SCOPE_CUSTOMER, IN_SCOPE_CUSTOMER, {}],
    ) == [("milestone", 1, 2, "L1", "ALVOQ", NOW), ("trace", 1, 2, "L1", "ALVOQ", None)]


def test_ship_id_coverage(run):
    pings = make_rows("updated_at_utc", at(-720), at(-720), at(-720) - TICK, None)
    orders = make_rows("customer_code", "A", "A", None)
    assert run("ship_id_coverage", tracking_updates=pings, freight_orders=orders) == [
        (None, YESTERDAY, 1, 0, 0.0, 1),
        (None, TODAY, 2, 0, 0.0, 1),
        ("A", YESTERDAY, 2, 1, 0.5, 1),
        ("A", TODAY, 4, 2, 0.5, 1),
    ]


def test_route_fanout(run):
    assert run(
        "route_fanout",
        routes=make_rows("load_number", "L1", "L2", "L2"),
        tracking_updates=[*make_rows("route_id", 1, 1, 2, 3), {"is_deleted": None}],
        freight_orders=make_rows(
            "load_number", "L1", "L1", "L1", "L2", **IN_SCOPE_CUSTOMER
        ),
        order_references=[{}, {"order_id": 2, "updated_at_utc": None}, {"order_id": 4}],
        driver_assignments=[
            *make_rows("route_id", 2, 2, 3),
            {"route_id": 3, "is_deleted": True},
        ],
    ) == [(1, "L1", 2, 2, 0, 4), (2, "L2", 1, 1, 2, 2)]


def test_trace_drop_funnel(run):
    no_position = {"current_location_longitude": None}
    pings = [
        no_position | {"is_deleted": None},
        no_position,
        *make_rows("route_id", None, 9, 2, 3, 4, 1),
    ]
    assert run(
        "trace_drop_funnel",
        tracking_updates=[*pings, {"updated_at_utc": None}],
        routes=make_rows("load_number", "L1", None, "L3", "L4"),
        freight_orders=[
            IN_SCOPE_CUSTOMER,
            IN_SCOPE_CUSTOMER,
            {"load_number": "L3"},
            IN_SCOPE_CUSTOMER | {"load_number": "L4"},
        ],
    ) == [
        (None, "eligible", 1, 1.0),
        (TODAY, "eligible", 1, 0.125),
        (TODAY, "no_order", 1, 0.125),
        (TODAY, "no_position", 1, 0.125),
        (TODAY, "no_route", 2, 0.25),
        (TODAY, "no_ship_id", 1, 0.125),
        (TODAY, "not_live", 1, 0.125),
        (TODAY, "other_customer", 1, 0.125),
    ]


def test_ledger_duplicates(run):
    failed = {
        "delivery_status": "failed_permanently",
        "sent_at_utc": None,
        "failed_at_utc": at(5),
    }
    ledger = [
        failed | {"natural_key": trace_key()},
        {"natural_key": trace_key("T2"), "feed": "old"},
    ]
    pings = make_rows("trailer_number", "T1", "T1", "T2")
    assert run("ledger_duplicates", tracking_updates=pings, delivery_ledger=ledger) == [
        ("trace", trace_key(), "S1", NOW, 2, "failed_permanently", None, at(5))
    ]


def test_missed_documents(run):
    lookback_start = RESUMED - timedelta(hours=72)
    watermark = RESUMED - timedelta(hours=80)
    overlap_start = watermark - timedelta(minutes=5)
    times = (
        None,
        overlap_start,
        overlap_start + TICK,
        lookback_start,
        lookback_start + TICK,
        overlap_start,
    )
    assert run(
        "missed_documents",
        "last_updated_utc",
        "miss_reason",
        tracking_updates=[
            {"trailer_number": f"T{n}", "updated_at_utc": t}
            for n, t in enumerate(times)
        ],
        feed_watermarks=[{"last_synced_at_utc": watermark}],
        delivery_ledger=[{"natural_key": trace_key("T5")}],
    ) == [
        (None, "no_update_time"),
        (overlap_start, "behind_watermark"),
        (overlap_start + TICK, "beyond_lookback"),
        (lookback_start, "beyond_lookback"),
    ]


def test_key_collisions(run):
    pings = make_rows("current_location_city", None, "", trailer_number="same")
    pings += make_rows("current_location_city", "Gary", "gary", "Gary")
    assert run("key_collisions", tracking_updates=pings) == [
        ("trace", trace_key(), 2, 3, 1, 3)
    ]


def test_payload_conformance(run):
    empty_fields = {
        "current_location_city": "",
        "current_location_state": None,
        "trailer_number": None,
    }
    pings = [
        {"current_location_city": " ", "current_location_state": "il"},
        empty_fields | {"stop_id": None},
    ]
    pings += [
        {"trailer_number": s, "current_location_state": s} for s in ("IL\n", "ÍL")
    ]
    assert run(
        "payload_conformance", "violations", tracking_updates=pings, stop_events=[{}]
    ) == [
        (["bad_state"],),
        (["bad_state"],),
        (["missing_city", "missing_resource", "missing_sequence", "missing_state"],),
    ]


def test_ship_id_drift(run):
    references = [
        {"reference_value": "s1", "updated_at_utc": at(0)},
        {"updated_at_utc": at(10)},
    ]
    events = make_rows("updated_at_utc", at(0) - TICK, at(0), at(10), None) + [
        {"stop_event_id": 2}
    ]
    assert run("ship_id_drift", stop_events=events, order_references=references) == [
        (2, 1, "s1", "S1", milestone_key(ship_id="s1"), milestone_key())
    ]


def test_response_classes(run):
    attempts = [
        {"natural_key": str(code), "response_code": code}
        for code in (None, 199, 399, 600)
    ]
    attempts += make_rows("attempt_no", 1, 1, 6, response_code=299)
    assert [row[2:] for row in run("response_classes", delivery_attempts=attempts)] == [
        (None, "failed_transient", 1, 0, 1),
        (199, "failed_permanently", 1, 0, 1),
        (299, "sent", 2, 1, 1),
        (399, "failed_transient", 1, 0, 1),
        (600, "failed_permanently", 1, 0, 1),
    ]


def test_double_sends(run):
    attempts = make_rows(
        "natural_key", "twice", "repeated", "repeated", "recorded", "rejected"
    )
    attempts += [{"natural_key": "twice", "attempt_no": 7, "attempted_at_utc": at(1)}]
    attempts += [{"natural_key": "repeated", "feed": "milestone"}]
    ledger = [
        {"natural_key": "recorded"},
        {"natural_key": "rejected", "delivery_status": "other"},
    ]
    assert run("double_sends", delivery_attempts=attempts, delivery_ledger=ledger) == [
        ("trace", "recorded", 2, True, 1, NOW, NOW),
        ("trace", "twice", 2, False, 1, NOW, at(1)),
    ]


def test_delivery_latency(run):
    times = [NOW - timedelta(seconds=seconds) for seconds in (-5, 900, 900.5, 7200, 1)]
    ledger = [{"natural_key": trace_key(time=time)} for time in times]
    ledger[-1]["delivery_status"] = "failed_permanently"
    pings = make_rows("source_created_at_utc", *times, *times)
    assert run("delivery_latency", tracking_updates=pings, delivery_ledger=ledger) == [
        ("trace", "ALVOQ", TODAY, 4, 900.0, 7200.0, 7200.0, 2)
    ]


def test_ledger_log_reconcile(run):
    def make_log_line(key, minute, status="sent"):
        fields = {"feed": "trace", "event": "receiver_response", "natural_key": key}
        return json.dumps(
            fields | {"status": status, "timestamp": f"{at(minute).isoformat()}Z"}
        )

    lines = [
        make_log_line("agreed", 0),
        make_log_line("lost", 10),
        make_log_line("retried", 99, "failed_transient"),
    ]
    lines += [make_log_line("tied", 5), make_log_line("tied", 5, "failed_permanently")]
    sent_times = {
        "agreed": at(0),
        "tied": at(5),
        "unlogged": at(10),
        "later": at(10) + TICK,
    }
    ledger = [
        {"natural_key": key, "sent_at_utc": time} for key, time in sent_times.items()
    ]
    logs = make_rows("log_line", *lines)
    assert run("ledger_log_reconcile", job_logs=logs, delivery_ledger=ledger) == [
        ("trace", "lost", "not_in_ledger", "sent", None),
        ("trace", "tied", "status_differs", "failed_permanently", "sent"),
        ("trace", "unlogged", "not_in_logs", None, "sent"),
    ]


def test_shipment_status(run):
    latitudes = {"T1": 1.0, "T2": 2.0}
    pings = [
        {"trailer_number": t, "current_location_latitude": y}
        for t, y in latitudes.items()
    ]
    pings += make_rows("source_created_at_utc", at(-1), at(-1))
    expected_latitude = latitudes[max(latitudes, key=trace_key)]
    assert run("shipment_status", tracking_updates=pings) == [
        ("S1", 3, 0, None, None, expected_latitude, -89.65, NOW)
    ]
    events = [{"event_type": "Drop Empty", "actual_event_at_utc": at(1)}, {}]
    assert run("shipment_status", stop_events=events) == [
        ("S1", 0, 2, "CP", at(1), None, None, None)
    ]


def test_shipment_timeline(run):
    events = [{}, {}, {"event_type": "Hook Empty"}, {"actual_event_at_utc": at(-1)}]
    ledger = [{"feed": "milestone", "natural_key": milestone_key()}]
    ledger += [{"natural_key": milestone_key("Hook Empty")}]
    tied = [
        (milestone_key(), NOW, "X3", None, "sent"),
        (milestone_key("Hook Empty"), NOW, "AF", None, "undelivered"),
    ]
    first = (milestone_key(time=at(-1)), at(-1), "X3", None, "undelivered")
    tables = {
        "route_stops": [{"locality": ""}],
        "stop_events": events,
        "delivery_ledger": ledger,
    }
    assert run("shipment_timeline", **tables) == [("S1", 3, 2, [first, *sorted(tied)])]


def test_stop_dwell(run):
    arrivals = {1: (5, 0), 2: (0,), 3: (1,), 4: (0,), 6: (None,)}
    departures = {1: (10, 20.01), 2: (0,), 3: (0,), 5: (0,)}
    events = [
        {
            "route_stop_id": stop_id,
            "event_type": event_type,
            "actual_event_at_utc": m if m is None else at(m),
        }
        for event_type, times in (
            ("Bobtail In", arrivals),
            ("Out-Gate Loaded", departures),
        )
        for stop_id, minutes in times.items()
        for m in minutes
    ]
    columns = ("route_stop_id", "visit_state", "dwell_seconds")
    assert run("stop_dwell", *columns, route_stops=[{}] * 6, stop_events=events) == [
        (1, "complete", 1200.6),
        (2, "complete", 0.0),
        (3, "reversed", None),
        (4, "no_departure", None),
        (5, "no_arrival", None),
        (6, "unvisited", None),
    ]


def test_carrier_scorecard(run):
    pings = [*make_rows("updated_at_utc", at(15), at(15) + TICK, None), {"route_id": 9}]
    pings += [
        {"route_id": 2, "is_deleted": None},
        {"tracking_update_id": 3, "updated_at_utc": None},
    ]
    events = make_rows("late_arrival_reason_code", None, "", "NS", "ns") + [
        {"event_type": "Bobtail In"}
    ]
    routes = make_rows("carrier_id", 1, 1, None)
    assert run(
        "carrier_scorecard", routes=routes, tracking_updates=pings, stop_events=events
    ) == [
        (None, 1, 0.0, 0, 0, 0, 0, None),
        (1, 2, 0.5, 3, 1, 4, 1, 0.75),
    ]


def test_backlog_history(run):
    update_times = {
        "old": at(-72 * 60),
        "new": at(0),
        "later": at(0) + TICK,
        "recorded": at(0),
        "none": None,
    }
    assert run(
        "backlog_history",
        "run_id",
        "waiting_documents",
        "waiting_shipments",
        "overdue_documents",
        "oldest_recent_utc",
        tracking_updates=[
            {"trailer_number": t, "updated_at_utc": u} for t, u in update_times.items()
        ],
        delivery_ledger=[{"natural_key": trace_key("recorded")}],
        delivery_attempts=[
            {"natural_key": trace_key("new"), "attempted_at_utc": at(15)},
            {"natural_key": trace_key("old"), "response_code": 503},
        ],
        feed_runs=make_rows("run_started_utc", at(-9999), at(0) - TICK, at(0), at(15)),
    ) == [
        (1, 0, 0, 0, None),
        (2, 1, 1, 0, at(-72 * 60)),
        (3, 2, 1, 1, at(0)),
        (4, 2, 1, 1, at(0) + TICK),
    ]
