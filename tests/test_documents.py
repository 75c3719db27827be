"""Tests for the rules that transform source rows into documents."""

import json

import pytest
from pyspark.sql.functions import col

from haulcast.feeds import MILESTONE, TRACE
from haulcast.functions.json_text import to_json_string
from haulcast.operators.candidates import count_candidates
from haulcast.operators.documents import (
    documents,
    extract_quarantine_entries,
    preview_documents,
)
from haulcast.operators.extracts import resolve_ping_resources
from haulcast.operators.filters import TimeWindow, filter_by_window
from haulcast.operators.references import get_latest_ship_ids, build_ship_id_periods
from haulcast.queries import scenario
from haulcast.sources.scratch import Scratch
from haulcast.sources.warehouse import Warehouse
from tests.builders import CUSTOMERS, NOW, at, hash_key, table, trace_key, warehouse
from tests.support import assert_same_table, collect_sorted_rows

NOON = {
    "dateTime": "2026-04-02T12:00:00Z",
    "timeZoneCode": "CDT",
    "timeZoneOffset": "UTC-5",
}


def collect_payloads(feed, tables):
    documents_df = documents(feed, feed.extract(tables, CUSTOMERS))
    rows = documents_df.select("natural_key", to_json_string(col("payload"))).collect()
    return {key: json.loads(payload_json) for key, payload_json in rows}


def test_trace_payloads_include_only_populated_fields(spark):
    sparse_ping = {
        "trailer_number": " unknown\t",
        "stop_id": None,
        "current_location_city": "",
        "current_location_state": None,
        "current_location_latitude": 1e-5,
        "source_created_at_timezone": None,
    }
    full_trace = {
        "time": NOON,
        "coordinate": {"latitude": 39.8, "longitude": -89.65},
        "resourceId": "T1",
        "resourceType": "Trailer",
        "stopsequenceNumber": 1,
    }
    sparse_trace = {
        "time": NOON | {"timeZoneCode": "UTC", "timeZoneOffset": "UTC+0"},
        "coordinate": {"latitude": 1e-5, "longitude": -89.65},
    }
    shipment = {"loadNumber": "S1", "source": "carrier"}
    event_location = {"eventCity": "Springfield", "eventState": "IL"}
    assert collect_payloads(
        TRACE, warehouse(spark, tracking_updates=[{}, sparse_ping])
    ) == {
        trace_key(): shipment | event_location | {"traces": [full_trace]},
        trace_key("1e-05,-89.65"): shipment | {"traces": [sparse_trace]},
    }


def test_milestone_payloads_include_only_populated_fields(spark):
    tables = warehouse(
        spark,
        stop_events=[
            {"late_arrival_reason_code": "WX"},
            {"route_stop_id": 2, "event_type": None},
        ],
        route_stops=[
            {},
            {"stop_sequence": 0, "locality": None, "administrative_area1_code": ""},
        ],
    )
    shipment = {"loadNumber": "S1", "source": "carrier", "time": NOON}
    stop = {"eventCity": "Springfield", "eventState": "IL", "stopsequenceNumber": 1}
    arrival_key = hash_key("milestone", "S1", "Driver Arrival", NOW.isoformat())
    null_type_key = hash_key("milestone", "S1", "", NOW.isoformat())
    assert collect_payloads(MILESTONE, tables) == {
        arrival_key: shipment | stop | {"eventCode": "X3", "reasonCode": "WX"},
        null_type_key: shipment | {"eventCode": "A9", "reasonCode": "NS"},
    }


def test_resources_are_resolved_in_priority_order(spark):
    # Inputs in priority order: ping trailer, route trailers, assigned tractor, route tractor, driver.
    cases = {
        ("\xa0P ", "A,B", "C", "R", "Lee"): ("P", "Trailer"),
        ("Unknown", " A,B", "C", "R", "Lee"): ("A", "Trailer"),
        ("", ",B", "C\t", "R", "Lee"): ("C", "Truck"),
        (None, "UNKNOWN,B", " ", "R", "Lee"): ("R", "Truck"),
        (None, None, "unknown", None, " Lee "): ("Lee", "Driver"),
        (None, None, None, None, "UNKNOWN"): ("UNKNOWN", "Driver"),
        (" ", None, None, "", "\t"): (None, None),
    }
    routes = list(enumerate(cases, 1))
    tables = warehouse(
        spark,
        tracking_updates=[{"route_id": r, "trailer_number": v[0]} for r, v in routes],
        stop_events=[
            {"route_id": r, "trailer_numbers": v[1], "tractor_number": v[3]}
            for r, v in routes
        ],
        driver_assignments=[
            {"route_id": r, "tractor_identifier": v[2], "driver1_name": v[4]}
            for r, v in routes
        ],
    )
    assert [
        row[2:] for row in collect_sorted_rows(resolve_ping_resources(tables))
    ] == list(cases.values())


def test_extracts_only_non_deleted_pings_with_coordinates_in_window(spark):
    pings = [
        {"updated_at_utc": at(0.001)},
        {"updated_at_utc": at(10)},
        {"updated_at_utc": at(0)},
        {"updated_at_utc": at(10.001)},
        {"updated_at_utc": None},
        {"updated_at_utc": at(5), "is_deleted": True},
        {"updated_at_utc": at(5), "is_deleted": None},
        {"updated_at_utc": at(5), "current_location_longitude": None},
        {"updated_at_utc": at(5), "route_id": None},
    ]
    tables = warehouse(spark, tracking_updates=pings)
    extracted_df = TRACE.extract(tables, CUSTOMERS, TimeWindow(at(0), at(10)))
    assert collect_sorted_rows(extracted_df, "tracking_update_id") == [(1,), (2,)]


def test_order_and_driver_joins_fan_out_and_candidates_include_missing_references(
    spark,
):
    tables = warehouse(
        spark,
        tracking_updates=[{}],
        freight_orders=[{}, {}, {}, {"customer_code": "acme"}],
        order_references=[{}, {"order_id": 2}, {"order_id": 4}],
        driver_assignments=[{}, {}, {"is_deleted": True}, {"is_deleted": None}],
    )
    rows = collect_sorted_rows(
        TRACE.extract(tables, CUSTOMERS), "order_id", "driver_assignment_id"
    )
    assert rows == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert collect_sorted_rows(
        count_candidates(TRACE.candidates(tables), tables, CUSTOMERS)
    ) == [(3, 2, 1)]


def test_ship_id_comes_from_latest_valid_reference(spark):
    references = [
        {"reference_value": "z", "updated_at_utc": at(0)},
        {"reference_value": " a ", "updated_at_utc": at(1)},
        {"reference_value": " b ", "updated_at_utc": at(1)},
        {"reference_value": "  ", "updated_at_utc": at(2)},
        {"reference_value": "deleted", "updated_at_utc": at(2), "is_deleted": None},
        {
            "reference_value": "other label",
            "updated_at_utc": at(2),
            "reference_type": "SHIP ID",
        },
        {"reference_value": "untimed", "updated_at_utc": None},
        {"order_id": 2, "updated_at_utc": None},
    ]
    latest_df = get_latest_ship_ids(table(spark, "order_references", references))
    actual = collect_sorted_rows(latest_df, "order_id", "ship_id", "distinct_values")
    assert actual == [(1, " b ", 4), (2, None, 1)]


def test_reverting_to_previous_ship_id_starts_new_period(spark):
    references = [
        {"reference_value": v, "updated_at_utc": at(n)} for n, v in enumerate("aabba")
    ]
    assert collect_sorted_rows(
        build_ship_id_periods(table(spark, "order_references", references))
    ) == [
        (1, 1, "a", at(0), at(2)),
        (1, 2, "b", at(2), at(4)),
        (1, 3, "a", at(4), None),
    ]


def test_deduplication_keeps_earliest_updated_row_per_key(spark):
    pings = [{"updated_at_utc": time} for time in (None, at(5), at(1), at(1))]
    documents_df = documents(
        TRACE, TRACE.extract(warehouse(spark, tracking_updates=pings), CUSTOMERS)
    )
    assert collect_sorted_rows(
        documents_df, "source_id", "copies", "last_updated_utc"
    ) == [(3, 4, at(5))]


def test_invalid_rows_are_quarantined_with_first_matching_reason(spark):
    bad_zone = {"source_created_at_timezone": "Central Time"}
    tables = warehouse(
        spark,
        tracking_updates=[bad_zone, bad_zone | {"source_created_at_utc": None}],
        freight_orders=[{}, {}],
        order_references=[{}, {"order_id": 2, "updated_at_utc": None}],
        driver_assignments=[{}, {}],
    )
    extracted_df = TRACE.extract(tables, CUSTOMERS)
    entries = collect_sorted_rows(extract_quarantine_entries(TRACE, extracted_df))
    assert [entry[1:5] for entry in entries] == [
        (1, 1, "bad_zone", 2),
        (1, 2, "missing_ship_id", 2),
        (2, 1, "missing_time", 2),
        (2, 2, "missing_ship_id", 2),
    ]
    assert json.loads(entries[0][5])["source_created_at_timezone"] == "Central Time"
    assert collect_sorted_rows(preview_documents(TRACE, extracted_df)) == [
        ("trace", 1, 1, "bad_zone", None, None)
    ]


@pytest.mark.parametrize("feed", [TRACE, MILESTONE], ids=lambda feed: feed.name)
def test_prefiltering_lookup_tables_does_not_change_extract(spark, data_root, feed):
    tables = Warehouse.from_folder(spark, f"{data_root}/sf0.01")
    window = scenario.get_next_cursor(tables, feed).window
    expected = filter_by_window(
        feed.enrich(tables, scenario.CUSTOMERS), window
    ).toArrow()
    with Scratch(spark) as scratch:
        filtered = feed.narrow(tables, scenario.CUSTOMERS, window, scratch)
        for name in ("routes", "route_stops", "freight_orders", "order_references"):
            assert 0 < filtered[name].count() < tables[name].count() / 2
        assert_same_table(feed.enrich(filtered, scenario.CUSTOMERS), expected)
