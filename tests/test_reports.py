"""Tests for report edge cases that the sample tables rarely cover."""

import pytest

from haulcast.reports import (
    deliveries,
    run_history,
    shipments,
    source_quality,
    stops,
    tracks,
)
from tests.builders import SETTINGS, at, create_df, table
from tests.support import collect_sorted_rows


def test_tracking_gaps_exceed_two_hours_and_exclude_boundary_events(spark):
    minutes = (0, 120, 120, 121, 241.5, 9000)
    pings = table(
        spark, "tracking_updates", [{"source_created_at_utc": at(m)} for m in minutes]
    )
    events = [
        {"actual_event_at_utc": at(m)} for m in (-1, 60, 121, 122, 122, 241.5, 9001)
    ]
    events = table(spark, "stop_events", events)
    assert collect_sorted_rows(
        tracks.find_tracking_gaps(pings, events.union(events))
    ) == [
        (1, at(121), at(241.5), 7230.0, 2),
        (1, at(241.5), at(9000), 525510.0, 0),
    ]


def test_event_matches_position_up_to_two_hours_old(spark):
    pings = table(spark, "tracking_updates", [{}, {}, {"route_id": None}])
    events = [
        *({"actual_event_at_utc": at(m)} for m in (0, 120, 120.001, -1)),
        {"route_id": None},
    ]
    positions_df = tracks.get_positions_at_events(
        table(spark, "stop_events", events), pings
    )
    actual = [
        (ping_id, age) for _, ping_id, _, _, age in collect_sorted_rows(positions_df)
    ]
    assert actual == [(2, 0.0), (2, 7200.0), *[(None, None)] * 3]


def test_track_summary_skips_invalid_coordinates_and_counts_jumps(spark):
    path = [
        (0, 1.0),
        (30, 0.0),
        (40, float("nan")),
        (60, 9.0),
        (60, 2.0),
        (61, 3.0),
        (70, 181.0),
    ]
    pings = [
        {
            "source_created_at_utc": at(minute),
            "current_location_latitude": 0.0,
            "current_location_longitude": longitude,
        }
        for minute, longitude in path
    ]
    summary = collect_sorted_rows(
        tracks.summarize_tracks(table(spark, "tracking_updates", pings))
    )
    assert summary == [(1, 3, at(0), at(61), 1, pytest.approx(111.19493))]


def test_site_clustering_merges_diagonal_cells_but_not_across_date_line(spark):
    cells = [(-1, 0), (0, -1), (1, -1), (5, 23040), (6, -23040)]
    pings = [
        {
            "route_id": route_id,
            "source_created_at_utc": at(2 * visit + offset),
            "current_location_latitude": (y + 0.5) / 128,
            "current_location_longitude": x / 128,
        }
        for route_id in (1, 2)
        for visit, (y, x) in enumerate(cells)
        for offset in (0, 1)
    ]
    assert collect_sorted_rows(
        tracks.cluster_stationary_sites(table(spark, "tracking_updates", pings))
    ) == [
        *((*cell, 2, -1, 0, 3) for cell in cells[:3]),
        *((*cell, 2, *cell, 1) for cell in cells[3:]),
    ]


def test_legs_adjacent_to_stop_without_timestamps_are_excluded(spark):
    route = [{"stop_sequence": sequence} for sequence in (1, 1, None, 2, 3)]
    events = [
        {
            "route_stop_id": stop_id,
            "event_type": event_type,
            "actual_event_at_utc": at(10 * stop_id + delay),
        }
        for stop_id in (1, 2, 3, 5)
        for delay, event_type in enumerate(("Bobtail In", "Terminal Departure"))
    ]
    legs = stops.build_route_legs(
        table(spark, "route_stops", route), table(spark, "stop_events", events)
    )
    assert collect_sorted_rows(legs, "from_stop_id", "to_stop_id", "seconds") == [
        (1, 2, 540.0)
    ]


def test_orders_are_linked_by_loads_and_ship_ids_but_not_by_nulls(spark):
    orders = [{"load_number": load} for load in ("A", "A", "B", None, None, "S1")]
    values = [
        (2, "S1"),
        (3, "S1"),
        (4, " "),
        (5, " "),
        (4, "S2"),
        (99, "S2"),
        (99, "S1"),
    ]
    references = [
        {"order_id": order, "reference_value": value} for order, value in values
    ]
    groups = shipments.group_linked_orders(
        table(spark, "freight_orders", orders),
        table(spark, "order_references", references),
    )
    assert collect_sorted_rows(groups) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_rejection_errors_are_parsed_only_from_array_of_objects(spark):
    # Synthetic response bodies, most of them intentionally malformed.
    invalid_bodies = [None, "", "<html>", '{"errors": []}', '{"errors": {"code": "A"}}']
    invalid_bodies += [
        '{"errors": [{"code": "A"}, 1]}',
        '{"errors": [{"code": "A"}, null]}',
    ]
    invalid_bodies += ['{"errors": [{"code": "A"}]', '[{"errors": [{"code": "A"}]}]']
    duplicate_code_body = (
        '{"errors": [{"code": "A", "detail": 1}, {"code": "A"}, {"field": "f"}]}'
    )
    entries = [
        {
            "natural_key": str(n),
            "delivery_status": "failed_permanently",
            "response_body": body,
        }
        for n, body in enumerate([*invalid_bodies, duplicate_code_body])
    ]
    rejections_df = deliveries.group_rejections_by_error(
        table(spark, "delivery_ledger", entries)
    )
    actual = collect_sorted_rows(
        rejections_df, "error_code", "error_field", "entry_count"
    )
    assert actual == [(None, None, len(invalid_bodies)), (None, "f", 1), ("A", None, 1)]


def test_outage_requires_majority_transient_failures_and_can_be_ongoing(spark):
    runs = {0: [503], 900: [None, 429, 200], 915: [503, 400], 930: [301]}
    attempts = [
        {"run_started_utc": at(minute), "natural_key": f"k{n}", "response_code": code}
        for minute, codes in runs.items()
        for n, code in enumerate(codes)
    ]
    assert collect_sorted_rows(
        run_history.find_outages(table(spark, "delivery_attempts", attempts * 2))
    ) == [
        ("trace", at(0), at(900), 2, 4, 3, 3, at(915)),
        ("trace", at(930), at(930), 1, 1, 1, 1, None),
    ]


def test_watermark_stalled_beyond_lookback_reports_lost_seconds(spark):
    runs = table(
        spark, "feed_runs", [{"run_started_utc": at(m)} for m in (0, 15, 30, 73 * 60)]
    )
    failed = [
        {"run_started_utc": at(minute), "response_code": 503} for minute in (0, 30)
    ]
    watermarks = table(spark, "feed_watermarks", [])
    attempts = table(spark, "delivery_attempts", failed)
    history = run_history.replay_watermarks(runs, watermarks, attempts, SETTINGS)
    assert collect_sorted_rows(
        history, "run_id", "cursor_start", "watermark_after", "lost_seconds"
    ) == [
        (1, at(-72 * 60), None, 0),
        (2, at(15 - 72 * 60), at(15), 0),
        (3, at(10), at(15), 0),
        (4, at(60), at(73 * 60), 45 * 60),
    ]


def test_column_profile_counts_values_using_spark_equality(spark):
    nan = float("nan")
    rows = [("", 0.0), ("  ", -0.0), ("\t", nan), ("a", nan), ("A", None), (None, None)]
    profile = source_quality.profile_columns(
        {"t": create_df(spark, "name string, size double", rows)}
    )
    assert collect_sorted_rows(profile) == [
        ("t", "name", 6, 1, 2, 5),
        ("t", "size", 6, 2, 0, 2),
    ]
