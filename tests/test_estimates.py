"""Tests that compare sketches with exact results and evaluate models on holdout data."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, make_dt_interval, when

from haulcast.feeds import TRACE
from haulcast.functions.times import timestamp_ntz_literal
from haulcast.models import risk, stop_times, templates, transit, zones
from haulcast.operators.documents import documents
from haulcast.queries import estimates
from haulcast.queries.scenario import CUSTOMERS, RESUME_AT
from haulcast.reports import fleet, stops
from haulcast.sources.warehouse import Warehouse
from tests.builders import NOW, at, create_df, table, warehouse
from tests.support import collect_sorted_rows, run_sql, run_named_sql


@pytest.fixture
def tables(data_root):
    return f"{data_root}/sf0.01"


def compute_auc(predictions, label_col, score_col):
    pdf = predictions.toArrow().to_pandas()
    assert pdf[score_col].between(0, 1).all()
    pdf = pdf.dropna(subset=label_col)
    is_positive = pdf[label_col].astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (pdf[score_col].rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_fleet_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    days = (0, 1, 6, 7)
    pings = spark.range(60_000).selectExpr("id", f"explode(array{days}) AS day")
    pings = pings.selectExpr(
        "id + 10000 * day AS route_id",
        "array(' T' || day, 'T' || day, 'unknown', '', NULL)[int(id % 5)] AS trailer_number",
        "false AS is_deleted",
        "TIMESTAMP_NTZ '2026-03-01 23:59:59' + make_dt_interval(day) AS updated_at_utc",
    )
    actual = collect_sorted_rows(fleet.estimate_active_fleet(pings))
    assert [(row[0].day, row[1], row[3], row[5]) for row in actual] == [
        (1 + day, 60_000, 1, trailers)
        for day, trailers in zip(days, (1, 2, 3, 3), strict=True)
    ]
    assert [row[2] for row in actual] == pytest.approx([60_000] * 4, rel=0.05)
    assert [row[4] for row in actual] == pytest.approx(
        [60_000, 70_000, 120_000, 120_000], rel=0.05
    )
    with_duplicates = collect_sorted_rows(
        fleet.estimate_active_fleet(pings.union(pings).repartition(3))
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in actual]


def test_detects_hot_routes_when_cardinality_exceeds_sketch_size(spark):
    route_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2"
    route_expr += " WHEN id % 300 = 5 THEN -3 ELSE id END"
    pings = spark.range(300_000).selectExpr(f"{route_expr} AS route_id")
    hot_routes = fleet.estimate_hot_routes(
        pings.withColumn("updated_at_utc", timestamp_ntz_literal(NOW))
    )
    expected = pytest.approx({-1: 100_000, -2: 3000}, abs=300)
    assert (
        dict(collect_sorted_rows(hot_routes, "route_id", "estimated_rows")) == expected
    )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, tables):
    exact = run_sql(
        tables,
        """SELECT carrier_id, list(lag ORDER BY lag) AS lags
           FROM (SELECT *, epoch(updated_at_utc - source_created_at_utc) AS lag
                 FROM tracking_updates LEFT JOIN routes USING (route_id))
           WHERE NOT is_deleted AND lag IS NOT NULL GROUP BY 1 ORDER BY 1 NULLS FIRST""",
    )
    actual = collect_sorted_rows(estimates.approx_ingest_lag(spark, tables))
    for row, (carrier, lags) in zip(
        actual, map(dict.values, exact.to_pylist()), strict=True
    ):
        assert row[:3] == (carrier, len(lags), sum(lag > 72 * 3600 for lag in lags))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(lags))
            assert lags[min_rank - 1] - 1e-6 <= estimate <= lags[max_rank - 1] + 1e-6


def test_approx_ledger_membership_has_no_false_negatives(spark, tables):
    def read_keys(table_name):
        rows = run_sql(
            tables, f"SELECT feed, natural_key FROM {table_name}"
        ).to_pylist()
        return {(*row.values(),) for row in rows}

    posted_keys = read_keys("delivery_attempts")
    ledger_keys = read_keys("delivery_ledger")
    membership = collect_sorted_rows(estimates.approx_ledger_membership(spark, tables))
    positive_keys = {row[:2] for row in membership if row[2]}
    assert [row[:2] for row in membership] == sorted(posted_keys)
    assert positive_keys >= posted_keys & ledger_keys != set()
    assert len(positive_keys - ledger_keys) <= 0.01 * len(posted_keys)


def test_rejection_model_meets_auc_threshold(spark, tables):
    predictions = estimates.rejection_model(spark, tables)
    holdout = run_named_sql(
        tables, "feed_documents", rest="WHERE event_time >= '2026-03-05'"
    )
    assert predictions.count() == holdout.num_rows
    assert compute_auc(predictions, "was_rejected", "rejection_risk") > 0.8


def test_rejection_model_does_not_leak_holdout_labels(spark, tables):
    source = Warehouse.from_folder(spark, tables)
    cutoff = estimates.REJECTION_HOLDOUT_START
    documents_df = documents(TRACE, TRACE.extract(source, CUSTOMERS))
    holdout = documents_df.where(col("event_time") >= timestamp_ntz_literal(cutoff))

    def predict_risks(ledger):
        scored = risk.predict_rejection_risk(
            risk.extract_document_features(TRACE, documents_df, ledger), cutoff
        )
        return dict(collect_sorted_rows(scored, "natural_key", "rejection_risk"))

    masked_ledger = source["delivery_ledger"].join(holdout, "natural_key", "left_anti")
    assert masked_ledger.count() < source["delivery_ledger"].count()
    assert predict_risks(masked_ledger) == pytest.approx(
        predict_risks(source["delivery_ledger"])
    )


def test_late_arrival_model_meets_auc_threshold_without_label_leakage(spark, tables):
    predictions = estimates.late_arrival_model(spark, tables)
    assert compute_auc(predictions, "was_late", "late_risk") > 0.7

    source = Warehouse.from_folder(spark, tables)
    reason_col = "late_arrival_reason_code"
    masked_reason = when(
        col("actual_event_at_utc") < timestamp_ntz_literal(RESUME_AT), col(reason_col)
    )
    events = source["stop_events"].withColumn(reason_col, masked_reason)
    masked_predictions = risk.predict_late_arrival_risk(
        events, source["route_stops"], source["routes"], RESUME_AT
    )
    expected = pytest.approx(
        dict(collect_sorted_rows(predictions, "stop_event_id", "late_risk"))
    )
    assert (
        dict(collect_sorted_rows(masked_predictions, "stop_event_id", "late_risk"))
        == expected
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([False, False, None], 0.25)]
)
def test_risk_falls_back_to_smoothed_rate_when_a_class_is_missing(
    spark, labels, expected
):
    train_df = create_df(
        spark, "kind string, bad boolean", [("a", label) for label in labels]
    )
    test_df = create_df(spark, "kind string", [("a",), (None,)])
    scored = risk.predict_risk(train_df, test_df, ["kind"], "bad", "risk")
    assert collect_sorted_rows(scored, "risk") == [(expected,)] * 2


def test_transit_model_beats_median_baseline(spark, tables):
    baseline = run_named_sql(
        tables, "route_legs", "median(seconds)", f"WHERE arrived_at < '{RESUME_AT}'"
    )
    holdout = run_named_sql(
        tables, "route_legs", rest=f"WHERE departed_at >= '{RESUME_AT}' ORDER BY 1"
    )
    predictions = collect_sorted_rows(estimates.transit_time_model(spark, tables))
    assert [row[2] for row in predictions] == pytest.approx(
        holdout["seconds"].to_pylist()
    )
    total_abs_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in predictions
    )
    assert total_abs_error < 0.7 * sum(
        abs(row[2] - baseline[0][0].as_py()) for row in predictions
    )


def test_transit_model_does_not_leak_holdout_durations(spark, tables):
    source = Warehouse.from_folder(spark, tables)
    legs = stops.build_route_legs(source["route_stops"], source["stop_events"])
    delay = when(
        col("departed_at") >= timestamp_ntz_literal(RESUME_AT), 86_400
    ).otherwise(0)
    delayed_columns = {
        "seconds": col("seconds") + delay,
        "arrived_at": col("arrived_at") + make_dt_interval(secs=delay),
    }

    def predict_durations(legs_df):
        model_args = source["routes"], source["tracking_updates"], RESUME_AT
        return collect_sorted_rows(
            transit.predict_transit_times(legs_df, *model_args),
            "from_stop_id",
            "predicted_seconds",
        )

    assert predict_durations(legs.withColumns(delayed_columns)) == predict_durations(
        legs
    )


def test_transit_model_predicts_without_training_data(spark):
    arrival = {"route_stop_id": 2, "actual_event_at_utc": at(60)}
    events = [{"event_type": "Driver Departure"}, arrival]
    source = warehouse(
        spark, route_stops=[{}, {"locality": None}], stop_events=events, routes=[]
    )
    legs = stops.build_route_legs(source["route_stops"], source["stop_events"])
    predictions = transit.predict_transit_times(
        legs, source["routes"], source["tracking_updates"], NOW
    )
    ((_, _, actual, predicted),) = collect_sorted_rows(predictions)
    assert actual == 3600 and 0 < predicted < math.inf


def test_time_zone_model_meets_accuracy_threshold_without_label_leakage(spark, tables):
    rows = estimates.zone_model(spark, tables).collect()
    assert all(row.predicted_zone for row in rows)
    matches = [
        row.predicted_zone == row.reported_zone for row in rows if row.reported_zone
    ]
    assert sum(matches) / len(matches) > 0.8

    zone_col = "source_created_at_timezone"
    masked_zone = when(
        col("updated_at_utc") < timestamp_ntz_literal(RESUME_AT), col(zone_col)
    ).otherwise("UTC")
    pings = Warehouse.from_folder(spark, tables)["tracking_updates"].withColumn(
        zone_col, masked_zone
    )
    masked_predictions = collect_sorted_rows(
        zones.predict_zones(pings, RESUME_AT), "tracking_update_id", "predicted_zone"
    )
    assert masked_predictions == sorted(
        (row.tracking_update_id, row.predicted_zone) for row in rows
    )


def test_outlier_position_gets_time_zone_seen_in_training(spark):
    outlier = {"current_location_latitude": 90.0, "current_location_longitude": 180.0}
    holdout_ping = outlier | {
        "updated_at_utc": at(1),
        "source_created_at_timezone": "Asia/Tokyo",
    }
    pings = table(spark, "tracking_updates", [{}, holdout_ping])
    assert collect_sorted_rows(zones.predict_zones(pings, at(1))) == [
        (2, "Asia/Tokyo", "America/Chicago")
    ]
    assert collect_sorted_rows(zones.predict_zones(pings, at(0)), "predicted_zone") == [
        (None,),
        (None,),
    ]


def test_stop_times_are_estimated_from_final_approach_and_stationary_pings(spark):
    def make_ping(minute, km_north, **overrides):
        timestamps = {"source_created_at_utc": at(minute), "updated_at_utc": at(minute)}
        return (
            timestamps
            | {"current_location_latitude": 40 + km_north / 111.195}
            | overrides
        )

    clock_skew = {"source_created_at_utc": at(-9_000_000)}
    pings = [
        make_ping(0, 42),
        make_ping(30, 7),
        make_ping(60, 0.1),
        make_ping(90, 0, **clock_skew),
    ]
    pings += [make_ping(999, 0, is_deleted=None), make_ping(5, 9999, stop_id=2)]
    source = warehouse(spark, route_stops=[{}, {}, {}], tracking_updates=pings)
    duplicated_pings = source["tracking_updates"].union(source["tracking_updates"])
    stop_ids = source["route_stops"].select("route_stop_id")
    assert collect_sorted_rows(
        stop_times.estimate_stop_times(stop_ids, duplicated_pings)
    ) == [
        (1, 4, at(36), at(105)),
        (2, 1, at(5), at(5)),
        (3, 0, None, None),
    ]


def test_most_estimated_stop_times_are_close_to_reported_times(spark, tables):
    completed_stops = estimates.inferred_stop_times(spark, tables).where(
        "departed_at >= arrived_at"
    )
    within_tolerance = [
        max(abs(est_arrival - arrived), abs(est_departure - departed))
        <= timedelta(minutes=30)
        for _, ping_count, est_arrival, est_departure, arrived, departed in collect_sorted_rows(
            completed_stops
        )
        if ping_count
    ]
    assert (
        len(within_tolerance) >= 500
        and sum(within_tolerance) / len(within_tolerance) > 0.75
    )


def learn_templates(spark, old_bodies, new_bodies):
    """Learn templates from week-old and current response bodies. All bodies are synthetic."""
    rows = [(400, body, NOW - timedelta(days=7)) for body in old_bodies]
    rows += [(400, body, NOW) for body in new_bodies]
    failures = create_df(
        spark, "response_code int, response_body string, seen_at timestamp_ntz", rows
    )
    return collect_sorted_rows(
        templates.learn_templates(failures), "template", "occurrences", "is_new"
    )


def test_templates_recover_response_body_patterns(spark):
    rng = random.Random(8)
    towns = ["".join(rng.choices("ghijklmnopé", k=7)) for _ in range(30)]
    bodies = [
        f"town {town} is not served (request {rng.getrandbits(32):x}-1)"
        for town in towns
    ]
    bodies += [
        f'{{"code": "{code}", "stop": {n}}}'
        for n, code in enumerate(["LATE", "LOST"] * 5)
    ]
    bodies += [
        f'{{"detail": "{" ".join(rng.choices(towns, k=999 + n))}"}} end'
        for n in range(5)
    ]
    assert learn_templates(
        spark, [None, *bodies[1:]], [bodies[0], "certificate expired"]
    ) == [
        ("", 1, False),
        ("certificate expired", 1, True),
        ("town <*> is not served (request <*>)", 30, False),
        ('{"code": "LATE", "stop": <*>}', 5, False),
        ('{"code": "LOST", "stop": <*>}', 5, False),
        ('{"detail": <*>} end', 5, False),
    ]


def test_new_messages_and_error_codes_are_flagged_among_many_templates(spark):
    old_bodies = [f'{{"code": "E10{n:02d}"}}' for n in range(13)] * 2 + [
        "the shipment is not known " * 9
    ]
    new_bodies = [
        "the client certificate has expired " * 9,
        '{"code": "OAUTH2_EXPIRED"}',
    ]
    actual = learn_templates(spark, old_bodies, new_bodies)
    assert (
        len(actual) == 16
        and [template for template, _, is_new in actual if is_new] == new_bodies
    )


def test_error_templates_mask_request_ids_and_preserve_error_codes(spark, tables):
    counts = dict(
        collect_sorted_rows(
            estimates.error_templates(spark, tables), "template", "occurrences"
        )
    )
    errors = '"errors": [{"code": "FIELD_REQUIRED", "field": "eventCity"}]'
    assert counts[f'{{"request": "<*>", {errors}}}'] > 10 and len(counts) < 30
