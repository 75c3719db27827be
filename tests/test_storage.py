"""Tests for stored tables, the outbox, scratch folders and the warehouse readers."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from haulcast.feeds import TRACE
from haulcast.operators.documents import get_valid_rows
from haulcast.operators.filters import TimeWindow
from haulcast.plans.source_load import load_sources, read_stored_sources
from haulcast.sources.files import Location
from haulcast.sources.outbox import AppendOnlyOutbox, OverwriteOutbox
from haulcast.sources.schemas import SchemaMismatch
from haulcast.sources.scratch import Scratch
from haulcast.sources.stored_table import StoredTable
from haulcast.sources.warehouse import Warehouse
from tests.builders import CUSTOMERS, NOW, at, create_df, table, trace_key, warehouse
from tests.support import override_spark_conf, get_physical_plan, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key string, value int", rows)


@pytest.fixture
def stored(location):
    return StoredTable(
        location, {"key": "string", "value": "int"}, ["key"], compact_after=4
    )


@pytest.fixture
def outbox(location):
    return AppendOnlyOutbox(location, envelope={"natural_key": "string"})


@pytest.fixture
def letters(spark):
    def build_documents(*keys):
        df = create_df(spark, "natural_key string", [(key,) for key in keys]).coalesce(
            1
        )
        return df.selectExpr(
            "*", "struct(natural_key AS text, int(NULL) AS absent) AS payload"
        )

    return build_documents


def test_stored_table_returns_latest_write_per_key(stored, pairs):
    assert not stored.exists() and collect_sorted_rows(stored.read()) == []
    stored.replace(pairs(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    snapshot_df = stored.read()
    stored.upsert(pairs(("b", 2), ("d", 2), (None, 2)))
    stored.upsert(pairs(("b", None)), remove=pairs(("c", 0)))
    assert collect_sorted_rows(stored.read()) == [
        (None, 2),
        ("a", 1),
        ("b", None),
        ("d", 2),
    ]
    keys_df = pairs(("a", 0), ("b", 0), ("c", 0), ("z", 0)).select("key")
    assert collect_sorted_rows(stored.lookup(keys_df)) == [("a", 1), ("b", None)]
    assert collect_sorted_rows(snapshot_df, "value") == [(1,)] * 4


def test_upserts_are_compacted_into_snapshot(stored, pairs):
    for value in range(6):
        stored.upsert(pairs(("same", value), (f"key {value}", value)))
    assert collect_sorted_rows(stored.read()) == [
        *((f"key {n}", n) for n in range(6)),
        ("same", 5),
    ]
    superseded = stored.superseded_folders()
    assert len(superseded) == 5
    assert not any(
        folder in file for folder in superseded for file in stored.read().inputFiles()
    )


def test_failed_write_leaves_table_unchanged(stored, pairs):
    stored.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="lost executor"):
        stored.rewrite(lambda df: df.withColumn("value", raise_error("lost executor")))
    assert collect_sorted_rows(stored.read()) == [("a", 1)]
    stored.upsert(pairs(("b", 2)))
    assert collect_sorted_rows(stored.read()) == [("a", 1), ("b", 2)]


def test_rewrite_preserves_concurrent_upsert(stored, pairs):
    def filter_with_concurrent_upsert(df):
        stored.upsert(pairs(("b", 2), ("c", 2)))
        return df.filter("key <> 'a'")

    stored.replace(pairs(("a", 1), ("b", 1)))
    stored.rewrite(filter_with_concurrent_upsert)
    assert collect_sorted_rows(stored.read()) == [("b", 2), ("c", 2)]
    assert collect_sorted_rows(stored.lookup(pairs(("b", 0)).select("key"))) == [
        ("b", 2)
    ]


def test_rewrite_preserves_write_with_delayed_commit_marker(stored, pairs, monkeypatch):
    delayed_markers = []
    with monkeypatch.context() as patch:
        patch.setattr(
            Location, "make_empty_file", lambda marker: delayed_markers.append(marker)
        )
        stored.upsert(pairs(("slow job", 1)))
    stored.upsert(pairs(("quick job", 1)))

    def write_delayed_markers(df):
        while delayed_markers:
            delayed_markers.pop().make_empty_file()
        return df

    stored.rewrite(write_delayed_markers)
    assert collect_sorted_rows(stored.read(), "key") == [("quick job",), ("slow job",)]


def test_outbox_round_trips_arbitrary_text(outbox, letters):
    texts = [' padded "quoted" \\ ', "two\r\nlines ", "Zürich 🚚", "\x00", "é" * 70_000]
    rows = outbox.add(letters(*texts), "trace", "007", ["natural_key"]).collect()
    assert {row.natural_key: json.loads(row.payload_json) for row in rows} == {
        text: {"text": text} for text in texts
    }
    assert {(row.feed, row.run) for row in rows} == {("trace", "007")}


def test_outbox_replace_is_atomic_and_overwrites_only_target_run(location, letters):
    outbox = OverwriteOutbox(location, envelope={"natural_key": "string"})
    assert outbox.read("trace").isEmpty()
    for feed, run in [("trace", "1"), ("trace", "2"), ("milestone", "1")]:
        outbox.replace(letters("old"), feed, run, ["natural_key"])

    failing_df = letters("lost").withColumn(
        "natural_key", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        outbox.replace(failing_df, "trace", "1", ["natural_key"])
    assert collect_sorted_rows(outbox.read("trace", "1"), "natural_key") == [("old",)]

    outbox.replace(letters("new"), "trace", "1", ["natural_key"])
    assert collect_sorted_rows(outbox.read("trace"), "run", "natural_key") == [
        ("1", "new"),
        ("2", "old"),
    ]
    assert collect_sorted_rows(outbox.read("milestone"), "run", "natural_key") == [
        ("1", "old")
    ]
    with pytest.raises(ValueError, match="cannot name a folder"):
        outbox.replace(letters("new"), "trace", "1/../..", ["natural_key"])


def test_outbox_add_resumes_after_interrupted_write(outbox, letters, location):
    outbox.add(letters("a"), "trace", "1", ["natural_key"])
    # Simulate output left by a completed task whose job never committed.
    task_dir = Path(
        location.uri, "feed=trace/run=1/_temporary/0/task_202604021200_0001_m_000000"
    )
    task_dir.mkdir(parents=True)
    (task_dir / "part-00000-leftover.json").write_text(
        '{"natural_key":"b","payload":{}}\n'
    )

    result_df = outbox.add(letters("b", "c"), "trace", "1", ["natural_key"])
    assert collect_sorted_rows(result_df, "natural_key") == [("b",), ("c",)]
    outbox.add(letters("a", "b", "c"), "trace", "1", ["natural_key"])
    assert collect_sorted_rows(outbox.read("trace"), "natural_key") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "other").touch()
    initial_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        df = scratch.keep(spark.range(3))
        assert df.count() == 3 and all(
            str(checkpoint_dir) in file for file in df.inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(sparkContext=context, conf={}))


def test_load_sources_is_idempotent(spark, location):
    pings = [
        {"tracking_update_id": 1},
        {"tracking_update_id": 1},
        {"updated_at_utc": None},
    ]
    source = warehouse(spark, tracking_updates=pings)
    load_sources(source, location)
    load_sources(source, location)
    loaded = read_stored_sources(location)
    assert collect_sorted_rows(loaded["tracking_updates"]) == collect_sorted_rows(
        source["tracking_updates"]
    )
    assert any(
        "update_day=2026-04-02" in file
        for file in loaded["tracking_updates"].inputFiles()
    )
    assert loaded["stop_events"].isEmpty()


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, location):
    routes = (
        table(spark, "routes", [{}]).drop("carrier_id").withColumn("route_id", lit("1"))
    )
    routes.write.parquet((location / "routes.parquet").uri)
    with pytest.raises(
        SchemaMismatch, match="route_id .* is string; carrier_id .* is missing"
    ):
        Warehouse.from_folder(spark, location.uri, check=True)["routes"]
    with pytest.raises(SchemaMismatch):
        load_sources(warehouse(spark).with_table("routes", routes), location / "copy")
    assert not (location / "copy").exists()


def test_catalog_reader_accepts_uppercase_and_extra_columns(spark):
    routes = table(spark, "routes", [{}])
    catalog_df = routes.toDF(*map(str.upper, routes.columns)).withColumn(
        "NOTE", lit("x")
    )
    catalog_df.createOrReplaceGlobalTempView("routes")
    actual = Warehouse.from_catalog(spark, "global_temp")["routes"]
    assert actual.dtypes == routes.dtypes and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(routes)


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_opt_in_conversion_of_zoned_timestamps_and_decimals_preserves_keys(
    spark, location, zone
):
    retyped_columns = {
        "source_created_at_utc": expr("TIMESTAMP '2026-03-08 03:30:00.000001+01:00'"),
        "updated_at_utc": expr("TIMESTAMP '2026-04-02 07:00:00-05:00'"),
        "route_id": lit(1).cast("decimal(38,0)"),
        "current_location_latitude": lit("39.8").cast("decimal(9,6)"),
    }
    pings = table(spark, "tracking_updates", [{"trailer_number": None}]).withColumns(
        retyped_columns
    )
    pings.write.parquet((location / "tracking_updates.parquet").uri)
    with pytest.raises(
        SchemaMismatch, match=r"route_id should be bigint but is decimal\(38,0\)"
    ):
        Warehouse.from_folder(spark, location.uri, check=True)["tracking_updates"]

    with override_spark_conf(spark, {"spark.sql.session.timeZone": zone}):
        source = Warehouse.from_folder(spark, location.uri, convert=True)
        tables = warehouse(spark).with_table(
            "tracking_updates", source["tracking_updates"]
        )
        valid_df = get_valid_rows(TRACE, TRACE.extract(tables, CUSTOMERS))
        key = trace_key("39.8,-89.65", datetime(2026, 3, 8, 2, 30, 0, 1))
        assert collect_sorted_rows(valid_df, "natural_key", "updated_at_utc") == [
            (key, NOW)
        ]
        updated_df = source.updated_in("tracking_updates", TimeWindow(at(-1), NOW))
        assert (
            updated_df.count() == 1
            and "GreaterThan(updated_at_utc" in get_physical_plan(updated_df)
        )


def test_conversion_rejects_missing_columns_and_fractional_ids(spark):
    routes = (
        table(spark, "routes", [{}]).drop("carrier_id").withColumn("route_id", lit(1.5))
    )
    routes.createOrReplaceGlobalTempView("routes")
    with pytest.raises(
        SchemaMismatch, match="route_id .* is double; carrier_id .* is missing"
    ):
        Warehouse.from_catalog(spark, "global_temp", convert=True)["routes"]
