"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from haulcast.feeds import TRACE
from haulcast.operators.filters import TimeWindow
from haulcast.plans.dispatch import not_in_ledger
from haulcast.sources.state import FeedState
from haulcast.sources.warehouse import Warehouse
from tests.builders import NOW, at, create_df, table
from tests.support import (
    QUERIES,
    override_spark_conf,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def plan(spark, data_root):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""

    def explain(name):
        with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return get_physical_plan(QUERIES[name](spark, f"{data_root}/sf0.001"))

    return explain


def parse_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_time_window_and_customer_filters_are_pushed_down(spark, data_root, plan):
    tables = Warehouse.from_folder(spark, f"{data_root}/sf0.001")
    scan_plan = get_physical_plan(
        tables.updated_in("tracking_updates", TimeWindow(at(-15), NOW))
    )
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", scan_plan + plan("trace_window"))
    )
    assert (
        "GreaterThan(updated_at_utc," in pushed_filters
        and "LessThanOrEqual(updated_at_utc," in pushed_filters
    )
    assert (
        "In(customer_code," in pushed_filters
        and "EqualTo(reference_type,Ship ID)" in pushed_filters
    )


def iter_subtrees(plan_node):
    yield plan_node
    for index in range(plan_node.children().size()):
        yield from iter_subtrees(plan_node.children().apply(index))


@pytest.mark.parametrize(
    ("name", "aggregates"), [("trace_window", 2), ("milestone_window", 1)]
)
def test_lookups_are_semi_joined_before_aggregation(spark, data_root, name, aggregates):
    df = QUERIES[name](spark, f"{data_root}/sf0.01")
    nodes = iter_subtrees(df._jdf.queryExecution().optimizedPlan())
    child_plans = [
        node.child().toString() for node in nodes if node.nodeName() == "Aggregate"
    ]
    assert len(child_plans) == aggregates and all(
        "Join LeftSemi" in child for child in child_plans
    )
    assert "RoundRobin" not in get_physical_plan(
        df
    ) and "SortMergeJoin LeftSemi" not in get_physical_plan(df)


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("trace_candidates", "current_location_city"),
        ("watermark_history", "response_body"),
        ("ledger_duplicates", "response_body"),
        ("ledger_duplicates", "current_location_city"),
    ],
)
def test_unused_wide_columns_are_pruned(plan, name, unused):
    assert unused not in " ".join(re.findall(r"ReadSchema: .*", plan(name)))


def test_documents_are_hashed_once_and_only_timezone_table_is_broadcast(plan):
    plan_text = plan("feed_documents")
    assert plan_text.count("sha2(") == 2
    operators = parse_operators(plan_text)
    assert (
        operators.count("BroadcastExchange") == operators.count("LocalTableScan") == 2
    )
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Cartesian|NestedLoop", name)
    ]


@pytest.mark.parametrize(
    ("name", "column"),
    [("trace_window", "source_created_at_utc"), ("milestone_window", "updated_at_utc")],
)
def test_window_query_is_sorted_by_timestamp(spark, data_root, name, column):
    times = [
        row[column] for row in QUERIES[name](spark, f"{data_root}/sf0.01").collect()
    ]
    assert times and times == sorted(times, key=lambda time: (time is None, time))


def test_ledger_lookup_prunes_event_day_partitions(spark, location):
    state = FeedState(location)
    event_days = {"today": NOW.date(), "long ago": at(-99_999).date(), "undated": None}
    ledger_df = table(
        spark, "delivery_ledger", [{"natural_key": key} for key in event_days]
    )
    event_days_df = create_df(
        spark, "natural_key string, event_day date", list(event_days.items())
    )
    state.take_over(ledger_df.join(event_days_df, "natural_key"))

    candidates = [(key, NOW) for key in ("today", "undated", "new")]
    candidates_df = create_df(
        spark, "natural_key string, event_time timestamp_ntz", candidates
    )
    pending_df = not_in_ledger(candidates_df, TRACE, state)
    assert re.search(
        r"PartitionFilters: .*feed.*event_day.*2026-04-02",
        get_physical_plan(pending_df),
    )
    assert collect_sorted_rows(pending_df) == [("new", NOW)]
