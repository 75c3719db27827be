"""Tests for shuffle and write volume in streaming feeds, and the helpers that reduce it."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from haulcast.delivery.receivers import ReplayReceiver
from haulcast.feeds import TRACE
from haulcast.functions.keys import pack_keys, unpack_keys
from haulcast.operators import joins
from haulcast.operators.joins import prefilter_by_keys
from haulcast.plans.dispatch import Deployment, not_in_ledger
from haulcast.sources.outbox import ENVELOPE_SCHEMA
from haulcast.sources.schemas import to_ddl
from haulcast.sources.scratch import Scratch
from haulcast.sources.state import FeedState
from haulcast.streaming.feed import FeedStream
from tests.builders import (
    SETTINGS,
    at,
    create_df,
    hash_key,
    table,
    trace_key,
    warehouse,
)
from tests.support import override_spark_conf, collect_sorted_rows


def build_trace_stream(spark, location, ledger=(), attempts=()):
    state = FeedState(location)
    state.take_over(table(spark, "delivery_ledger", ledger))
    receiver = ReplayReceiver(table(spark, "delivery_attempts", attempts), any_run=True)
    return FeedStream(TRACE, Deployment(warehouse(spark), state, receiver, SETTINGS))


def test_batch_filters_out_other_customers_pings_before_joins(spark):
    pings = [{"route_id": 1 + i % 100} for i in range(1_000)]
    tables = warehouse(spark, tracking_updates=pings)
    with Scratch(spark) as scratch:
        filtered = TRACE.narrow(tables, SETTINGS.customers, None, scratch)
        assert collect_sorted_rows(
            filtered["tracking_updates"].groupBy("route_id").count()
        ) == [(1, 10)]


def test_replay_receiver_returns_responses_only_for_batch_keys(spark):
    attempts = table(
        spark, "delivery_attempts", [{"natural_key": str(n)} for n in range(1_000)]
    )
    documents = create_df(spark, "natural_key string", [("7",), ("unanswered",)])
    responses = ReplayReceiver(attempts, any_run=True).answer(documents, "trace", at(0))
    assert collect_sorted_rows(responses, "natural_key") == [("7",)]


def test_batch_ignores_unrelated_ledger_entries_attempts_and_pings(spark, location):
    unrelated = [{"natural_key": hash_key(str(i))} for i in range(10_000)]
    ledger = [*unrelated, {"natural_key": trace_key("recorded")}]
    stream = build_trace_stream(
        spark, location, ledger, [*unrelated, {"natural_key": trace_key()}]
    )
    pings = [{}, {"trailer_number": "recorded"}, {"trailer_number": "unanswered"}]
    pings += [{"route_id": 2 + i % 100} for i in range(10_000)]

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stream.apply(table(spark, "tracking_updates", pings), 0)

    outcomes = dict(
        collect_sorted_rows(stream.queued_documents(), "natural_key", "outcome")
    )
    assert outcomes == {trace_key(): "sent", trace_key("unanswered"): "pending"}


def test_streaming_outbox_is_smaller_than_raw_payloads(spark, location):
    stream = build_trace_stream(spark, location)
    pings = [{"source_created_at_utc": at(minute)} for minute in range(1_000)]
    stream.apply(table(spark, "tracking_updates", pings), 0)
    payloads = [row.payload_json for row in stream.queued_documents().collect()]
    outbox_bytes = sum(
        file.stat().st_size for file in Path(location.uri, "outbox").rglob("part-*")
    )
    assert (
        len(set(payloads)) == 1_000 and 0 < outbox_bytes < sum(map(len, payloads)) / 2
    )


@pytest.mark.parametrize("ledger", [None, [], [{"natural_key": "other"}]])
def test_not_in_ledger_keeps_all_documents_when_no_keys_match(spark, location, ledger):
    state = FeedState(location)
    if ledger is not None:
        state.take_over(table(spark, "delivery_ledger", ledger))
    schema = f"{to_ddl(ENVELOPE_SCHEMA)}, payload struct<loadNumber: string>"
    document = (trace_key(), TRACE.endpoint, 1, "S1", at(0), {"loadNumber": "S1"})
    queued = state.outbox.add(
        create_df(spark, schema, [document]), "trace", "1", ["source_id"]
    )
    assert (
        collect_sorted_rows(not_in_ledger(queued, TRACE, state), *queued.columns)
        == collect_sorted_rows(queued)
        != []
    )


def test_pack_keys_halves_hash_size_and_round_trips_without_collisions(spark):
    key = hash_key("any")
    values = [
        None,
        "",
        "0",
        "00",
        "61",
        "a",
        "0a",
        "0A",
        "\0",
        "\1a",
        "é",
        " 0a",
        key,
        key.upper(),
    ]
    df = create_df(spark, "natural_key string", [(value,) for value in values])
    assert collect_sorted_rows(
        unpack_keys(pack_keys(df).distinct())
    ) == collect_sorted_rows(df)
    assert len(pack_keys(df.filter(col("natural_key") == key)).first()[0]) == 33


@pytest.mark.parametrize(("words", "most"), [(joins.SIEVE_WORDS, 2_010), (4, 20_000)])
def test_prefilter_keeps_each_match_once_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(20_000).selectExpr("id % 10000 - 5000 AS id")
    keys_df = df.filter("id % 10 = 0")
    filtered = collect_sorted_rows(prefilter_by_keys(df, keys_df, "id"))
    assert [row for row in filtered if row[0] % 10 == 0] == collect_sorted_rows(
        keys_df
    ) and len(filtered) <= most


def test_prefilter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="cast one side"):
        prefilter_by_keys(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id"
        )
