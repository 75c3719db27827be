"""Tests for the `cli` and `explore` command-line entry points."""

import pytest

from haulcast import cli, explore
from haulcast.sources.state import FeedState
from tests.builders import StubReceiver, at, table, trace_key, warehouse
from tests.support import collect_sorted_rows, run_named_sql


def test_rejects_unknown_job(spark):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["tender", "--state=x", "--customers=A"], spark)
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--customers=,"], "names no customer"),
        (["--customers=A"], "--tables or --catalog"),
        (["--customers=A", "--tables=/nowhere"], "--receiver"),
        (
            ["--customers=A", "--tables=/nowhere", "--receiver=recorded"],
            "PATH_NOT_FOUND",
        ),
    ],
)
def test_failed_job_logs_error_and_exits_with_code_one(
    spark, location, caplog, options, complaint
):
    assert cli.main(["trace", f"--state={location.uri}", *options], spark) == 1
    assert '"job_failed"' in caplog.text and complaint in caplog.text


def test_options_fall_back_to_environment_variables(spark, location, monkeypatch):
    state = FeedState(location)
    entries = [
        {"natural_key": str(days), "sent_at_utc": at(-1440 * days)} for days in (9, 11)
    ]
    state.take_over(table(spark, "delivery_ledger", entries))
    monkeypatch.setenv("HAULCAST_STATE", location.uri)
    monkeypatch.setenv("HAULCAST_CUSTOMERS", "A")
    monkeypatch.setenv("HAULCAST_RETENTION_DAYS", "10")
    monkeypatch.setenv("HAULCAST_NOW", "2030-01-01")
    assert cli.main(["cleanup", "--now=2026-04-02T07:00:00-05:00"], spark) == 0
    assert collect_sorted_rows(state.ledger.read(), "natural_key") == [("9",)]


def test_take_over_backfills_event_day_and_only_compaction_rewrites_ledger(
    spark, location, monkeypatch, caplog
):
    tables = warehouse(
        spark,
        tracking_updates=[{}, {"trailer_number": "T2"}],
        delivery_ledger=[{"natural_key": trace_key()}],
    )
    monkeypatch.setattr(cli, "_warehouse", lambda *_: tables)
    monkeypatch.setattr(cli, "_receiver", lambda *_: StubReceiver())
    ledger = FeedState(location).ledger

    def run_job(job, *extra_args):
        options = [
            f"--state={location.uri}",
            "--customers=ACME",
            f"--now={at(0)}",
            *extra_args,
        ]
        return cli.main([job, *options], spark)

    assert run_job("take-over", "--log-level=warning") == 0 and not caplog.messages
    assert run_job("take-over") == 1 and "already has a ledger" in caplog.text
    assert (
        run_job("trace") == 0
        and "run_complete" in caplog.text
        and not ledger.superseded_folders()
    )
    assert run_job("compact") == 0 and len(ledger.superseded_folders()) == 2
    assert collect_sorted_rows(ledger.read(), "event_day") == [(at(0).date(),)] * 2


def test_catch_up_delivers_documents_missed_by_scheduled_runs(
    spark, location, monkeypatch
):
    def make_ping(trailer, days_ago):
        return {"trailer_number": trailer, "updated_at_utc": at(-1440 * days_ago)}

    tables = warehouse(
        spark,
        tracking_updates=[
            make_ping("early", 30),
            make_ping("old", 10),
            make_ping("refused", 10),
        ],
        order_references=[{"updated_at_utc": at(-1440 * 20)}],
    )
    state = FeedState(location)
    receiver = StubReceiver()
    rejected = {
        "natural_key": trace_key("refused"),
        "delivery_status": "failed_permanently",
    }
    state.take_over(table(spark, "delivery_ledger", [rejected]))
    monkeypatch.setattr(cli, "_warehouse", lambda *_: tables)
    monkeypatch.setattr(cli, "_receiver", lambda *_: receiver)

    for mode in ("late-ship-ids", "backfill", "rejected"):
        options = [f"--catch-up={mode}", f"--state={location.uri}", "--customers=ACME"]
        assert cli.main(["trace", *options], spark) == 0
    assert receiver.received == [
        trace_key(trailer) for trailer in ("early", "old", "refused")
    ]
    assert (
        collect_sorted_rows(state.ledger.read(), "delivery_status") == [("sent",)] * 3
    )
    assert not state.watermarks.exists()


def test_incoming_files_are_processed_once(spark, location, monkeypatch):
    receiver = StubReceiver()
    arrivals_uri = (location / "arrivals").uri
    monkeypatch.setattr(cli, "_warehouse", lambda *_: warehouse(spark))
    monkeypatch.setattr(cli, "_receiver", lambda *_: receiver)
    table(spark, "tracking_updates", [{}]).write.parquet(arrivals_uri)
    options = [
        f"--arrivals={arrivals_uri}",
        f"--state={location.uri}",
        "--customers=ACME",
    ]
    assert [cli.main(["trace", *options], spark) for _ in range(2)] == [0, 0]
    assert receiver.received == [trace_key()]


def test_explore_commands_print_results(spark, data_root, capsys):
    data_dir = f"{data_root}/sf0.001"

    def run_explore(*args):
        explore.main([f"--tables={data_dir}", *args], spark)
        return capsys.readouterr().out

    (shipment,) = run_named_sql(
        data_dir, "ship_id_lookup", rest="ORDER BY ship_id DESC LIMIT 1"
    ).to_pylist()
    assert shipment["order_number"] in run_explore("find", shipment["ship_id"])
    assert "Ship ID" in run_explore("labels") and "Ship ID" in run_explore(
        "search", "SHIP"
    )
    customers = "--customers=ALVOQ,BRUNTIX,CEVARO"
    assert '"eventCode"' in run_explore(
        "sample", "milestone", customers, "--now=2026-03-14", "--hours=300"
    )
