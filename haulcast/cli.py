"""CLI entry point for schedulers: `python -m haulcast trace|milestone|cleanup|compact`.

By default, a feed extracts the window after its watermark. With `--arrivals` it streams new files
instead, and with `--catch-up` it delivers documents that its scheduled runs no longer cover.
`take-over` initializes the state from the ledger and watermarks of a previous deployment.
"""

import argparse
import json
import logging
import os
import traceback
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from haulcast.delivery.posting import HttpTransport, PostingPolicy
from haulcast.delivery.receivers import LiveReceiver, Receiver, ReplayReceiver
from haulcast.events import LOGGER, log_event
from haulcast.feeds import FEEDS
from haulcast.functions.times import as_utc
from haulcast.plans.catch_up import CATCH_UP_KINDS, run_catch_up
from haulcast.plans.cleanup import clean_ledger, vacuum_ledger
from haulcast.plans.dispatch import Deployment
from haulcast.plans.feed_run import run_feed
from haulcast.plans.ledger_merge import with_event_days
from haulcast.session import build_session
from haulcast.settings import (
    GRACE_PERIOD,
    LOOKBACK,
    MAX_ATTEMPTS,
    OVERLAP,
    RETENTION,
    Settings,
    parse_customer_codes,
)
from haulcast.sources.files import Location
from haulcast.sources.state import FeedState
from haulcast.sources.warehouse import Warehouse
from haulcast.streaming.base import read_table_stream
from haulcast.streaming.feed import FeedStream

HEADERS_ENV_VAR = "HAULCAST_RECEIVER_HEADERS"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Return 0 on completion, even with transient failures, and 1 on error.

    An unknown job or option exits with status 2 before Spark starts.
    """
    options = _build_parser().parse_args(argv)
    LOGGER.setLevel(options.log_level)
    log_event("job_start", job=options.job)
    try:
        _run_job(options, spark or build_session(f"haulcast {options.job}"))
    except Exception as error:
        details = {"error": error, "exception": traceback.format_exc()}
        log_event("job_failed", logging.ERROR, job=options.job, **details)
        return 1
    log_event("job_complete", job=options.job)
    return 0


def _run_job(options: argparse.Namespace, spark: SparkSession) -> None:
    settings = Settings(
        customers=parse_customer_codes(options.customers),
        overlap=timedelta(minutes=options.overlap_minutes),
        lookback=timedelta(hours=options.lookback_hours),
        retention=timedelta(days=options.retention_days),
        max_attempts=options.max_attempts,
        diagnostics=options.diagnostics,
        row_outcomes=options.row_outcomes,
        grace=timedelta(hours=options.grace_hours),
    )
    now = as_utc(options.now or datetime.now(UTC))
    state = FeedState(Location(spark, options.state))
    if options.job == "cleanup":
        clean_ledger(state, now, settings.retention)
        vacuum_ledger(state, settings.grace)
    elif options.job == "compact":
        state.compact()
        vacuum_ledger(state, settings.grace)
    elif options.job == "take-over":
        _import_state(_warehouse(options, spark), state, settings)
    else:
        warehouse = _warehouse(options, spark)
        receiver = _receiver(options, warehouse, state)
        _run_feed(options, Deployment(warehouse, state, receiver, settings), now)


def _import_state(warehouse: Warehouse, state: FeedState, settings: Settings) -> None:
    if not state.ledger.read().isEmpty():
        raise ValueError(
            "the state already has a ledger, which taking over would replace"
        )
    ledger_df = with_event_days(
        warehouse["delivery_ledger"], warehouse, settings.customers
    )
    state.take_over(ledger_df, warehouse["feed_watermarks"])


def _run_feed(
    options: argparse.Namespace, deployment: Deployment, now: datetime
) -> None:
    feed = FEEDS[options.job]
    if options.catch_up:
        run_catch_up(options.catch_up, feed, deployment, now)
    elif options.arrivals:
        landing_dir = Location(deployment.state.spark, options.arrivals)
        FeedStream(feed, deployment).run_once(
            read_table_stream(landing_dir, feed.source_table)
        )
    else:
        run_feed(feed, deployment, now)


def _warehouse(options: argparse.Namespace, spark: SparkSession) -> Warehouse:
    if bool(options.tables) == bool(options.catalog):
        raise ValueError("give either --tables or --catalog")
    if options.catalog:
        return Warehouse.from_catalog(spark, options.catalog, options.convert_types)
    return Warehouse.from_folder(
        spark, options.tables, check=True, convert=options.convert_types
    )


def _receiver(
    options: argparse.Namespace, warehouse: Warehouse, state: FeedState
) -> Receiver:
    if not options.receiver:
        raise ValueError("give --receiver")
    if options.receiver == "recorded":
        return ReplayReceiver(
            warehouse["delivery_attempts"], any_run=bool(options.arrivals)
        )
    headers = json.loads(os.environ.get(HEADERS_ENV_VAR, "{}"))
    return LiveReceiver(
        HttpTransport(options.receiver, headers, options.timeout_seconds),
        state.location / "attempts",
        PostingPolicy(options.in_flight, options.max_attempts, portion=options.portion),
    )


def _parse_on_off(text: str) -> bool:
    if text not in ("on", "off"):
        raise argparse.ArgumentTypeError(f"{text!r} is neither on nor off")
    return text == "on"


def _parse_log_level(text: str) -> int:
    if text.upper() not in logging.getLevelNamesMapping():
        raise argparse.ArgumentTypeError(f"{text!r} is not a log level")
    return logging.getLevelNamesMapping()[text.upper()]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulcast",
        description="Run one job of the shipment-event feeds.",
        epilog=(
            "Each option can also be set in the environment, --lookback-hours for example as "
            "HAULCAST_LOOKBACK_HOURS. Request headers, which hold credentials, are read only "
            f"from {HEADERS_ENV_VAR}, as a JSON object."
        ),
    )
    parser.add_argument("job", choices=[*FEEDS, "cleanup", "compact", "take-over"])

    def add_option(
        name: str,
        help_text: str,
        default: object = None,
        required: bool = False,
        **kwargs,
    ):
        value = os.environ.get(f"HAULCAST_{name.upper().replace('-', '_')}", default)
        required = required and value is None
        parser.add_argument(
            f"--{name}", help=help_text, default=value, required=required, **kwargs
        )

    add_option(
        "state", "folder of the ledger, watermarks, outbox and summaries", required=True
    )
    add_option("customers", "comma list of customer codes", required=True)
    add_option("tables", "folder holding the source tables as <name>.parquet")
    add_option("catalog", "catalog namespace holding the source tables")
    add_option(
        "receiver", "the receiver's base URL, or 'recorded' to read delivery_attempts"
    )
    add_option(
        "arrivals", "folder whose new Parquet files are processed instead of a window"
    )
    add_option(
        "catch-up",
        "queue and deliver older documents instead of a window",
        choices=CATCH_UP_KINDS,
    )
    add_option(
        "now",
        "ISO time to run as of, instead of the clock",
        type=datetime.fromisoformat,
    )
    add_option(
        "overlap-minutes",
        "how far to reach back behind the watermark",
        OVERLAP / timedelta(minutes=1),
        type=float,
    )
    add_option(
        "lookback-hours",
        "how far to reach back at most",
        LOOKBACK / timedelta(hours=1),
        type=float,
    )
    add_option(
        "retention-days", "how long the ledger remembers", RETENTION.days, type=float
    )
    add_option("max-attempts", "attempts per document and run", MAX_ATTEMPTS, type=int)
    add_option("in-flight", "requests open at once", PostingPolicy.in_flight, type=int)
    add_option("timeout-seconds", "how long to wait for an answer", 30, type=float)
    add_option(
        "diagnostics",
        "on or off: count rows lost for lack of a Ship ID",
        "on",
        type=_parse_on_off,
    )
    add_option(
        "row-outcomes",
        "on or off: store what became of every pulled row",
        "off",
        type=_parse_on_off,
    )
    add_option(
        "convert-types",
        "on or off: accept zoned times and decimals",
        "off",
        type=_parse_on_off,
    )
    add_option(
        "portion",
        "documents posted between two ledger writes",
        PostingPolicy.portion,
        type=int,
    )
    add_option(
        "grace-hours",
        "how long superseded files stay",
        GRACE_PERIOD / timedelta(hours=1),
        type=float,
    )
    add_option(
        "log-level", "the least level that is logged", "INFO", type=_parse_log_level
    )
    return parser
