"""CLI for read-only, ad hoc queries: `python -m haulcast.explore --help`."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from haulcast.feeds import FEEDS
from haulcast.operators.documents import preview_documents
from haulcast.operators.filters import TimeWindow
from haulcast.operators.references import (
    lookup_ship_ids,
    rank_reference_types,
    search_references,
)
from haulcast.session import build_session
from haulcast.settings import parse_customer_codes
from haulcast.sources.literals import create_string_df
from haulcast.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session("haulcast explore")
    if options.catalog:
        warehouse = Warehouse.from_catalog(spark, options.catalog)
    else:
        warehouse = Warehouse.from_folder(spark, options.tables)
    options.answer(warehouse, options).show(options.rows, truncate=False, vertical=True)


def _preview_feed(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    feed = FEEDS[options.feed]
    now = options.now or datetime.now(UTC)
    window = TimeWindow(now - timedelta(hours=options.hours), now)
    return preview_documents(
        feed, feed.extract(warehouse, options.customers, window), options.rows
    )


def _find_shipments(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    references_df = warehouse["order_references"]
    rows = [(ship_id,) for ship_id in options.ship_id]
    ids_df = create_string_df(references_df.sparkSession, ["ship_id"], rows)
    return lookup_ship_ids(
        ids_df, references_df, warehouse["freight_orders"], warehouse["routes"]
    )


def _list_reference_types(
    warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    return rank_reference_types(warehouse["order_references"]).orderBy("type_rank")


def _search(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return search_references(
        warehouse["order_references"], options.fragment, options.rows
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="haulcast.explore", description="Look into the sources."
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tables", help="folder holding the source tables as <name>.parquet"
    )
    source.add_argument("--catalog", help="catalog namespace holding the source tables")
    parser.add_argument("--rows", type=int, default=10, help="how many rows to print")
    subparsers = parser.add_subparsers(required=True)

    sample = subparsers.add_parser(
        "sample", help="a feed's first rows as documents, not sent"
    )
    sample.add_argument("feed", choices=FEEDS)
    sample.add_argument("--customers", type=parse_customer_codes, required=True)
    sample.add_argument("--hours", type=float, default=24, help="how far to look back")
    sample.add_argument(
        "--now", type=datetime.fromisoformat, help="ISO time to look back from"
    )
    sample.set_defaults(answer=_preview_feed)

    find = subparsers.add_parser(
        "find", help="the orders, routes and carriers behind Ship IDs"
    )
    find.add_argument("ship_id", nargs="+")
    find.set_defaults(answer=_find_shipments)

    subparsers.add_parser("labels", help="reference labels by use").set_defaults(
        answer=_list_reference_types
    )

    search = subparsers.add_parser(
        "search", help="references whose label contains a fragment"
    )
    search.add_argument("fragment")
    search.set_defaults(answer=_search)
    return parser


if __name__ == "__main__":
    main()
