"""Queries for source table loading, data quality checks and Ship ID references."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulcast.functions.times import timestamp_ntz_literal
from haulcast.operators import references
from haulcast.plans.ship_id_table import (
    merge_references,
    diff_ship_ids,
    get_ship_id_table,
)
from haulcast.plans.source_load import load_sources
from haulcast.queries.scenario import SETTINGS, create_temp_location
from haulcast.reports import source_quality
from haulcast.settings import parse_customer_codes
from haulcast.sources.schemas import SOURCE_TABLES
from haulcast.sources.warehouse import Warehouse

PROPOSED_CUSTOMERS = " ALVOQ, BRUNTIX,,CEVARO ,ALVOQ,NOSUCH"
SHIP_IDS_BUILT_AT = datetime(2026, 3, 7)


def source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the seven source tables, then profile every column of the stored copies."""
    loaded_tables = load_sources(
        Warehouse.from_folder(spark, data_dir, check=True), create_temp_location(spark)
    )
    return source_quality.profile_columns(
        {name: loaded_tables[name] for name in SOURCE_TABLES}
    )


def source_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key relationship between the source tables."""
    return source_quality.count_orphans(Warehouse.from_folder(spark, data_dir))


def customer_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders each proposed customer code would match, or miss due to spelling."""
    orders = Warehouse.from_folder(spark, data_dir)["freight_orders"]
    return source_quality.audit_customer_selection(
        orders, parse_customer_codes(PROPOSED_CUSTOMERS)
    )


def event_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the receiver's code for each event type and how many events use the defaults."""
    return source_quality.summarize_code_usage(
        Warehouse.from_folder(spark, data_dir)["stop_events"]
    )


def latest_ship_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current Ship ID for each order."""
    return references.get_latest_ship_ids(_read_references(spark, data_dir)).drop(
        "first_ship_id_at"
    )


def ship_id_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's Ship ID history as validity periods."""
    return references.build_ship_id_periods(_read_references(spark, data_dir))


def ship_id_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Ship ID table, merge in newer references and return the diff."""
    references_df = _read_references(spark, data_dir)
    updated_at = col("updated_at_utc")
    table = get_ship_id_table(create_temp_location(spark))
    merge_references(
        table,
        references_df.filter(updated_at <= timestamp_ntz_literal(SHIP_IDS_BUILT_AT)),
    )
    initial_snapshot = table.read()
    merge_references(
        table,
        references_df.filter(
            updated_at > timestamp_ntz_literal(SHIP_IDS_BUILT_AT - SETTINGS.overlap)
        ),
    )
    return diff_ship_ids(initial_snapshot, table.read())


def ship_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reference value as a Ship ID and return its orders, routes and carriers."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    references_df = warehouse["order_references"]
    lookup_keys = references_df.selectExpr("reference_value AS ship_id")
    return references.lookup_ship_ids(
        lookup_keys, references_df, warehouse["freight_orders"], warehouse["routes"]
    )


def reference_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reference types by frequency to help identify the one that holds the Ship ID."""
    return references.rank_reference_types(_read_references(spark, data_dir))


def reference_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten non-deleted references whose type contains "ship"."""
    return references.search_references(
        _read_references(spark, data_dir), "ship", limit=10
    )


def _read_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse.from_folder(spark, data_dir)["order_references"]
