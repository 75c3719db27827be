"""Build one document per natural key from a feed's extract rows.

Deduplication uses an aggregate so that duplicates are combined map-side, before the shuffle.
Payloads are built only for the deduplicated rows.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit, when

from haulcast.feeds.base import Feed
from haulcast.functions.json_text import to_json_string
from haulcast.functions.keys import hash_key_string, build_key_string, natural_key
from haulcast.operators.joins import join_skewed

IDENTITY_COLUMNS = ("source_id", "order_id", "ship_id", "event_time")

# Columns used by the shared transformations, filled with nulls when missing from an extract.
_OPTIONAL_COLUMNS = {
    "order_id": "bigint",
    "ship_id": "string",
    "updated_at_utc": "timestamp_ntz",
}


@lru_cache
def document_key(feed: Feed) -> Column:
    """Return the natural key expression for a feed's extract rows."""
    return natural_key(lit(feed.name), *feed.key_parts())


def with_natural_key(feed: Feed, df: DataFrame) -> DataFrame:
    """Add a `natural_key` to valid extract rows and a `skip_reason` to invalid ones."""
    key = when(col("skip_reason").isNull(), document_key(feed))
    return _validate_rows(feed, df).withColumn("natural_key", key)


def get_valid_rows(feed: Feed, df: DataFrame) -> DataFrame:
    """Return the extract rows that pass validation, with their `natural_key`."""
    valid_df = _validate_rows(feed, df).filter("skip_reason IS NULL")
    return valid_df.withColumn("natural_key", document_key(feed))


def build_document_index(
    feed: Feed, df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate valid rows by natural key without building payloads.

    Each result has the IDENTITY_COLUMNS and `carry` columns of the key's earliest row, the row
    count as `copies`, and the latest update time as `last_updated_utc`.
    """
    return _deduplicate_rows(
        feed, get_valid_rows(feed, df), ["natural_key"], [*IDENTITY_COLUMNS, *carry]
    )


def prepare_documents(
    feed: Feed, df: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Build the document index with the `render_documents` inputs, optionally limited to `keys`."""
    valid_df = get_valid_rows(feed, df)
    if keys is not None:
        valid_df = join_skewed(valid_df, keys, "natural_key", "left_semi")
    return _deduplicate_rows(
        feed, valid_df, ["natural_key"], _render_input_columns(feed)
    )


def documents(feed: Feed, df: DataFrame) -> DataFrame:
    """Return one document per natural key, with a `payload` built from its earliest row."""
    return render_documents(feed, prepare_documents(feed, df))


def render_documents(feed: Feed, df: DataFrame) -> DataFrame:
    """Add the outbox's `payload` and `endpoint` columns to valid rows."""
    return feed.with_payload(df).withColumn("endpoint", lit(feed.endpoint))


def validate_and_deduplicate(feed: Feed, df: DataFrame) -> DataFrame:
    """Deduplicate valid rows by key and invalid rows by source and order ID, in a single pass.

    Keys are hashed after the shuffle. Sorting by the unhashed key clusters each shipment's rows,
    which compresses much better than hash order.
    """
    key_string = when(col("skip_reason").isNull(), _document_key_text(feed))
    is_invalid = col("natural_key").isNull()
    group_cols = [
        col("natural_key"),
        when(is_invalid, col("source_id")),
        when(is_invalid, col("order_id")),
    ]
    source_values = when(is_invalid, expr(f"struct({', '.join(df.columns)})"))
    keyed_df = _validate_rows(feed, df).withColumn("natural_key", key_string)
    keyed_df = keyed_df.withColumn("source_values", to_json_string(source_values))
    carry = [*_render_input_columns(feed), "skip_reason", "source_values"]
    deduplicated_df = _deduplicate_rows(feed, keyed_df, group_cols, carry)
    return deduplicated_df.withColumn(
        "natural_key", hash_key_string(col("natural_key"))
    )


def filter_valid_documents(validated_df: DataFrame) -> DataFrame:
    """Keep the valid rows from `validate_and_deduplicate`."""
    return validated_df.filter("natural_key IS NOT NULL")


def to_quarantine_entries(validated_df: DataFrame) -> DataFrame:
    """Return invalid rows from `validate_and_deduplicate`, with skip reason and source JSON."""
    return validated_df.filter("skip_reason IS NOT NULL").selectExpr(
        "feed",
        "source_id",
        "order_id",
        "skip_reason",
        "copies AS row_count",
        "source_values",
    )


def extract_quarantine_entries(feed: Feed, df: DataFrame) -> DataFrame:
    """Return an extract's quarantine entries without computing keys for its valid rows."""
    return to_quarantine_entries(
        validate_and_deduplicate(feed, df.filter(feed.skip_reason().isNotNull()))
    )


def preview_documents(feed: Feed, df: DataFrame, limit: int = 1) -> DataFrame:
    """Return the first `limit` rows in send order, with a key and JSON payload or a skip reason."""
    sort_cols = [*feed.file_order, "order_id", *feed.tie_breakers]
    preview_df = (
        _validate_rows(feed, df).orderBy(*map(asc_nulls_last, sort_cols)).limit(limit)
    )
    is_valid = col("skip_reason").isNull()
    return feed.with_payload(preview_df).select(
        "feed",
        "source_id",
        "order_id",
        "skip_reason",
        when(is_valid, document_key(feed)).alias("natural_key"),
        when(is_valid, to_json_string(col("payload"))).alias("payload_json"),
    )


@lru_cache
def _document_key_text(feed: Feed) -> Column:
    return build_key_string(lit(feed.name), *feed.key_parts())


def _render_input_columns(feed: Feed) -> list[str]:
    return [*IDENTITY_COLUMNS, *feed.payload_columns, *feed.file_order]


def _validate_rows(feed: Feed, df: DataFrame) -> DataFrame:
    existing_cols = df.columns
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in _OPTIONAL_COLUMNS.items()
        if name not in existing_cols
    }
    event_time = (
        col(feed.event_time) if feed.event_time else lit(None).cast("timestamp_ntz")
    )
    return df.withColumns(
        {
            **missing_cols,
            "feed": lit(feed.name),
            "source_id": col(feed.source_id),
            "event_time": event_time,
            "skip_reason": feed.skip_reason(),
        }
    )


def _deduplicate_rows(
    feed: Feed,
    keyed_df: DataFrame,
    group_cols: Sequence[str | Column],
    carry: Sequence[str],
) -> DataFrame:
    sort_cols = ["updated_at_utc", "source_id", "order_id", *feed.tie_breakers]
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in sort_cols)
    first_row = expr(
        f"min_by(struct({', '.join(dict.fromkeys(carry))}), struct({nulls_last}))"
    )
    return (
        keyed_df.groupBy(*group_cols)
        .agg(
            first_row.alias("first"),
            count("*").alias("copies"),
            F.max("updated_at_utc").alias("last_updated_utc"),
        )
        .select(
            lit(feed.name).alias("feed"),
            "natural_key",
            "first.*",
            "copies",
            "last_updated_utc",
        )
    )
