"""Idempotent, order-independent upserts into a stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct

from haulcast.sources.scratch import Scratch
from haulcast.sources.stored_table import StoredTable


def upsert_if_newer(
    table: StoredTable,
    updates: DataFrame,
    sequence_by: Column,
    preserve_columns: Sequence[str] = (),
    lookup_filter: Column | None = None,
) -> None:
    """Upsert rows that have a new key or a greater `sequence_by` value than the stored row.

    Args:
        updates: the incoming rows, which must be unique per key.
        preserve_columns: columns whose non-null stored values are kept when a row is replaced.
        lookup_filter: a predicate that all stored rows with matching keys must satisfy.
    """
    if not table.exists():
        table.upsert(updates)
        return
    with Scratch(table.spark) as scratch:
        updates = scratch.keep(updates)
        stored_struct = struct(sequence_by.alias("recency"), *preserve_columns).alias(
            "_stored"
        )
        existing_df = table.lookup(updates.select(*table.key), lookup_filter).select(
            *table.key, stored_struct
        )
        stored = col("_stored")
        newer_df = updates.join(existing_df, table.key, "left").filter(
            stored.isNull() | (sequence_by > stored["recency"])
        )
        table.upsert(
            newer_df.withColumns(
                {name: coalesce(stored[name], name) for name in preserve_columns}
            )
        )
