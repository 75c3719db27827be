"""Helpers for selecting a small subset of documents without shuffling the full corpus text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from haulcast.llm.tasks import text_or_empty
from haulcast.operators.key_filter import build_bloom_filter, probe_bloom_filter
from haulcast.sources.scratch import materialize

# Caps the broadcast Bloom filter at 48 MiB. Above about 50 million keys it filters out few rows.
MAX_FILTER_BLOCKS = 2**20


def document_key_columns() -> list[Column]:
    """Return `doc_id` and `text_hash`; the hash distinguishes texts with a duplicate or null id."""
    return [col("doc_id").cast("long"), xxhash64(text_or_empty()).alias("text_hash")]


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select `document_key_columns` and nest each row in a `row` struct to avoid name collisions."""
    return docs.select(*document_key_columns(), struct("*").alias("row"))


def prefilter_by_hash(
    df: DataFrame, hash_column: Column, sample_size: int
) -> DataFrame:
    """Keep about `2 * sample_size` rows with the smallest 64-bit hash, or all rows if there are fewer.

    Sorting and limiting directly would make every task emit its own top `sample_size` rows.
    """
    return df.filter(
        hash_column / 2.0**64 + 0.5 <= 2 * sample_size / max(df.count(), 1)
    )


def split_join_candidates(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches in `lookup_df` and definite non-matches with a Bloom filter.

    The possible matches can include false positives, so they still need a join on `join_keys`.
    """
    bloom_filter = materialize(
        build_bloom_filter(lookup_df.select(*join_keys), join_keys, MAX_FILTER_BLOCKS)
    )
    flagged_df = probe_bloom_filter(df, join_keys, broadcast(bloom_filter), "suspect")
    return flagged_df.filter("suspect").drop("suspect"), flagged_df.filter(
        "NOT suspect"
    ).drop("suspect")
