"""A distributed Bloom filter, stored as a table so it can scale beyond a single machine.

This is a split-block Bloom filter: each key sets two bits in each of the four words of one block.
It is built with a per-block aggregation and probed with an equi-join on the block. At 16 keys per
block, it uses about two bytes per key and has a false positive rate of about 0.15%.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from haulcast.operators.joins import join_skewed

KEYS_PER_BLOCK = 16

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
BLOOM_FILTER_COLUMNS = dict.fromkeys(("block_count", "block", *_WORD_COLUMNS), "bigint")


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], max_blocks: int = sys.maxsize
) -> DataFrame:
    """Build a Bloom filter on the key columns, sized by row count. Empty blocks are omitted.

    Capping the size at `max_blocks` adds false positives but never causes false negatives.
    """
    block_count = min(df.count() // KEYS_PER_BLOCK + 1, max_blocks)
    return (
        _with_key_hashes(df, keys, block_count)
        .groupBy("block")
        .agg(
            *(
                bit_or(_bit_mask(index)).alias(word)
                for index, word in enumerate(_WORD_COLUMNS)
            )
        )
        .withColumn("block_count", lit(block_count))
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` that is false only for keys definitely absent from the filter."""
    block_count = bloom_filter.agg(F.max("block_count")).first()[0] or 1
    might_contain = col("block_count").isNotNull()
    for index, word in enumerate(_WORD_COLUMNS):
        might_contain &= col(word).bitwiseAND(_bit_mask(index)) == _bit_mask(index)
    joined = join_skewed(
        _with_key_hashes(df, keys, block_count), bloom_filter, "block", "left"
    )
    return joined.select(*df.columns, might_contain.alias(output_col))


def _with_key_hashes(df: DataFrame, keys: Sequence[str], block_count: int) -> DataFrame:
    return df.withColumns(
        {
            "block": pmod(xxhash64(*keys), block_count),
            "_bits": xxhash64(lit("bits"), *keys),
        }
    )


def _bit_mask(word_index: int) -> Column:
    positions = (
        f"int(shiftright(_bits, {12 * word_index + offset}) & 63)" for offset in (0, 6)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
