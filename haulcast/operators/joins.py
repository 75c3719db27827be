"""Join and union helpers that handle data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# A key is hot if it reaches both this fraction of all rows and this row count.
# Hot keys are salted into NUM_SALT_BUCKETS buckets.
HOT_KEY_THRESHOLD = 0.02
HOT_ROWS = 10_000
NUM_SALT_BUCKETS = 64

# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**19


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join whose skewed partitions AQE can always split.

    Spark splits a skewed partition only when both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Aggregating a lookup on the join key
    just before the join violates the first condition; grouping by the key afterwards violates
    the second. Adding a hash of the key to the join condition gives the join its own
    partitioning. No join strategy is forced: Spark still broadcasts a side that is small enough.

    Raises:
        TypeError: if a join key's type differs between sides, as equal values would hash
            differently.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _validate_join_key_types(left, right, keys)
    right_keys = {key: f"_right_{key}" for key in keys}
    hash_condition = f"hash({', '.join(keys)}) = hash({', '.join(right_keys.values())})"
    join_condition = expr(
        " AND ".join([*(f"{key} = {right_keys[key]}" for key in keys), hash_condition])
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def find_hot_keys(rows: DataFrame, *columns: str) -> dict[str, list[int]]:
    """Find up to 1 / HOT_KEY_THRESHOLD hot keys per ID column using a single-pass top-k sketch."""
    max_keys = round(1 / HOT_KEY_THRESHOLD)
    sketches = (
        f"approx_top_k({column}, {max_keys}, {8 * max_keys})" for column in columns
    )
    total_rows, *top_k_by_column = rows.selectExpr("count(*)", *sketches).first()
    min_count = max(HOT_ROWS, HOT_KEY_THRESHOLD * total_rows)
    hot_keys = (
        [key for key, count in top_k if count >= min_count and key is not None]
        for top_k in top_k_by_column
    )
    return dict(zip(columns, hot_keys, strict=True))


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    hot_keys: Mapping[str, Sequence[int]],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join with `join_skewed`, salting fact rows whose join key is hot or null.

    AQE detects skew by partition size in bytes, so it misses partitions that are expensive
    because of downstream per-row work. Only the lookup rows for hot keys are replicated.
    """
    hot_values = hot_keys[on]
    is_hot = (
        f"{on} IN ({', '.join(f'{key:d}' for key in hot_values)})"
        if hot_values
        else "false"
    )
    fact_salt = f"if({on} IS NULL OR {is_hot}, pmod(hash({row_id}), {NUM_SALT_BUCKETS}), 0) AS _salt"
    lookup_salts = (
        f"explode(sequence(0, if({is_hot}, {NUM_SALT_BUCKETS - 1}, 0))) AS _salt"
    )
    salted = facts.selectExpr("*", fact_salt)
    replicated = lookup.selectExpr("*", lookup_salts)
    return join_skewed(salted, replicated, [on, "_salt"], how).drop("_salt")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep rows whose key may be in `keys_df`, without shuffling `rows`.

    Use this before an exact join to drop unmatched rows early. Matching rows are always kept.
    The keys are broadcast as a Bloom filter of bounded size, so adding keys only raises the
    false positive rate.
    """
    _validate_join_key_types(rows, keys_df, [on])
    word_index = expr(f"pmod(xxhash64({on}), {SIEVE_WORDS})")
    bits = (f"int(shiftright(xxhash64({on}), {shift}) & 63)" for shift in (40, 46, 52))
    mask = expr(" | ".join(f"shiftleft(1L, {bit})" for bit in bits))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_set")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseOR(col("_set")) == col("_set")
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _validate_join_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    for key in keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (left, right)
        )
        if left_type != right_type:
            raise TypeError(
                f"{key} is {left_type} on the left and {right_type} on the right; cast one side"
            )
