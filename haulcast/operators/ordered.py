"""Skew-tolerant ordered window aggregations and as-of joins.

A window function sorts all rows for a key in one task. To avoid that bottleneck, hot keys are
range-partitioned into slices of consecutive rows. The window runs per slice, and the results are
combined with values carried over from the other slices, using one summary row per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    last,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from haulcast.sources.scratch import materialize

# A key is sliced once it exceeds half the average row count of a shuffle partition.
SLICES_PER_PARTITION = 32
MIN_SLICE_ROWS = 2_000
# Limits both broadcasts: the slice boundaries and the summaries (at most two per boundary).
MAX_SLICE_BOUNDARIES = 100_000


@dataclass(frozen=True)
class _Measures:
    previous: Sequence[str]
    before: Sequence[str]
    total: Sequence[str]


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    before: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window aggregates partitioned by `keys` and sorted ascending by `order_by`.

    `order_by` must uniquely identify rows within a key. The input is materialized and counted
    eagerly.

    Args:
        previous: new columns holding an expression's last non-null value in the preceding rows.
        before: new columns holding an expression's sum over the preceding rows (0 for the first).
        total: new columns holding an expression's sum over all rows for the key.
    """
    previous = previous or {}
    before = before or {}
    total = total or {}
    measures = _Measures(list(previous), list(before), list(total))
    rows = materialize(rows.withColumns({**previous, **before, **total}))

    key_counts = rows.groupBy(*keys).count()
    total_rows, max_key_rows = key_counts.agg(F.sum("count"), F.max("count")).first()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(num_partitions * SLICES_PER_PARTITION, MAX_SLICE_BOUNDARIES // 2)
    rows_per_slice = max(MIN_SLICE_ROWS, (total_rows or 0) // num_slices)
    skew_threshold = rows_per_slice * SLICES_PER_PARTITION // 2
    if (max_key_rows or 0) <= skew_threshold:
        return _scan(rows, keys, order_by, measures)

    hot_keys = key_counts.filter(col("count") > skew_threshold)
    boundaries = _cuts(
        rows, hot_keys, keys, order_by, rows_per_slice, limit=2 * num_slices
    )
    sliced = _assign_slice_ids(
        _broadcast_left_join(rows, boundaries, keys), order_by, limit=2 * num_slices
    )
    return _scan_slices(sliced, keys, order_by, measures).select(*rows.columns)


def join_as_of(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    time: str,
    row_id: Sequence[str],
    into: str,
) -> DataFrame:
    """Add the latest `history` row for each row's key, at or before its time, as struct `into`.

    `history` must have one row per key and time, and `row_id` must uniquely identify `rows`.
    The inputs are unioned and sorted instead of joined, so the cost scales with the sum of
    their sizes rather than the product.
    """
    value_cols = [name for name in history.columns if name != key]
    history_structs = history.select(key, time, struct(*value_cols).alias(into))
    combined = rows.unionByName(history_structs, allowMissingColumns=True)
    scanned = scan_in_order(
        combined.withColumn("_asks", col(into).isNull()),
        [key],
        [time, "_asks", *row_id],
        previous={into: col(into)},
    )
    return scanned.filter("_asks").drop("_asks")


def _scan(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], measures: _Measures
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            name: last(name, ignorenulls=True).over(preceding_frame)
            for name in measures.previous
        }
        | {
            name: zeroifnull(F.sum(name).over(preceding_frame))
            for name in measures.before
        }
        | {name: F.sum(name).over(full_frame) for name in measures.total}
    )


def _cuts(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_slice: int,
    limit: int,
) -> DataFrame:
    """Return the sorted slice start boundaries for each hot key.

    About one row in `rows_per_slice` is sampled by hash, so boundaries follow the distribution of
    the data and are deterministic across task retries. They affect load balance, never results.
    """
    sample_hash = xxhash64(*keys, *order_by)
    sampled = rows.filter(sample_hash < -(2**63) + 2**64 // rows_per_slice - 1)
    return (
        _null_safe_join(sampled, hot_keys.select(*keys), keys, "left_semi")
        .select(*keys, struct(*order_by).alias("_cut"), sample_hash.alias("_lot"))
        .orderBy("_lot", *keys, "_cut")
        .limit(limit)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )


def _assign_slice_ids(
    rows: DataFrame, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Assign slice IDs by binary search over the boundaries, unrolled to stay within codegen."""
    position = f"struct({', '.join(order_by)}) AS _position"
    rows = rows.selectExpr("*", position, "0 AS _slice", "_cuts IS NOT NULL AS _is_cut")
    for step in (2**power for power in reversed(range(limit.bit_length()))):
        boundary_reached = f"get(_cuts, _slice + {step - 1}) <= _position"
        rows = rows.withColumn(
            "_slice", expr(f"_slice + if({boundary_reached}, {step}, 0)")
        )
    return rows.drop("_cuts", "_position")


def _scan_slices(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str], measures: _Measures
) -> DataFrame:
    slice_key = [*keys, "_slice"]
    position = struct(*order_by)
    summaries = (
        sliced.filter("_is_cut")
        .groupBy(*slice_key)
        .agg(
            *(
                max_by(name, when(col(name).isNotNull(), position)).alias(name)
                for name in measures.previous
            ),
            *(F.sum(name).alias(name) for name in (*measures.before, *measures.total)),
        )
    )
    carry_by_slice = _scan(summaries, keys, ["_slice"], measures).select(
        *slice_key,
        struct(*measures.previous, *measures.before, *measures.total).alias("_carry"),
    )
    carry = col("_carry")
    return _broadcast_left_join(
        _scan(sliced, slice_key, order_by, measures), carry_by_slice, slice_key
    ).withColumns(
        {name: coalesce(name, carry[name]) for name in measures.previous}
        | {name: col(name) + zeroifnull(carry[name]) for name in measures.before}
        | {name: coalesce(carry[name], name) for name in measures.total}
    )


def _broadcast_left_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    return _null_safe_join(rows, broadcast(lookup), on, "left")


def _null_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_other_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
