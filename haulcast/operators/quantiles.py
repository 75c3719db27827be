"""Scalable exact percentiles. Spark's built-ins buffer all of a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from haulcast.operators.ordered import scan_in_order


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column
) -> DataFrame:
    """Compute exact percentiles of `value_col` per key using the nearest-rank method.

    Args:
        percentiles: mapping of output column name to percentile (0-100).
        extra_aggs: additional aggregates over each key's distinct values and their `frequency`.
    """
    frequency = col("frequency")
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    ranked = scan_in_order(
        histogram,
        keys,
        [value_col],
        before={"_below": frequency},
        total={"_all": frequency},
    )
    scaled_cumulative_count = 100 * (col("_below") + frequency)
    percentile_aggs = [
        F.min(
            when(scaled_cumulative_count >= percentile * col("_all"), col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(*extra_aggs, *percentile_aggs)
