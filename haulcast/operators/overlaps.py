"""Find overlapping intervals within each key without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from haulcast.operators.joins import join_skewed
from haulcast.operators.ordered import scan_in_order

_BLOCK_SIZE = 128


def find_overlapping_pairs(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return one row per pair of intervals with the same key and an overlap of positive length.

    `intervals` must have `begins`, `ends` and an `id_col` that is unique within each key. The
    result has the key, `<id_col>_a`, `<id_col>_b` (the greater ID), `overlap_start` and
    `overlap_end`.

    When intervals are ranked by start time, the later intervals overlapping a given one form a
    contiguous range of ranks. Only the rank blocks in that range are joined, so the cost scales
    with the output size, regardless of the number of intervals per key.
    """
    endpoints = intervals.filter("ends > begins").selectExpr(
        key, id_col, "stack(2, begins, 1, ends, 0) AS (at, is_beginning)"
    )
    start_counts = scan_in_order(
        endpoints,
        [key],
        ["at", "is_beginning", id_col],
        before={"begun": col("is_beginning")},
    )
    ranked = start_counts.groupBy(key, id_col).agg(
        struct(
            col(id_col).alias("name"),
            F.min("at").alias("begins"),
            F.max("at").alias("ends"),
            F.min("begun").alias("rank"),
            (F.max("begun") - 1).alias("last_partner"),
        ).alias("span")
    )
    blocks = f"sequence((span.rank + 1) DIV {_BLOCK_SIZE}, span.last_partner DIV {_BLOCK_SIZE})"
    earlier = ranked.filter("span.last_partner > span.rank").selectExpr(
        key, "span AS a", f"explode({blocks}) AS block"
    )
    later = ranked.selectExpr(key, "span AS b", f"span.rank DIV {_BLOCK_SIZE} AS block")
    return (
        join_skewed(earlier, later, [key, "block"])
        .filter("b.rank > a.rank AND b.rank <= a.last_partner")
        .selectExpr(
            key,
            f"least(a.name, b.name) AS {id_col}_a",
            f"greatest(a.name, b.name) AS {id_col}_b",
            "b.begins AS overlap_start",
            "least(a.ends, b.ends) AS overlap_end",
        )
    )
