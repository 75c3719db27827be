"""Exact connected components of similar shingle sets within neighbourhoods of any size.

Sets are compared in size-limited buckets (*cells*), starting within *clusters* of likely matches.
A cluster that fits in one cell is fully resolved there. A larger one is hash-partitioned across
its cells with two different seeds, which connects most near-duplicates. Its most representative
set is then compared with all others, since copies may match only their original. Finally, the
whole neighbourhood is searched for missing edges, using two lossless pruning rules:

* A missing edge connects different components, so pairs within the largest one can be skipped.
* Shingles unique to one component cannot contribute to such an edge. A set's remaining shingles
  give an upper bound on the size of any set it can match, its *capacity*. Each endpoint's size is
  within the other's capacity, so the smaller endpoint's size is also within its own.

This avoids pairwise comparison of heavily edited copies and of pages that only share a template.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from haulcast.llm.arrays import sizes_to_offsets
from haulcast.llm.shingles import find_spanning_edges
from haulcast.llm.stars import find_connected_components
from haulcast.llm.tasks import prepare_workers
from haulcast.operators.joins import join_skewed
from haulcast.sources.scratch import Scratch

# The target load per cell is the average load per task, clamped to this range. A set's load is its
# size plus a fixed overhead, which also caps the sets per cell. Neither setting affects results.
CELL_LOAD = (2**15, 2**19)
SET_LOAD = 512


def find_exact_components(
    sets: DataFrame, percent: int, scratch: Scratch, cluster: str = "neighbourhood"
) -> DataFrame:
    """Map each non-root set (`high`) to its component's root, the minimum `doc_id` (`low`).

    `sets` must be materialized, with `doc_id`, `neighbourhood`, `shingles` and `size` (the shingle
    count). The `cluster` column can subdivide neighbourhoods, which only affects performance.
    """
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    load = col("size") + SET_LOAD
    total_load = sets.agg(F.sum(load)).first()[0] or 0
    cell_load = min(max(total_load / n_partitions, CELL_LOAD[0]), CELL_LOAD[1])
    # Cap each set's share so that a cell holds several sets even when they are very large.
    sets = sets.withColumn("cell_share", least(load / cell_load, lit(1 / 8)))
    sets = sets.withColumn("cluster", col(cluster))
    with_sizes = join_skewed(sets, scratch.keep(_cluster_sizes(sets)), "cluster")
    cell_id = explode(
        array_distinct(array(_hash_bucket("cells", 0), _hash_bucket("cells", 1)))
    )
    clustered = with_sizes.filter("n_sets > 1").withColumn(
        "neighbourhood", col("cluster")
    )
    roots = find_connected_components(
        _confirmed(clustered.withColumn("cell", cell_id), percent)
    )

    candidates = scratch.keep(
        _find_link_candidates(
            with_component_ids(with_sizes.filter("all_cells > 1"), roots), percent
        )
    )
    for select_anchors in (
        ()
        if candidates.isEmpty()
        else (_select_representatives, _assign_candidate_groups)
    ):
        labelled = scratch.keep(with_component_ids(candidates, roots))
        assignments = scratch.keep(
            _build_comparison_grid(scratch.keep(select_anchors(labelled)), labelled)
        )
        if not assignments.isEmpty():
            bucketed = sets.join(assignments, "doc_id").withColumn(
                "cell", explode("cells")
            )
            roots = find_connected_components(
                roots.union(_confirmed(bucketed, percent))
            )
    return roots


def with_component_ids(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each row's `component_id`, defaulting to its own `doc_id`."""
    joined = rows.join(roots.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _cluster_sizes(sets: DataFrame) -> DataFrame:
    """Return each cluster's `cells`, `n_sets` and neighbourhood-wide cell count, `all_cells`."""
    clusters = sets.groupBy("neighbourhood", "cluster").agg(
        _cell_count().alias("cells"), count("*").alias("n_sets")
    )
    totals = clusters.groupBy("neighbourhood").agg(F.sum("cells").alias("all_cells"))
    return join_skewed(clusters, totals, "neighbourhood").drop("neighbourhood")


def _find_link_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that could link to another component, with `capacity` and `typicality`."""
    join_keys = ["neighbourhood", "shingle"]
    doc_shingles = sets.select(
        "doc_id", "component_id", join_keys[0], explode("shingles").alias(join_keys[1])
    )
    shared_shingles = (
        doc_shingles.groupBy(*join_keys)
        .agg(count("*").alias("holders"), _single_component_id())
        .filter("sole_component IS NULL")
    )
    overlap_stats = (
        join_skewed(doc_shingles, shared_shingles, join_keys)
        .groupBy("doc_id")
        .agg(count("*").alias("n_shared"), F.sum("holders").alias("holders"))
    )
    capacity = expr(f"n_shared * {100 + percent:d} div {percent:d} - size AS capacity")
    # A shingle raises a set's score if it occurs in most sets, and lowers it otherwise.
    typicality = expr("2 * holders - size * n_sets AS typicality")
    base_columns = ("doc_id", "neighbourhood", "cluster", "cells", "size", "cell_share")
    return (
        sets.join(overlap_stats, "doc_id")
        .filter(100 * col("n_shared") >= percent * col("size"))
        .select(*base_columns, capacity, typicality)
    )


def _select_representatives(ends: DataFrame) -> DataFrame:
    best = max_by(struct("*"), struct("typicality", "doc_id")).alias("best")
    return (
        ends.filter("cells > 1")
        .groupBy("cluster")
        .agg(best)
        .selectExpr("best.*", "0 AS party")
    )


def _assign_candidate_groups(ends: DataFrame) -> DataFrame:
    """Select anchors (sets within their own capacity) and assign each a group ID, `party`.

    Anchors in the largest component are bucketed by size. All others share one group.
    """
    largest_components = (
        ends.groupBy("neighbourhood", "component_id")
        .count()
        .groupBy("neighbourhood")
        .agg(max_by("component_id", struct("count", "component_id")).alias("largest"))
    )
    group_id = expr("if(component_id = largest, floor(100 * ln(size)), -1)")
    anchors = ends.filter("size <= capacity")
    return join_skewed(anchors, largest_components, "neighbourhood").withColumn(
        "party", group_id
    )


def _build_comparison_grid(anchors: DataFrame, ends: DataFrame) -> DataFrame:
    """Assign `cells` so that each anchor group is compared with its candidate matches in `ends`.

    Each group gets a grid. Anchors are hashed to a column and replicated across rows, while
    candidates are hashed to a row and replicated across columns.
    """
    group_keys = ["neighbourhood", "party"]
    group_stats = anchors.groupBy(*group_keys).agg(
        _cell_count().alias("columns"),
        F.min("size").alias("least_size"),
        F.max("capacity").alias("most_capacity"),
        _single_component_id(),
    )
    is_candidate = expr("""capacity >= least_size AND size <= most_capacity
           AND component_id IS DISTINCT FROM sole_component""")
    candidates = join_skewed(ends, group_stats, "neighbourhood", condition=is_candidate)
    grids = candidates.groupBy(*group_keys, "columns").agg(_cell_count().alias("rows"))

    def assign_cells(
        sets: DataFrame, axis: str, cell_index: Callable[[Column], Column]
    ) -> DataFrame:
        indices = sequence(lit(0), col(axis) - 1)
        cells = transform(
            indices, lambda i: struct("party", cell_index(i).alias("number"))
        )
        with_grid = join_skewed(sets.select("doc_id", *group_keys), grids, group_keys)
        return with_grid.select("doc_id", cells.alias("cells"))

    anchor_cells = assign_cells(
        anchors, "rows", lambda row: row * col("columns") + _hash_bucket("columns", 0)
    )
    candidate_cells = assign_cells(
        candidates,
        "columns",
        lambda column: _hash_bucket("rows", 1) * col("columns") + column,
    )
    return anchor_cells.union(candidate_cells)


def _single_component_id() -> Column:
    min_id = F.min("component_id")
    return when(min_id == F.max("component_id"), min_id).alias("sole_component")


def _cell_count() -> Column:
    return ceil(F.sum("cell_share"))


def _hash_bucket(n_buckets_col: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), col(n_buckets_col))


def _confirmed(sets: DataFrame, percent: int) -> DataFrame:
    """Return edges that span the exact connected components within each cell."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        hashes = cell["shingles"].combine_chunks().flatten().to_numpy()
        edges = list(
            find_spanning_edges(
                hashes, sizes_to_offsets(cell["size"].to_numpy()), percent
            )
        )
        endpoints = cell["doc_id"].to_numpy()[
            np.array(edges, np.int64).reshape(-1, 2).T
        ]
        return pa.table({"high": endpoints[0], "low": endpoints[1]})

    prepare_workers(sets.sparkSession)
    cells = sets.select("neighbourhood", "cell", "doc_id", "size", "shingles")
    return cells.groupBy("neighbourhood", "cell").applyInArrow(
        find_cell_edges, "high long, low long"
    )
