"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, a path graph converges in roughly O(log n) iterations, and a node's
neighbours are only aggregated or joined, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, least

from haulcast.operators.joins import join_skewed
from haulcast.sources.scratch import Scratch


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `component` (the component's minimum node) and `component_size` (its row count).

    `edges` must have two node columns. Direction, duplicate edges and self-loops are ignored.
    """
    roots = find_component_roots(edges).toDF(node_col, "component")
    labelled_df = join_skewed(df, roots, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )
    sizes = labelled_df.groupBy("component").agg(count("*").alias("component_size"))
    return join_skewed(labelled_df, sizes, "component")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node (`high`) to its root (`low`), the minimum node in its component."""
    scratch = Scratch(edges.sparkSession)
    node_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = scratch.keep(oriented_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        # Drop each iteration's scratch table as soon as the next one is written.
        with scratch:
            next_scratch = Scratch(edges.sparkSession)
            edges = next_scratch.keep(_small_star(_large_star(edges)))
        scratch = next_scratch
    return edges


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_skewed(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_skewed(edges, _min_neighbours(edges, "high"), "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1").alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
