"""Connected components, with edges contracted locally in each task before any shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulcast.llm.tasks import Batches, Columns, map_batches
from haulcast.operators.components import find_component_roots
from haulcast.sources.scratch import Scratch

EDGE_SCHEMA = pa.schema({"high": pa.int64(), "low": pa.int64()})
# Approximate number of edges contracted per block.
BLOCK_EDGES = 2**18


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (`high`) to its root (`low`), the smallest node in its component.

    Edges within a duplicate group are usually colocated, so contracting each block first leaves
    few iterations for the distributed algorithm, where each iteration costs several shuffles.
    """

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        block = np.zeros((2, 0), np.int64)
        for batch in batches:
            block = np.hstack([block, [column.to_numpy() for column in batch.columns]])
            if block.shape[1] >= BLOCK_EDGES:
                yield contract_to_stars(block)
                block = block[:, :0]
        yield contract_to_stars(block)

    with Scratch(edges.sparkSession) as scratch:
        materialized_edges = scratch.keep(edges)
        blocks = materialized_edges.coalesce(
            materialized_edges.count() // BLOCK_EDGES + 1
        )
        return find_component_roots(
            map_batches(blocks, contract_partition, EDGE_SCHEMA)
        )


def contract_to_stars(edges: np.ndarray) -> Columns:
    """Contract a (2, n) edge array into star graphs rooted at each component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return {"high": nodes[is_leaf], "low": nodes[parent[is_leaf]]}
