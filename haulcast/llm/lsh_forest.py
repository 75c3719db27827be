"""An LSH forest (Bawa, Condie and Ganesan, 2005) implemented as sorted runs of a DataFrame.

Each tree sorts documents by a path of eight MinHash labels, so documents with a long common
prefix are adjacent. A document's candidates are its neighbours in the deepest region (prefix
bucket) that still holds enough documents. Frequent prefixes, such as those from boilerplate, give
deep regions whose neighbours must match on more labels; rare prefixes give shallow regions.

Comparing neighbours covers every pair only in small regions. In an oversized region a similar pair
may be far apart in sort order, so all members are mutual candidates regardless of their sketches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, shiftright, struct, when

from haulcast.llm.arrays import to_binary_array, get_bytes_and_offsets, to_list_array
from haulcast.llm.stars import EDGE_SCHEMA, contract_to_stars
from haulcast.llm.tasks import Batches, Columns, map_batches
from haulcast.operators.joins import join_skewed

# A path uses one byte per level, packed into a 64-bit integer.
LEVELS = 8
# Regions with more documents than this may be split across partitions.
MAX_WHOLE_REGION = 256

_CANDIDATE_SCHEMA = EDGE_SCHEMA.append(pa.field("close", pa.bool_()))


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and candidate generation.

    Attributes:
        similarity: the Jaccard similarity threshold at or above which pairs must be found.
        trees: the number of trees, each with its own sort order.
        neighbours: the number of other documents a region needs to be sufficiently populated.
        max_miss: the acceptable probability that a pair at exactly `similarity` shares no region.
    """

    similarity: float
    trees: int = 32
    neighbours: int = 16
    max_miss: float = 1e-5

    @property
    def labels(self) -> int:
        return self.trees * LEVELS

    @property
    def least_depth(self) -> int:
        """The minimum region depth: the longest prefix that satisfies `max_miss`, at least 1."""
        miss_rates = (
            (1 - self.similarity**depth) ** self.trees for depth in range(1, LEVELS + 1)
        )
        return max(sum(rate <= self.max_miss for rate in miss_rates), 1)

    @property
    def max_sketch_distance(self) -> float:
        """The distance cutoff: five standard deviations above the mean at exactly `similarity`."""
        p_mismatch = 0.75 * (1 - self.similarity)
        return self.labels * p_mismatch + 5 * math.sqrt(
            self.labels * p_mismatch * (1 - p_mismatch)
        )

    def signatures(self, labels: np.ndarray) -> Columns:
        """Return the tree `paths` and a two-bit-per-label `sketch` for each row of labels."""
        row_offsets = np.arange(len(labels) + 1)
        bit_planes = np.concatenate(
            [np.packbits(labels & bit, axis=1) for bit in (1, 2)], axis=1
        )
        return {
            "paths": to_list_array(
                labels.view(">i8").astype(np.int64).ravel(), self.trees * row_offsets
            ),
            "sketch": to_binary_array(
                bit_planes.ravel(), bit_planes.shape[1] * row_offsets
            ),
        }

    def candidates(self, signatures_df: DataFrame) -> DataFrame:
        """Return edges connecting each oversized region and, elsewhere, pairs with close sketches.

        Edges flagged `close` connect only neighbours within `max_sketch_distance`, including in
        oversized regions. `signatures_df` must have `doc_id`, `paths` and `sketch`. Single-document
        regions are dropped from each tree before the sketch join and the sort.
        """
        entries = signatures_df.select(
            "doc_id", posexplode("paths").alias("tree", "path")
        ).withColumn("prefix", shiftright("path", 8 * (LEVELS - self.least_depth)))
        regions = (
            entries.groupBy("tree", "prefix")
            .agg(count("*").alias("count"), F.min("doc_id").alias("least"))
            .filter("count > 1")
        )
        colliding_entries = join_skewed(entries, regions, ["tree", "prefix"])
        split_key = when(col("count") > MAX_WHOLE_REGION, struct("path", "lot"))
        is_oversized = col("count") > self.neighbours + 1
        anchor = when(is_oversized, col("least")).otherwise(col("doc_id"))
        sorted_entries = (
            colliding_entries.join(signatures_df.select("doc_id", "sketch"), "doc_id")
            # Break ties by hash so documents with equal paths get different neighbours per tree.
            .withColumn("lot", F.hash("tree", "doc_id"))
            .repartitionByRange("tree", "prefix", split_key)
            .sortWithinPartitions("tree", "path", "lot")
            .select("doc_id", "tree", "path", "sketch", anchor.alias("anchor"))
        )
        return map_batches(sorted_entries, self._walk, _CANDIDATE_SCHEMA)

    def neighbour_pairs(
        self, tree: np.ndarray, path: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield `(indices, offset)` for sorted entries with a candidate `offset` rows ahead."""
        depths = self.region_depths(tree, path)
        for offset in range(1, self.neighbours + 1):
            min_depths = np.minimum(depths[:-offset], depths[offset:])
            yield np.flatnonzero(
                _common_prefix_length(tree, path, offset) >= min_depths
            ), offset

    def region_depths(self, tree: np.ndarray, path: np.ndarray) -> np.ndarray:
        """Return the longest prefix length each sorted entry shares with `neighbours` others."""
        window = self.neighbours
        prefix_lengths = np.full(len(path) + window, self.least_depth)
        prefix_lengths[window:-window] = np.maximum(
            _common_prefix_length(tree, path, window), self.least_depth
        )
        return sliding_window_view(prefix_lengths, window + 1).max(axis=1)

    def _walk(self, batches: Batches) -> Iterator[Columns]:
        overlap = []
        for batch in batches:
            batch = pa.concat_batches([*overlap, batch])
            overlap = [batch[-self.neighbours :]]
            doc_id, tree, path = (
                batch[name].to_numpy() for name in ("doc_id", "tree", "path")
            )
            sketch = get_bytes_and_offsets(batch["sketch"])[0].reshape(
                len(batch), 2, -1
            )
            close_pairs = []
            for indices, offset in self.neighbour_pairs(tree, path):
                diff_bits = sketch[indices] ^ sketch[indices + offset]
                distance = np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(
                    axis=1
                )
                close_indices = indices[distance <= self.max_sketch_distance]
                close_pairs.append(
                    np.stack([doc_id[close_indices], doc_id[close_indices + offset]])
                )
            anchor_edges = np.stack([doc_id, batch["anchor"].to_numpy()])
            for edges, is_close in (
                (np.hstack(close_pairs), True),
                (anchor_edges, False),
            ):
                stars = contract_to_stars(edges)
                yield stars | {"close": np.full(len(stars["low"]), is_close)}


def _common_prefix_length(
    tree: np.ndarray, path: np.ndarray, offset: int
) -> np.ndarray:
    """Return the common prefix length of entries `offset` rows apart, or 0 across trees."""
    diff_bits = (path[:-offset] ^ path[offset:]).view(np.uint64)
    level_bounds = np.uint64(256) ** np.arange(LEVELS, dtype=np.uint64)
    return (LEVELS - np.searchsorted(level_bounds, diff_bits, side="right")) * (
        tree[:-offset] == tree[offset:]
    )
