"""Near-duplicate detection using an LSH forest, with verification on full shingle sets.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. The connected components of the forest's candidate edges form *neighbourhoods*. Each oversized
   region falls entirely within one. Inside them, neighbours with close sketches form *clusters*.
3. Exact connected components are computed within each neighbourhood, in cells of bounded size.

Each shingle set is therefore shuffled a few times rather than once per candidate pair, and no match
is missed because its two documents were not adjacent in an oversized region.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct
from xxhash import xxh3_128_digest

from haulcast.llm.arrays import to_list_array
from haulcast.llm.exact_links import find_exact_components, with_component_ids
from haulcast.llm.lsh_forest import LshForest
from haulcast.llm.selection import (
    wrap_rows_with_key,
    document_key_columns,
    split_join_candidates,
)
from haulcast.llm.shingles import min_hash_signatures, shingle_sets
from haulcast.llm.stars import find_connected_components
from haulcast.llm.tasks import Columns, apply_text_udf
from haulcast.operators.joins import join_skewed
from haulcast.sources.scratch import Scratch, materialize

_SIGNATURE_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "paths": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)
_SHINGLE_SET_SCHEMA = pa.schema({"size": pa.int64(), "shingles": pa.list_(pa.int64())})


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and Jaccard similarity threshold (`percent`) for near-duplicates."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity is from 1 to 100 percent"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components by the similarity of their full `text`.

    The threshold is inclusive. Null texts, texts without words and rows with a null `doc_id` never
    match and are always kept. Rows that share a `doc_id` count as one document, represented by the
    text with the smallest hash.

    Returns:
        One row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
        group), `kept` (whether the two ids match), `text_hash` and `n_rows` (its rows in `docs`).
    """
    forest = LshForest(similarity.percent / 100)
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.keep(_compute_signatures(docs, similarity, forest))
        rows_with_id = signatures.filter(col("doc_id").isNotNull())
        unique_docs = scratch.keep(
            _get_first_row_per_key(rows_with_id, "doc_id", "text_hash")
        )
        unique_sets = scratch.keep(
            _get_first_row_per_key(
                unique_docs.filter("n_shingles > 0"), "set_key", "doc_id"
            )
        )

        members = _get_cluster_members(
            scratch.keep(forest.candidates(unique_sets)), unique_sets
        )
        member_shingles = scratch.keep(
            _with_shingle_sets(scratch.keep(members), docs, similarity)
        )
        roots = find_exact_components(
            member_shingles, similarity.percent, scratch, cluster="cluster"
        )

        components = with_component_ids(
            unique_sets.select("doc_id", "set_key"), roots
        ).drop("doc_id")
        rows_without_id = signatures.filter(col("doc_id").isNull()).withColumn(
            "n_rows", lit(1)
        )
        component_id = coalesce("component_id", "doc_id")
        return materialize(
            join_skewed(unique_docs, components, "set_key", "left")
            .unionByName(rows_without_id, allowMissingColumns=True)
            .select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                col("doc_id").eqNullSafe(component_id).alias("kept"),
                "text_hash",
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged input row for each document that `find_near_duplicates` keeps."""
    groups = find_near_duplicates(docs, similarity)
    duplicates = groups.filter("NOT kept OR n_rows > 1").select(
        "doc_id", "kept", col("text_hash").alias("kept_hash")
    )
    has_id = col("doc_id").isNotNull()
    candidates, unaffected = split_join_candidates(
        wrap_rows_with_key(docs.filter(has_id)), duplicates, ["doc_id"]
    )
    should_keep = expr("kept IS NULL OR kept AND text_hash = kept_hash")
    deduplicated = (
        candidates.join(duplicates, "doc_id", "left")
        .filter(should_keep)
        .dropDuplicates(["doc_id"])
    )
    return (
        unaffected.select("row.*")
        .union(deduplicated.select("row.*"))
        .union(docs.filter(~has_id))
    )


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, forest: LshForest
) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> Columns:
        hashes, offsets = shingle_sets(texts, similarity.words)
        return {
            "n_shingles": np.diff(offsets),
            "set_key": [
                xxh3_128_digest(shingles)
                for shingles in np.split(hashes, offsets[1:-1])
            ],
            **forest.signatures(min_hash_signatures(hashes, offsets, forest.labels)),
        }

    signature = apply_text_udf(
        compute_batch_signatures, _SIGNATURE_SCHEMA, "text"
    ).alias("signature")
    return docs.select(*document_key_columns(), signature).select(
        "doc_id", "text_hash", "signature.*"
    )


def _get_first_row_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the first row by `order_by` and `n_rows` per `key`, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in (key, "n_rows")]
    first_row = min_by(struct(*value_cols), order_by).alias("first")
    aggregated = df.groupBy(key).agg(first_row, count("*").alias("n_rows"))
    return aggregated.select(key, "first.*", "n_rows")


def _get_cluster_members(candidates: DataFrame, unique_sets: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash`, `neighbourhood` and `cluster` for each set with a candidate."""
    clusters = find_connected_components(candidates.filter("close").drop("close"))
    neighbourhoods = find_connected_components(
        clusters.union(candidates.filter("NOT close").drop("close"))
    )
    leaves = neighbourhoods.toDF("doc_id", "neighbourhood")
    roots = (
        neighbourhoods.select("low")
        .distinct()
        .selectExpr("low AS doc_id", "low AS neighbourhood")
    )
    members = leaves.union(roots).join(
        unique_sets.select("doc_id", "text_hash"), "doc_id"
    )
    return with_component_ids(members, clusters).withColumnRenamed(
        "component_id", "cluster"
    )


def _with_shingle_sets(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    join_keys = ["doc_id", "text_hash"]
    candidates, _ = split_join_candidates(
        docs.select(*document_key_columns(), "text"), members, join_keys
    )

    def compute_shingles(texts: pa.Array) -> Columns:
        hashes, offsets = shingle_sets(texts, similarity.words)
        return {
            "size": np.diff(offsets),
            "shingles": to_list_array(hashes.view(np.int64), offsets),
        }

    member_texts = candidates.dropDuplicates(join_keys).join(members, join_keys)
    member_shingles = member_texts.withColumn(
        "set", apply_text_udf(compute_shingles, _SHINGLE_SET_SCHEMA, "text")
    )
    return member_shingles.select("doc_id", "neighbourhood", "cluster", "set.*")
