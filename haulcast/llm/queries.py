"""Queries that run each operator on the full input tables and return a compact result per row.

The data directory holds `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and
`benchmark` (item_id, text) as Parquet. Files are written under `spark.checkpoint.dir`.
"""

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from haulcast.llm import warc
from haulcast.llm.decontamination import find_contamination
from haulcast.llm.host_rules import METRIC_COLUMNS, apply_rules
from haulcast.llm.language import identify_language, train_language_model
from haulcast.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from haulcast.llm.packing import pack_documents, unpack_sequences
from haulcast.llm.pii import find_pii, train_pii_tagger
from haulcast.llm.pii_examples import bootstrap_examples
from haulcast.llm.pii_rules import KINDS
from haulcast.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from haulcast.llm.quality import score_quality, train_quality_model
from haulcast.llm.tasks import Batches, Columns, map_batches
from haulcast.llm.token_store import read_tokens, write_tokens
from haulcast.llm.tokens import Vocabulary
from haulcast.sources.scratch import Scratch


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary (EOS id 2) from `tokenizer_dir`, or else `$TOKENIZER_DIR`."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        2,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic weak labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs))
    return scored.select("doc_id", "weak_label", "quality_score", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read them back through its index."""
    path = Scratch(spark).folder.uri
    index = warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.read_pages(path, index).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC, read them back, and compute a checksum per document."""
    path = Scratch(spark).folder.uri
    write_tokens(read_table(spark, data_dir, "documents"), path, load_bpe_vocabulary())
    index_columns = ("doc_id", "start", "n_tokens")

    def compute_checksums(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
            documents = np.split(ids, np.cumsum(batch["ids"].value_lengths())[:-1])
            checksums = [zlib.crc32(document) for document in documents]
            yield {name: batch[name] for name in index_columns} | {
                "ids_crc32": checksums
            }

    schema = pa.schema(dict.fromkeys((*index_columns, "ids_crc32"), pa.int64()))
    return map_batches(read_tokens(spark, path), compute_checksums, schema)


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_pseudo_likelihood(docs, train_masked_model(docs))
    return scored.select(
        "doc_id", "n_tokens", "log_pseudo_likelihood", "pseudo_perplexity"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), load_bpe_vocabulary(), 1024
    )
    checksum = crc32("ids").alias("ids_crc32")
    return unpack_sequences(sequences).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its source pass the quality rules."""
    results = apply_rules(read_table(spark, data_dir, "documents"), col("source"))
    return results.documents.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "host_failure_rate"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's verbatim benchmark overlap and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document using both the rules and the sequence tagger."""

    def format_spans(spans_column: str) -> Column:
        formatted = transform(
            spans_column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    counts = (
        expr(f"bigint(size(filter(rule_spans, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in KINDS
    )
    return find_pii(docs, train_pii_tagger(bootstrap_examples(docs))).select(
        "doc_id",
        *counts,
        sha2(format_spans("rule_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and an 80% similarity threshold."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(4, 80)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")
