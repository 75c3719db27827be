"""Tests for tokenization and the ORC token store."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyarrow.orc import ORCFile
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from haulcast.llm.queries import load_bpe_vocabulary, read_table, stored_token_ids
from haulcast.llm.token_store import OrcLayout, read_tokens, write_tokens
from haulcast.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PROPERTY_TEST_SETTINGS,
    documents,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import override_spark_conf, get_physical_plan, collect_sorted_rows

FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0  　'sé中—1.🚚",
    "the",
    "'ll",
    "\r\n",
    "!?",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(
        Path(load_bpe_vocabulary().path).read_text(), end_id=2, cache_bytes=500
    )


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
@example(["white space at the end\n\n", "is not ahead of the next text"])
def test_chunked_encoding_matches_full_text_encoding(
    forgetful_encoder, encode_whole, texts
):
    assert encode_texts(forgetful_encoder, texts) == [
        encode_whole(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = (
        Path(load_bpe_vocabulary().path).with_name("word_bpe_49k.json").read_text()
    )
    texts = ["Two  Words", "", generate_text(0)]
    expected_encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(Encoder(tokenizer_json, 7), texts) == [
        [*encoding.ids, 7] for encoding in expected_encodings
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, location, encode_whole):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (9, "twice"), (9, "twice")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows[::-1]), "shard", "start"
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(docs_df, location.uri, load_bpe_vocabulary())
    encoded_texts = [encode_whole(text) for _, text in rows]
    start_offsets = accumulate(map(len, encoded_texts), initial=0)
    expected = [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(
            rows, start_offsets, encoded_texts, strict=False
        )
    ]
    assert collect_sorted_rows(read_tokens(spark, location.uri)) == expected

    files = sorted(Path(location.uri, "tokens").glob("*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in ORCFile(file).read()["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]


def test_empty_input_produces_empty_store(spark, location):
    write_tokens(documents(spark, []), location.uri, load_bpe_vocabulary())
    assert read_tokens(spark, location.uri).isEmpty()


def count_scanned_rows(df):
    """Execute a token store query and return the number of rows output by its ORC scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_stripes_support_parallel_reads_and_predicate_pushdown(spark, location):
    docs_df = create_documents_df(
        spark, [(2 * n, generate_text(n, 30)) for n in range(6000)]
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_tokens(
            docs_df, location.uri, load_bpe_vocabulary(), OrcLayout(stripe_bytes=2**16)
        )
    (orc_file,) = map(ORCFile, Path(location.uri, "tokens").glob("*.orc"))
    assert (
        orc_file.nstripes >= 5
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )

    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_spark_conf(spark, spark_conf):
        tokens_df = read_tokens(spark, location.uri)
        assert tokens_df.select(spark_partition_id()).distinct().count() >= 3
        assert "ShuffleExchange" not in get_physical_plan(
            tokens_df
        ) and ") Exchange" not in get_physical_plan(tokens_df)
        assert 0 < count_scanned_rows(tokens_df.filter("doc_id = 5000")) <= 1000
        # This odd id is within a row group's min/max range, so only the Bloom filter can rule it out.
        assert count_scanned_rows(tokens_df.filter("doc_id = 5001")) == 0


def test_query_checksums_match_full_text_encoding(spark, tables, encode_whole):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        read_table(spark, tables, "documents"), "doc_id", "text"
    ):
        token_ids = np.array(encode_whole(text), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert collect_sorted_rows(stored_token_ids(spark, tables)) == expected
