"""Tests for best-two-fit sequence packing."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulcast.llm.packing import (
    PackingPattern,
    best_two_fit,
    pack_documents,
    unpack_sequences,
)
from haulcast.llm.queries import load_bpe_vocabulary, packed_pieces, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PROPERTY_TEST_SETTINGS,
    documents,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import override_spark_conf, collect_sorted_rows


def build_expected_chunks(token_ids, capacity):
    end_offsets = range(
        len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
    )
    return [
        (n, max(end - capacity, 0), token_ids[max(end - capacity, 0) : end])
        for n, end in enumerate(end_offsets)
    ]


def test_replaces_shortest_chunk_with_better_fitting_pair():
    # Greedy packing alone picks 5 + 4 and 4 + 3 + 2, and needs a third sequence for the last 2.
    assert best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        PackingPattern((5, 3, 2), 1),
        PackingPattern((4, 4, 2), 1),
    ]


def test_keeps_shortest_chunk_when_no_pair_fits_better():
    assert best_two_fit({6: 1, 4: 1, 2: 2}, 11)[0] == PackingPattern((6, 4), 1)


@PROPERTY_TEST_SETTINGS
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_with_bounded_pattern_count(length_counts):
    plan = best_two_fit(length_counts, 40)
    planned_counts = Counter()
    for pattern in plan:
        assert sum(pattern.lengths) <= 40
        for length in pattern.lengths:
            planned_counts[length] += pattern.repeats
    assert planned_counts == length_counts and len(plan) <= 4 * len(length_counts)


def test_packing_is_lossless_for_edge_cases_and_skewed_lengths(spark, encode_whole):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, " a" * 63),
        (8, " a" * 64),
    ]
    rows += [(9, "the same row again")] * 300 + [
        (n, generate_text(n, n % 17)) for n in range(10, 200)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "piece", "offset", "serial"
    )
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        packed_df = pack_documents(docs_df, load_bpe_vocabulary(), capacity=64)
        sequences = packed_df.collect()
        chunks = unpack_sequences(packed_df).collect()

    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        end_offsets = np.cumsum([chunk.length for chunk in sequence.pieces])
        assert [chunk.offset for chunk in sequence.pieces] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == sequence.n_tokens == len(sequence.ids) // 4 <= 64
        assert sequence.doc_ids == [chunk.doc_id for chunk in sequence.pieces]
    actual = Counter(
        (chunk.doc_id, chunk.piece, chunk.start, *np.frombuffer(chunk.ids, "<u4"))
        for chunk in chunks
    )
    assert actual == Counter(
        (doc_id, chunk_index, start, *token_ids)
        for doc_id, text in rows
        for chunk_index, start, token_ids in build_expected_chunks(
            encode_whole(text), 64
        )
    )


def test_handles_empty_input_and_rejects_zero_capacity(spark):
    assert pack_documents(documents(spark, []), load_bpe_vocabulary()).isEmpty()
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(documents(spark, []), load_bpe_vocabulary(), 0)


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, tables, encode_whole
):
    chunks = collect_sorted_rows(packed_pieces(spark, tables))
    assert [chunk[:5] for chunk in chunks] == [
        (
            doc_id,
            chunk_index,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for doc_id, text in collect_sorted_rows(
            read_table(spark, tables, "documents"), "doc_id", "text"
        )
        for chunk_index, start, token_ids in build_expected_chunks(
            encode_whole(text), 1024
        )
    ]
    assert (
        len({chunk[5] for chunk in chunks})
        <= 1.01 * sum(chunk[3] for chunk in chunks) / 1024
    )
