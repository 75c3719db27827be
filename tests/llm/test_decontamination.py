"""Tests for benchmark contamination detection using suffix arrays."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulcast.llm.decontamination import (
    BenchmarkBlock,
    find_contamination,
    remove_contaminated,
)
from haulcast.llm.queries import benchmark_overlap
from haulcast.llm.sql import BENCHMARK_OVERLAP
from haulcast.llm.suffix_array import sort_suffixes
from tests.builders import create_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    PROPERTY_TEST_SETTINGS,
    ascii_lower,
    documents,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql

TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "A,", "b ", "é_", "É "]), max_size=14
).map("".join)
QUESTION_WORDS = [f"q{n}" for n in range(15)]


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_overlaps_brute_force(text, items, window):
    """Yield (start, length, item_id) for each match of at least `window` words or a whole item."""
    words = split_normalized_words(text)
    for item_id, item_words in (
        (item_id, split_normalized_words(item_text)) for item_id, item_text in items
    ):
        for length in range(max(min(window, len(item_words)), 1), len(item_words) + 1):
            ngrams = [
                item_words[n : n + length] for n in range(len(item_words) - length + 1)
            ]
            yield from (
                (n, length, item_id)
                for n in range(len(words))
                if words[n : n + length] in ngrams
            )


def benchmark(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**20]), min_size=1, max_size=4), max_size=4
    ),
    st.integers(1, 40),
)
def test_sort_suffixes_handles_repetitive_input(phrases, repeats):
    sequence = [*(value for phrase in phrases for value in phrase * repeats), 7]
    expected = sorted(range(len(sequence)), key=lambda start: sequence[start:])
    assert sort_suffixes(np.array(sequence)).tolist() == expected


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(TEXT_STRATEGY, min_size=1, max_size=4), st.lists(TEXT_STRATEGY, max_size=4)
)
def test_shard_search_matches_brute_force(texts, item_texts):
    items = [(str(n), text) for n, text in enumerate(item_texts)]
    results = pa.table(
        BenchmarkBlock.of(items).search(pa.array(texts), window=3)
    ).to_pylist()
    for text, row in zip(texts, results, strict=True):
        overlaps = list(find_overlaps_brute_force(text, items, 3))
        spans = {(start, start + length) for start, length, _ in overlaps}
        maximal_spans = {
            a
            for a in spans
            if not any(b != a and b[0] <= a[0] < a[1] <= b[1] for b in spans)
        }
        assert row["n_words"] == len(split_normalized_words(text))
        assert row["item_ids"] == sorted({item_id for *_, item_id in overlaps})
        assert {
            (m["start"], m["start"] + m["length"]) for m in row["matches"]
        } == maximal_spans
        for match in row["matches"]:
            item_suffix = split_normalized_words(item_texts[int(match["item_id"])])[
                match["item_start"] :
            ]
            assert (
                split_normalized_words(text)[match["start"] :][: match["length"]]
                == item_suffix[: match["length"]]
            )


def test_very_long_matches_take_linear_time():
    words = LONG_TEXT.split()
    edited_words = [*words[:5000], "changed", *words[5001:9000]]
    texts = pa.array(
        [f"x {LONG_TEXT}", " ".join(words[7:100_007]), " ".join(edited_words)]
    )
    start_time = time.process_time()
    results = BenchmarkBlock.of([("b", LONG_TEXT), ("a", LONG_TEXT)]).search(
        texts, window=10
    )
    assert time.process_time() - start_time < 20
    assert results["item_ids"].to_pylist() == [["a", "b"]] * 3
    assert [
        [tuple(match.values()) for match in row]
        for row in results["matches"].to_pylist()
    ] == [
        [(1, 320_000, "a", 0)],
        [(0, 100_000, "a", 7)],
        [(0, 5000, "a", 0), (5001, 3999, "a", 5001)],
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 50])
def test_matches_are_merged_across_shards_and_blocks(spark, block_bytes):
    items = [
        (10, " ".join(QUESTION_WORDS[:12])),
        (9, " ".join(QUESTION_WORDS[4:])),
        (None, "Short one!"),
        (3, None),
        (4, "?"),
    ]
    texts = [
        " ".join(QUESTION_WORDS[:9]),
        " ".join(QUESTION_WORDS[9:]),
        "x " + ", ".join(QUESTION_WORDS).upper(),
        "short-one",
    ]
    docs_df = documents(
        spark, [*texts, f"{LONG_TEXT} {' '.join(QUESTION_WORDS[1:11])}"]
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, items), shard_bytes=80, block_bytes=block_bytes
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_hit", "item_ids", "longest_match", "matches"
    ) == [
        (0, 0, [], 0, []),
        (1, 0, [], 0, []),
        (2, 15, ["10", "9"], 12, [(1, 12, "10", 0), (5, 11, "9", 0)]),
        (3, 2, [""], 2, [(0, 2, "", 0)]),
        (4, 10, ["10"], 10, [(320_000, 10, "10", 1)]),
    ]


def test_remove_contaminated_preserves_clean_rows(spark):
    leaked_text = " ".join(QUESTION_WORDS)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "clean"), (3, "x")]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *clean_rows,
                (None, leaked_text),
                (3, leaked_text),
                (9, leaked_text),
                (9, leaked_text),
            ],
        )
    )
    benchmark_df = with_conflicting_columns(
        benchmark(spark, [(1, leaked_text), (1, leaked_text)]), "size", "doc_id"
    )
    expected_df = with_conflicting_columns(create_documents_df(spark, clean_rows))
    assert collect_sorted_rows(
        remove_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(expected_df)
    contaminated_df = find_contamination(docs_df, benchmark_df).filter("contaminated")
    assert collect_sorted_rows(contaminated_df, "doc_id", "item_ids") == [
        (None, ["1"]),
        (3, ["1"]),
        (9, ["1"]),
    ]


def test_remove_contaminated_handles_empty_inputs(spark):
    assert remove_contaminated(
        documents(spark, []), benchmark(spark, [(1, "x")])
    ).isEmpty()
    assert (
        remove_contaminated(documents(spark, ["x"]), benchmark(spark, [])).count() == 1
    )


def test_benchmark_overlap_matches_reference_sql(spark, tables):
    expected = run_sql(tables, BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_overlap(spark, tables), expected)
