"""Tests for near-duplicate detection with an LSH forest."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulcast.llm import exact_links
from haulcast.llm.lsh_forest import LshForest
from haulcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from haulcast.llm.queries import duplicate_groups
from haulcast.llm.shingles import min_hash_signatures, shingle_sets
from haulcast.llm.sql import DUPLICATE_GROUPS
from haulcast.sources.scratch import Scratch
from tests.builders import create_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    PROPERTY_TEST_SETTINGS,
    ascii_lower,
    documents,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_table,
    override_spark_conf,
    collect_sorted_rows,
    run_sql,
)


def build_shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def cluster_brute_force(texts, shingle_size):
    doc_shingles, component_ids = [
        build_shingles(text, shingle_size) for text in texts
    ], list(range(len(texts)))
    for i, shingles in enumerate(doc_shingles):
        for j, other_shingles in enumerate(doc_shingles[:i]):
            overlap = len(shingles & other_shingles)
            if shingles and 100 * overlap >= 80 * (
                len(shingles) + len(other_shingles) - overlap
            ):
                low, high = sorted((component_ids[j], component_ids[i]))
                component_ids = (
                    [low if label == high else label for label in component_ids]
                    if low < high
                    else component_ids
                )
    return [
        (n, len(doc_shingles[n]), component_ids[n], n == component_ids[n])
        for n in range(len(texts))
    ]


def cluster_with_spark(spark, texts, shingle_size):
    clusters_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_size)
    )
    return collect_sorted_rows(
        clusters_df, "doc_id", "n_shingles", "component_id", "kept"
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.random()}"
    return " ".join(words)


@PROPERTY_TEST_SETTINGS
@given(st.lists(st.text("aAbÉé  \n\xa0", max_size=16), min_size=2, max_size=4))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hashes, offsets = shingle_sets(pa.array(texts), 3)
    hashed_sets = [set(part) for part in np.split(hashes, offsets[1:-1])]
    raw_sets = [build_shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in raw_sets]
    assert [len(hashed_sets[0] & shingles) for shingles in hashed_sets] == [
        len(raw_sets[0] & shingles) for shingles in raw_sets
    ]


def test_pairs_at_threshold_share_lsh_prefix_and_pass_sketch_filter():
    forest = LshForest(0.8)
    word_lists = [[f"{n}w{k}" for k in range(10)] for n in range(3000)]
    texts = [" ".join(part) for words in word_lists for part in (words[:9], words[1:])]
    signatures = min_hash_signatures(*shingle_sets(pa.array(texts), 1), forest.labels)
    matches = (signatures[::2] == signatures[1::2]).reshape(
        len(word_lists), forest.trees, -1
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches[:, :, : forest.least_depth].all(axis=2).any(axis=1).all()
    assert ((signatures[::2] ^ signatures[1::2]) & 3 != 0).sum(
        axis=1
    ).max() <= forest.max_sketch_distance


def test_depth_increases_only_in_dense_regions():
    forest = LshForest(0.8, neighbours=2)
    paths = np.array(
        [0x000000, 0x010100, 0x010101, 0x010102, 0x010200, 0x7000000, 0x7010000]
    )
    tree_ids = np.zeros(len(paths), int)
    assert forest.region_depths(tree_ids, paths).tolist() == [5, 7, 7, 7, 6, 5, 5]
    pairs = {
        (n, n + gap)
        for indices, gap in forest.neighbour_pairs(tree_ids, paths)
        for n in indices
    }
    assert pairs == {(0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (5, 6)}


def test_clusters_match_brute_force_for_ties_chains_and_edge_cases(spark):
    words = generate_text(1, 14).split()
    chain_words = generate_text(2, 200).split()
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "X",
        f"{LONG_TEXT} more",
        LONG_TEXT[:1_000_000],
        "É",
        "é",
    ]
    texts += [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    texts += [
        " ".join(chain_words[n : n + 100])
        for n in (90, 10, 50, 0, 80, 30, 70, 20, 60, 40)
    ]
    expected = cluster_brute_force(texts, 5)
    assert [row[2] for row in expected[14:]] == [14, 14, 16, *[17] * 10]
    assert cluster_with_spark(spark, texts, 5) == expected


def test_clusters_match_brute_force_in_dense_regions(spark):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    template = generate_text(2, 90)
    # With four edits a text matches only the original; with five it is just below the threshold.
    texts = [
        base_text,
        *(
            apply_random_edits(base_text, num_edits, rng)
            for num_edits in [4] * 300 + [5] * 40
        ),
    ]
    texts += [
        f"{template} {generate_text(seed, 13 + seed % 40)}" for seed in range(3, 200)
    ]
    texts += [apply_random_edits(text, 1, rng) for text in texts[-20:]] + [
        generate_text(0)
    ] * 300
    rng.shuffle(texts)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    }
    with override_spark_conf(spark, spark_conf):
        assert cluster_with_spark(spark, texts, 4) == cluster_brute_force(texts, 4)


# Both pairs collide only in dense regions: the first once in a full leaf, the second never at leaf depth.
@pytest.mark.parametrize("pair", [("x147", "x177"), ("x115", "x213")])
def test_finds_pair_among_many_dissimilar_documents_with_shared_boilerplate(
    spark, pair
):
    def make_page(prefix, num_unique_words):
        return " ".join(
            [
                *(f"p{k}" for k in range(8)),
                *(f"{prefix}w{k}" for k in range(num_unique_words)),
            ]
        )

    # Jaccard similarity is 8/10 for the first two texts and at most 8/18 for any other pair.
    texts = [make_page(prefix, 1) for prefix in pair] + [
        make_page(n, 9) for n in range(20_000)
    ]
    actual = cluster_with_spark(spark, texts, 1)
    assert len(actual) == len(texts)
    assert [
        (doc_id, component_id) for doc_id, _, component_id, kept in actual if not kept
    ] == [(1, 0)]


@pytest.mark.parametrize("seed", range(2))
def test_exact_components_find_sparse_edges_in_multi_cell_neighbourhood(spark, seed):
    rng = random.Random(seed)
    doc_shingles = [rng.sample(range(20), rng.randint(10, 16)) for _ in range(700)]
    doc_shingles = [
        shingles + [100 + n] * (n % 3 == 0) for n, shingles in enumerate(doc_shingles)
    ]
    schema = "doc_id long, neighbourhood long, size long, shingles array<long>"
    shingles_df = create_df(
        spark,
        schema,
        [(n, 0, len(shingles), shingles) for n, shingles in enumerate(doc_shingles)],
    )
    expected = cluster_brute_force(
        [" ".join(map(str, shingles)) for shingles in doc_shingles], 1
    )
    with Scratch(spark) as scratch:
        roots = collect_sorted_rows(
            exact_links.find_exact_components(shingles_df, 80, scratch)
        )
    assert 100 < len(roots) < 600
    assert roots == [
        (doc_id, component_id) for doc_id, _, component_id, kept in expected if not kept
    ]


def test_templates_and_edited_copies_avoid_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_confirmed = exact_links._confirmed

    def confirmed_spy(shingles_df, percent):
        row_counts.append(shingles_df.count())
        return original_confirmed(shingles_df, percent)

    def make_edited_copy(copy_id, num_edits):
        words = generate_text(0, 150).split()
        for position in random.Random(copy_id).sample(range(4, 146, 4), num_edits):
            words[position] = f"x{copy_id}"
        return " ".join(words)

    monkeypatch.setattr(exact_links, "_confirmed", confirmed_spy)
    pages = [
        f"{generate_text(1, 100)} {generate_text(seed, 16)}" for seed in range(2, 4002)
    ]
    copies = [
        make_edited_copy(0, 0),
        *(make_edited_copy(n, 4 + n % 2) for n in range(1, 8000)),
    ]
    actual = cluster_with_spark(spark, pages + copies, 4)
    assert [row[2] for row in actual] == [
        n if n < 4000 or n % 2 else 4000 for n in range(12_000)
    ]
    assert sum(row_counts) < 3 * 12_000


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    expected_rows = [
        (None, generate_text(1)),
        (None, generate_text(1)),
        (1, generate_text(1)),
        (3, None),
        (4, None),
        (5, "x"),
    ]
    rows = [
        *expected_rows,
        (2, generate_text(1) + " more"),
        (2, generate_text(1) + " more"),
        (1, generate_text(1)),
        (3, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "own", "n_rows")
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        with_conflicting_columns(
            create_documents_df(spark, expected_rows), "own", "n_rows"
        )
    )


def test_different_texts_with_same_id_are_deduplicated(spark):
    docs_df = create_documents_df(spark, [(1, generate_text(1)), (1, generate_text(2))])
    assert collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id") == [(1,)]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="similarity"):
        SimilarityConfig(percent=0)


def test_query_matches_reference_sql(spark, tables):
    expected = run_sql(tables, DUPLICATE_GROUPS)
    assert not all(expected["kept"].to_pylist())
    assert_same_table(duplicate_groups(spark, tables), expected)
