"""Tests for the weakly supervised quality classifier."""

import numpy as np
import pytest

from haulcast.llm.quality import (
    BAD,
    GOOD,
    fit_label_model,
    score_quality,
    train_quality_model,
)
from haulcast.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def unlabelled(spark, tables):
    labels_df = read_table(spark, tables, "labels")
    return read_table(spark, tables, "documents").join(labels_df, "doc_id", "left_anti")


@pytest.fixture(scope="module")
def model(unlabelled):
    return train_quality_model(unlabelled, max_training_documents=500)


def test_label_model_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.7, 0.6, 0.55])
    accuracy_on_bad = np.array([0.95, 0.7, 0.9, 0.6, 0.55])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, GOOD, BAD)
    is_correct = rng.random((len(true_labels), 5)) < np.where(
        true_labels == GOOD, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )

    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    is_good = true_labels[:, 0] == GOOD
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy + 0.03
    )


def test_predictions_match_held_out_labels(spark, tables, model):
    labels_df = read_table(spark, tables, "labels")
    labelled_df = read_table(spark, tables, "documents").join(labels_df, "doc_id")
    results = np.array(
        collect_sorted_rows(score_quality(labelled_df, model), "quality", "kept")
    )
    assert results[results[:, 0] == 1, 1].mean() > 0.98
    assert results[results[:, 0] == 0, 1].mean() < 0.1


def test_training_is_independent_of_partitioning(unlabelled, model):
    retrained_model = train_quality_model(
        unlabelled.repartition(4), max_training_documents=500
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_rejects_long_text_with_trailing_noise(spark, model):
    noise = "*** ".join(generate_text(2, 60_000).split())
    scored_df = score_quality(
        documents(spark, [generate_text(1, 2000), f"{generate_text(1, 2000)} {noise}"]),
        model,
    )
    assert collect_sorted_rows(scored_df, "doc_id", "kept") == [(0, True), (1, False)]


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "x")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "votes", "lot", "quality_score"
    )
    scores = collect_sorted_rows(
        score_quality(docs_df, train_quality_model(docs_df)), "doc_id", "quality_score"
    )
    assert [doc_id for doc_id, score in scores if score == 0] == [0, 1, 2]
    assert len(scores) == len(rows) and scores[0][1] == scores[4][1] == scores[5][1]


def test_model_trained_on_empty_corpus_keeps_documents_with_neutral_score(spark):
    empty_model = train_quality_model(documents(spark, []))
    assert score_quality(documents(spark, []), empty_model).isEmpty()
    scored_df = score_quality(documents(spark, ["x"]), empty_model)
    assert collect_sorted_rows(scored_df, "quality_score", "kept") == [(0.5, True)]


def test_query_scores_every_document(spark, tables):
    doc_ids = collect_sorted_rows(read_table(spark, tables, "documents"), "doc_id")
    scored_df = quality_scores(spark, tables).filter("quality_score BETWEEN 0 AND 1")
    assert collect_sorted_rows(scored_df, "doc_id") == doc_ids
