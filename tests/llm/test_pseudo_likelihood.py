"""Tests for masked pseudo-likelihood scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haulcast.llm.learning import Weights
from haulcast.llm.pseudo_likelihood import (
    PAD_TOKEN_ID,
    score_pseudo_likelihood,
    train_masked_model,
)
from haulcast.llm.queries import pseudo_likelihoods, read_table
from haulcast.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

TINY_NETWORK = WindowNetwork(reach=2, embedding=3, hidden=5, groups=3, members=4)


def make_tiny_weights():
    shapes = TINY_NETWORK.initial_weights(np.ones(TINY_NETWORK.tokens), seed=0).shapes
    return Weights.random(shapes, dict.fromkeys(shapes, 0.5), seed=0)


def generate_markov_text(seed, num_words=300):
    """Return a list of words from a Markov chain with two possible successors per word."""
    rng, state, words = random.Random(seed), seed, []
    for _ in range(num_words):
        state = (7 * state + rng.choice((1, 2))) % 40
        words.append(f"w{state}")
    return words


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        documents(spark, [" ".join(generate_markov_text(seed)) for seed in range(2000)])
    )


def test_masked_token_probabilities_sum_to_one():
    sequences = np.array(
        [[1, 5, token_id, 7, 2] for token_id in range(TINY_NETWORK.tokens)]
    )
    assert np.exp(
        TINY_NETWORK.log_probabilities(make_tiny_weights(), sequences)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    weights = make_tiny_weights()
    sequences = np.random.default_rng(0).integers(TINY_NETWORK.tokens, size=(3, 9))
    loss_mask = sequences[:, 2:-2].ravel() != 3

    def compute_loss(step):
        perturbed_weights = Weights(weights.shapes, weights.vector + step)
        return -TINY_NETWORK.log_probabilities(perturbed_weights, sequences)[
            loss_mask
        ].sum()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 0.02
        for step in 0.01 * np.eye(len(weights.vector))
    ]
    assert not loss_mask.all()
    assert TINY_NETWORK.gradient(weights, sequences, ignored=3).vector == pytest.approx(
        numerical_gradient, abs=2e-3
    )


def test_score_sums_log_probabilities_of_individually_masked_words(model):
    texts = [" ".join(generate_markov_text(1, 70)), "", "W3", "unseen w1 words"]
    scores = model.score(pa.array(texts))["log_pseudo_likelihood"]
    for text, score in zip(texts, scores, strict=True):
        token_ids = model.lexicon.encode(pa.array([text]))[0].tolist()
        padded_ids = [
            PAD_TOKEN_ID,
            PAD_TOKEN_ID,
            *token_ids,
            PAD_TOKEN_ID,
            PAD_TOKEN_ID,
        ]
        expected = sum(
            model.network.log_probabilities(
                model.weights, np.array([padded_ids[n : n + 5]])
            )[0]
            + model.lexicon.log_shares()[token_id]
            for n, token_id in enumerate(token_ids)
        )
        assert score == pytest.approx(expected, abs=1e-3)


def test_model_uses_bidirectional_context_on_held_out_text(spark, model):
    held_out = generate_markov_text(5000)
    shuffled = random.Random(0).sample(held_out, len(held_out))
    scored_df = score_pseudo_likelihood(
        documents(spark, [" ".join(held_out), " ".join(shuffled)]), model
    )
    (_, held_out_perplexity), (_, shuffled_perplexity) = collect_sorted_rows(
        scored_df, "doc_id", "pseudo_perplexity"
    )
    # A model with only left or right context cannot reach a perplexity below 2.
    assert held_out_perplexity < 1.6 and shuffled_perplexity > 40


def test_lexicon_counts_match_corpus_word_counts(model):
    word_counts = Counter(
        word for seed in range(2000) for word in generate_markov_text(seed)
    )
    token_counts = model.lexicon.uses
    assert token_counts[token_counts > 0].tolist() == sorted(
        word_counts.values(), reverse=True
    )


def test_rare_words_split_class_probability_by_smoothed_counts(spark):
    word_counts = {"oftenzz": 9, "seldomzz": 3, "oncezz": 1, "neverzz": 0}
    frequent_words = " ".join(f"w{n}" for n in range(WindowNetwork().tokens))
    model = train_masked_model(
        documents(spark, [*[frequent_words] * 10, *Counter(word_counts).elements()])
    )
    texts = [
        *word_counts,
        "oftenzz",
        "oftenzz w1 Oftenzz oncezz",
        "neverzz w1 neverzz neverzz",
    ]
    docs_df = documents(spark, texts)
    scored_df = score_pseudo_likelihood(docs_df, model)
    scores = [
        score
        for _, score in collect_sorted_rows(
            scored_df, "doc_id", "log_pseudo_likelihood"
        )
    ]

    (token_id,) = set(model.lexicon.encode(pa.array(list(word_counts)))[0])
    single_token_window = np.array(
        [[PAD_TOKEN_ID, PAD_TOKEN_ID, token_id, PAD_TOKEN_ID, PAD_TOKEN_ID]]
    )
    within_class_probs = np.exp(
        scores[:5] - model.network.log_probabilities(model.weights, single_token_window)
    )
    assert within_class_probs == pytest.approx(
        np.array([10, 4, 2, 1, 10]) / 17, rel=1e-4
    )
    assert scores[5] - scores[6] == pytest.approx(math.log(10 * 10 * 2), abs=1e-4)
    assert scored_df.columns[:-3] == docs_df.columns


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [(None, "x"), *enumerate(EDGE_CASE_TEXTS), (6, EDGE_CASE_TEXTS[6])]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "share", "n_tokens"
    )
    scored_df = score_pseudo_likelihood(docs_df, train_masked_model(docs_df))
    actual = collect_sorted_rows(
        scored_df, "doc_id", "n_tokens", "log_pseudo_likelihood", "pseudo_perplexity"
    )
    assert [row[:2] for row in actual] == [
        (doc_id, len(split_words(text))) for doc_id, text in rows
    ]
    for _, num_tokens, score, perplexity in actual:
        assert (
            (-math.inf < score < 0 < perplexity)
            if num_tokens
            else (score, perplexity) == (0, None)
        )


def test_model_trained_on_empty_corpus_predicts_uniform_distribution(spark):
    empty_model = train_masked_model(documents(spark, []))
    assert score_pseudo_likelihood(documents(spark, []), empty_model).isEmpty()
    scored_df = score_pseudo_likelihood(documents(spark, ["a b c"]), empty_model)
    assert scored_df.first().pseudo_perplexity == pytest.approx(
        empty_model.network.tokens, rel=1e-4
    )


def test_query_scores_every_word_of_every_document(spark, tables):
    rows = collect_sorted_rows(read_table(spark, tables, "documents"), "doc_id", "text")
    scored_df = pseudo_likelihoods(spark, tables).filter("log_pseudo_likelihood < 0")
    assert collect_sorted_rows(scored_df, "doc_id", "n_tokens") == [
        (doc_id, len(split_words(text))) for doc_id, text in rows
    ]
