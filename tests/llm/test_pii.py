"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re
import time
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulcast.llm import sequence_tagger
from haulcast.llm.learning import Weights
from haulcast.llm.pii import find_pii, mask_spans, redact_pii, train_pii_tagger
from haulcast.llm.pii_examples import (
    VALUE_TEMPLATES,
    sample_annotated_examples,
    bootstrap_examples,
    generate_value,
)
from haulcast.llm.pii_rules import KINDS, Span, rule_spans
from haulcast.llm.queries import personal_data_spans, read_table
from tests.builders import create_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    PROPERTY_TEST_SETTINGS,
    documents,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a_@.+- (1é",
    "a@b.c",
    "1.2.3.4",
    "255",
    "0256",
    CARD_NUMBER,
    "+1 (555) 010-9999",
]


def find_reference_spans(text):
    """Find PII spans with an unoptimised reference implementation of the rules."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            sum(map(int, str(d * (1 + n % 2))))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_small_weights(seed=1):
    shapes = sequence_tagger.initial_weights(
        symbols=4, tags=3, embedding=2, hidden=3, seed=0
    ).shapes
    return Weights.random(shapes, dict.fromkeys(shapes, 0.8), seed)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(
        bootstrap_examples(documents(spark, [generate_text(n) for n in range(500)]))
    )


@PROPERTY_TEST_SETTINGS
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_rule_spans_match_reference_implementation(text):
    assert rule_spans(text) == find_reference_spans(text)


def test_rules_run_in_linear_time_on_long_words_and_numbers():
    start_time = time.process_time()
    assert (
        rule_spans(f"{'a' * 300_000} @ {'7' * 300_000} {'0' * 5000}1.2.3.4")[0].kind
        == "ip"
    )
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("seed", range(8))
def test_crf_is_normalised_and_viterbi_finds_best_path(seed):
    weights = make_small_weights(seed)
    symbols = np.array([[0], [3], [1], [2]])
    weights["transition"][0, 0] += seed / 4
    paths = [np.array(path)[:, None] for path in itertools.product(range(3), repeat=4)]
    losses = np.array(
        [sequence_tagger.loss_and_gradient(weights, symbols, p)[0] for p in paths]
    )
    assert np.exp(-losses).sum() == pytest.approx(1, abs=1e-5)
    assert np.array_equal(
        sequence_tagger.decode(weights, symbols), paths[losses.argmin()]
    )


@pytest.mark.parametrize("seed", range(8))
def test_decoding_is_optimal_for_windows_that_skip_viterbi(seed):
    num_windows = 2 * sequence_tagger.STEP_WINDOWS + 1
    weights = make_small_weights(seed)
    symbols = np.random.default_rng(seed).integers(4, size=(6, num_windows))
    weights["emission"] *= 4
    emissions = sequence_tagger._emissions(
        weights, symbols, sequence_tagger._steps(weights, symbols)
    )
    paths = np.array(list(itertools.product(range(3), repeat=6)))
    path_emissions = emissions[np.arange(6), paths].sum(axis=1)
    transition = weights["transition"]
    candidate_fractions = []
    for non_entity_score in np.arange(-2, 12, 0.5):
        transition[0, 0] = non_entity_score
        path_scores = path_emissions + transition[paths[:, :-1], paths[:, 1:]].sum(
            axis=1, keepdims=True
        )
        decoded = np.ravel_multi_index(
            sequence_tagger.decode(weights, symbols), [3] * 6
        )
        assert np.allclose(
            path_scores[decoded, np.arange(num_windows)],
            path_scores.max(axis=0),
            atol=1e-4,
        )
        candidate_fractions.append(
            sequence_tagger._may_contain_entity(emissions, transition).mean()
        )
    assert candidate_fractions[-1] == 0 and any(
        0 < fraction < 1 for fraction in candidate_fractions
    )


def test_gradient_matches_finite_differences():
    weights = make_small_weights()
    rng = np.random.default_rng(0)
    symbols = rng.integers(4, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))

    def evaluate(step):
        perturbed_weights = Weights(weights.shapes, weights.vector + step)
        return sequence_tagger.loss_and_gradient(perturbed_weights, symbols, tags)

    steps = 0.005 * np.eye(len(weights.vector))
    numerical_gradient = [
        (evaluate(step)[0] - evaluate(-step)[0]) / 0.01 for step in steps
    ]
    assert evaluate(0)[1].vector == pytest.approx(numerical_gradient, abs=3e-3)


@pytest.mark.parametrize("kind", VALUE_TEMPLATES)
def test_detects_held_out_pii_at_any_offset_and_ignores_non_pii(tagger, kind):
    rng = random.Random(1)
    texts = []
    expected_spans = []
    for seed in range(1000, 1300):
        prefix = generate_text(seed, seed % 90) + " "
        value = generate_value(rng.choice(VALUE_TEMPLATES[kind]), rng)
        texts.append(f"{prefix}{value} {generate_text(-seed, 20)}")
        expected_spans.append(
            [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )
    rule_matches, predicted_spans = zip(*tagger.find(texts), strict=True)
    assert (
        np.mean([a == b for a, b in zip(predicted_spans, expected_spans, strict=True)])
        > 0.95
    )
    assert np.mean([bool(spans) for spans in rule_matches]) < 0.6


def test_spans_are_independent_of_window_boundaries(tagger):
    phone_number = "(555) 010-9999"
    texts = [
        f"{generate_text(0)[:prefix_length]} {phone_number} {generate_text(1)}"
        for prefix_length in range(295, 330)
    ]
    for tagger_variant in (tagger, replace(tagger, stride=5)):
        for text, (_, spans) in zip(texts, tagger_variant.find(texts), strict=True):
            assert [(kind, text[start:end]) for kind, start, end in spans] == [
                ("phone", phone_number)
            ]


def test_edge_case_rows_are_fully_scanned_with_code_point_offsets(spark, tagger):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, f"{LONG_TEXT} 555-010-9999"),
        *[(None, "🚚é a@b.example")] * 2,
    ]
    pii_df = find_pii(
        with_conflicting_columns(create_documents_df(spark, rows), "spans"), tagger
    )
    start = len(LONG_TEXT) + 1
    assert collect_sorted_rows(pii_df, "doc_id", "rule_spans", "spans") == [
        *[(None, [("email", 3, 14)], [("email", 3, 14)])] * 2,
        *((n, [], []) for n in range(7)),
        (7, [], [("phone", start, start + 12)]),
    ]


def test_redaction_changes_only_pii_spans(spark, tagger):
    texts = [
        None,
        "",
        generate_text(1),
        f"kalo {CARD_NUMBER}, a@b.example 🚚 misu 555-010-9999 tane",
    ]
    redacted_df = redact_pii(with_conflicting_columns(documents(spark, texts)), tagger)
    expected_df = documents(
        spark, [*texts[:3], "kalo [CARD], [EMAIL] 🚚 misu [PHONE] tane"]
    )
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        with_conflicting_columns(expected_df)
    )


def test_masking_merges_overlapping_spans():
    spans = [Span("ip", 3, 8), Span("phone", 1, 5), Span("card", 4, 6)]
    assert mask_spans("0123456789", spans) == "0[PHONE]89"


def test_bootstrapping_and_detection_handle_empty_corpus(spark, tagger):
    examples = bootstrap_examples(documents(spark, []), max_examples=50)
    assert {span.kind for example in examples for span in example.spans} == set(KINDS)
    assert find_pii(documents(spark, []), tagger).isEmpty()


def test_annotation_offsets_stay_aligned_in_excerpts(spark):
    text = f"{generate_text(1)} SECRET {generate_text(2)}"
    span = {
        "kind": "card",
        "start": text.index("SECRET"),
        "end": text.index("SECRET") + 6,
    }
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    examples = sample_annotated_examples(
        create_df(spark, schema, [(text, [span]), ("plain", None), (None, None)])
    )
    assert {
        example.text[start:end]
        for example in examples
        for _, start, end in example.spans
    } == {"SECRET"}
    assert ("plain", []) in examples


def test_query_preserves_rule_spans_and_ignores_plain_prose(spark, tables):
    texts_by_id = dict(
        collect_sorted_rows(read_table(spark, tables, "documents"), "doc_id", "text")
    )
    num_docs_with_extra_spans = 0
    for doc_id, *counts, digest, spans in collect_sorted_rows(
        personal_data_spans(spark, tables)
    ):
        text = texts_by_id.pop(doc_id)
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in reference_spans) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(reference_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in reference_spans
        ] == reference_spans
        assert not spans or re.search("[0-9@]", text)
        num_docs_with_extra_spans += spans != ",".join(reference_spans)
    assert num_docs_with_extra_spans and not texts_by_id
