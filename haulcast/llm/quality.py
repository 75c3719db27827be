"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
their accuracies from their agreement (Dawid and Skene, 1979) and converts the votes into the
probability that a document is good. These soft labels train a logistic regression over hashed
features, which can also score documents on which every labelling function abstains.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from haulcast.llm import signals
from haulcast.llm.arrays import (
    SparseRows,
    get_bytes_and_offsets,
    to_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from haulcast.llm.learning import Adam
from haulcast.llm.selection import prefilter_by_hash
from haulcast.llm.tasks import Columns, apply_text_udf
from haulcast.llm.words import Words, split_words

GOOD, ABSTAIN, BAD = 1, 0, -1


class LabellingFunction(NamedTuple):
    """Voting thresholds for one metric. Abstains below `min_words`, where the metric is unreliable."""

    good_below: float
    bad_above: float
    min_words: int


LABELLING_FUNCTIONS: Mapping[str, LabellingFunction] = {
    "symbols_per_word": LabellingFunction(0.05, 0.2, 3),
    "odd_word_share": LabellingFunction(0.15, 0.35, 8),
    "punctuation_per_word": LabellingFunction(0.4, 1.2, 5),
    "capital_share": LabellingFunction(0.15, 0.4, 5),
    "repeated_phrase_share": LabellingFunction(0.2, 0.6, 20),
    "stutter_share": LabellingFunction(0.05, 0.3, 10),
    "top_word_share": LabellingFunction(0.15, 0.3, 20),
    "monotony": LabellingFunction(0.15, 0.25, 20),
    "repeated_line_share": LabellingFunction(0.2, 0.5, 20),
}

# Prior pseudo-counts of correct and incorrect votes for each labelling function.
_PRIOR_RIGHT, _PRIOR_WRONG = 2.0, 1.0

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    "!",
)
# One bit per character class, plus one for all other ASCII. Non-ASCII bytes count as lowercase.
_CHARACTER_CLASS_BITS = np.array(
    [
        next(
            (
                1 << bit
                for bit, char_class in enumerate(_CHARACTER_CLASSES)
                if chr(byte) in char_class
            ),
            32,
        )
        for byte in range(128)
    ]
    + [1] * 128,
    np.uint8,
)
_LETTER, _OTHER = 3, 32

_VOTES_SCHEMA = pa.schema({"votes": pa.list_(pa.int8())})
_EXAMPLE_SCHEMA = pa.schema(
    {
        "label": pa.float64(),
        "columns": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
    }
)
_SCORES_SCHEMA = pa.schema({"weak_label": pa.float64(), "quality_score": pa.float64()})


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each labelling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityModel:
    """The label model and the classifier's `2**bits` feature weights, followed by its bias."""

    labels: LabelModel
    weights: np.ndarray
    bits: int

    def score(self, texts: pa.Array) -> Columns:
        text_features = TextFeatures(texts)
        score = _sigmoid(
            text_features.features(self.bits).dot(self.weights) + self.weights[-1]
        )
        has_words = text_features.words.counts > 0
        return {
            "weak_label": self.labels.posterior(text_features.votes()) * has_words,
            "quality_score": score * has_words,
        }


def train_quality_model(
    docs: DataFrame, *, max_training_documents: int = 6000, bits: int = 13
) -> QualityModel:
    """Fit the label model on the votes for all rows, then the classifier on a weakly labelled sample.

    Votes are aggregated to a count per pattern before being collected to the driver. The sample is
    the `max_training_documents` rows with the smallest hash of `doc_id` and `text`, so the model
    does not depend on partitioning. Each sampled row has at most `2**bits` features. Empty input
    yields a model that scores 0.5 for any text with words.
    """
    votes = apply_text_udf(
        lambda texts: {"votes": list(TextFeatures(texts).votes())},
        _VOTES_SCHEMA,
        "text",
    )
    pattern_counts = sorted(
        docs.select(votes["votes"].alias("votes")).groupBy("votes").count().collect()
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    counts = np.array([count for _, count in pattern_counts], np.float64)
    label_model = fit_label_model(patterns, counts)

    def build_examples(texts: pa.Array) -> Columns:
        text_features = TextFeatures(texts)
        features = text_features.features(bits)
        return {
            "label": label_model.posterior(text_features.votes()),
            "columns": to_list_array(
                features.columns.astype(np.int32), features.offsets
            ),
            "values": to_list_array(features.values, features.offsets),
        }

    sample_hash = xxhash64("doc_id", "text")
    sample = (
        prefilter_by_hash(docs, sample_hash, max_training_documents)
        .select(
            sample_hash.alias("lot"),
            apply_text_udf(build_examples, _EXAMPLE_SCHEMA, "text").alias("example"),
        )
        .orderBy("lot")
        .limit(max_training_documents)
        .select("example.*")
    )
    return QualityModel(label_model, _fit_scorer(sample.toArrow(), bits), bits)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `weak_label` (the label model's posterior), `quality_score` and `kept` for the full `text`.

    `threshold` is inclusive. A null text or one without words scores 0. All input rows are
    preserved, including duplicates and rows with nulls in other columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scores = apply_text_udf(
        lambda texts: broadcast_model.value.score(texts), _SCORES_SCHEMA, "text"
    )
    columns = {name: scores[name] for name in _SCORES_SCHEMA.names}
    return docs.withColumns(columns | {"kept": scores["quality_score"] >= threshold})


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns and their counts.

    Accuracy is estimated per class, because a labelling function that detects one kind of defect
    votes good on the others. Abstentions are ignored. The initial posterior is halved for each
    bad vote, which breaks the symmetry between the good and bad classes.
    """

    def estimate_accuracy(weights: np.ndarray, vote: int) -> np.ndarray:
        correct_votes = weights @ (patterns == vote)
        total_votes = weights @ (patterns != ABSTAIN)
        return (correct_votes + _PRIOR_RIGHT) / (
            total_votes + _PRIOR_RIGHT + _PRIOR_WRONG
        )

    posterior = 0.5 ** (patterns == BAD).sum(axis=1)
    for _ in range(max_iter):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        good_prior = (good_counts.sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            good_prior,
            estimate_accuracy(good_counts, GOOD),
            estimate_accuracy(bad_counts, BAD),
        )
        posterior, prev_posterior = model.posterior(patterns), posterior
        if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-9):
            break
    return model


class TextFeatures:
    """Extracts labelling function votes and classifier features from a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self.words = split_words(texts)
        self._text = offsets_to_row_indices(self.words.offsets)
        self._shapes = _shapes(self.words)[self.words.codes]
        self._repeated = signals.in_repeated_phrase(self.words)

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labelling function."""
        metrics = self._measures()
        votes = np.zeros((len(self.texts), len(LABELLING_FUNCTIONS)), np.int8)
        for column, (name, labelling_fn) in enumerate(LABELLING_FUNCTIONS.items()):
            has_min_words = self.words.counts >= labelling_fn.min_words
            votes[has_min_words & (metrics[name] < labelling_fn.good_below), column] = (
                GOOD
            )
            votes[has_min_words & (metrics[name] > labelling_fn.bad_above), column] = (
                BAD
            )
        return votes

    def features(self, bits: int) -> SparseRows:
        """Return hashed features for words, and for word shapes crossed with a repeated-phrase flag.

        Each value is the square root of the feature's count divided by the text's word count,
        which normalises for text length.
        """
        word_hashes = self.words.vocabulary_hashes()[self.words.codes]
        hashes = np.concatenate([word_hashes, mix64(2 * self._shapes + self._repeated)])
        columns = hashes >> np.uint64(64 - bits)
        counts = SparseRows.count(
            np.tile(self._text, 2), columns, len(self.texts), bits
        )
        frequencies = (
            counts.values / self.words.counts[offsets_to_row_indices(counts.offsets)]
        )
        return counts._replace(values=np.sqrt(frequencies, dtype=np.float32))

    def _measures(self) -> dict[str, np.ndarray]:
        texts = self.texts
        words = self.words
        codes = self.words.codes
        n_words = np.maximum(words.counts, 2)
        n_chars = np.maximum(signals.count_word_characters(words), 1)
        n_lines, n_duplicate_lines = signals.line_counts(texts)
        term_counts = SparseRows.count(
            self._text, codes, len(texts), len(words.vocabulary).bit_length()
        )
        max_term_counts = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_term_counts,
            offsets_to_row_indices(term_counts.offsets),
            term_counts.values,
        )
        is_non_word = (self._shapes & _LETTER == 0) | (self._shapes & _OTHER != 0)
        repeats_previous = (codes[1:] == codes[:-1]) & (
            self._text[1:] == self._text[:-1]
        )

        def count_chars(charset: str) -> np.ndarray:
            return signals.count_bytes(texts, charset.encode())

        return {
            "symbols_per_word": signals.count_bytes(texts, signals.SYMBOLS) / n_words,
            "odd_word_share": row_sums(is_non_word, words.offsets) / n_words,
            "punctuation_per_word": count_chars(string.punctuation) / n_words,
            "capital_share": count_chars(string.ascii_uppercase) / n_chars,
            "repeated_phrase_share": row_sums(self._repeated, words.offsets) / n_words,
            "stutter_share": np.bincount(
                self._text[1:][repeats_previous], minlength=len(texts)
            )
            / n_words,
            "top_word_share": max_term_counts / n_words,
            "monotony": 1
            - np.log(np.maximum(np.diff(term_counts.offsets), 1)) / np.log(n_words),
            "repeated_line_share": n_duplicate_lines / np.maximum(n_lines, 1),
        }


def _shapes(words: Words) -> np.ndarray:
    """Encode each distinct word's shape as three one-byte character class masks: all, first, last."""
    data, offsets = get_bytes_and_offsets(words.vocabulary)
    class_bits = np.append(_CHARACTER_CLASS_BITS[data], np.uint8(0))
    first, last = (
        class_bits[positions].astype(np.int32)
        for positions in (offsets[:-1], offsets[1:] - 1)
    )
    return np.bitwise_or.reduceat(class_bits, offsets[:-1]) | first << 8 | last << 16


def _fit_scorer(
    sample: pa.Table, bits: int, steps: int = 80, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on soft labels; the last weight is the bias."""
    sample = sample.filter(pc.greater(pc.list_value_length(sample["columns"]), 0))
    features = SparseRows(
        sizes_to_offsets(pc.list_value_length(sample["columns"]).to_numpy()),
        *(pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")),
    )
    labels = sample["label"].to_numpy()
    weights = np.zeros(2**bits + 1)
    optimizer = Adam(weights)
    for step in range(steps if len(labels) else 0):
        errors = _sigmoid(features.dot(weights) + weights[-1]) - labels
        gradient = np.append(features.column_sums(errors, 2**bits), errors.sum())
        optimizer.descend(gradient + l2_penalty * weights, 1.0 - step / steps)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
