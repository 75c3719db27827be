"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts within each partition and shuffles only the counts.
Scoring multiplies sparse count matrices by the broadcast log-probabilities and needs no shuffle.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from haulcast.llm.arrays import SparseRows, offsets_to_row_indices, row_sums
from haulcast.llm.tasks import Batches, Columns, sliced, sum_over_tasks, apply_text_udf
from haulcast.llm.words import code_points, decode_strings

UNDETERMINED = "und"
# Caps the broadcast matrix at 128 MiB, with one 4-byte entry per language and hash bucket.
MAX_MODEL_CELLS = 2**25

_SLICE_BYTES = 2**17
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "misfit": pa.float64()}
)
# Tolerance in standard errors, since a text with few n-grams can have a low mean by chance.
_STANDARD_ERROR_MARGIN = 3


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log-prior and n-gram bucket log-probabilities per language.

    `means` and `deviations` summarize the log-probabilities of each language's training n-grams.
    `longest` is the maximum n-gram length.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    longest: int
    bits: int

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language, its posterior probability and its `misfit`.

        `misfit` is the number of standard deviations by which the text's mean n-gram
        log-probability falls below the language's mean, minus a margin for sampling error.
        """
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        misfits = np.zeros(len(texts))
        if self.languages:
            ngrams = ngram_counts(texts, self.longest, self.bits)
            log_joint = np.column_stack(
                [ngrams.dot(row) for row in self.log_probabilities]
            )
            has_letter = np.diff(ngrams.offsets) > 0
            log_joint = log_joint[has_letter] + self.log_priors
            best = log_joint.argmax(axis=1)
            labels[has_letter] = np.array(self.languages, object)[best]
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            n_ngrams = row_sums(ngrams.values, ngrams.offsets)[has_letter]
            gaps = (
                self.means[best]
                - (log_joint.max(axis=1) - self.log_priors[best]) / n_ngrams
            )
            misfits[has_letter] = gaps / self.deviations[
                best
            ] - _STANDARD_ERROR_MARGIN / np.sqrt(n_ngrams)
        return {"lang_pred": labels, "score": scores, "misfit": misfits}


def train_language_model(
    labelled: DataFrame, *, max_n: int = 3, bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on character n-grams of length 1 to `max_n` from rows with non-null `text` and `lang`.

    Rows are not deduplicated. If there are no usable rows, the model has no languages.

    Raises:
        ValueError: if the number of languages times `2**bits` buckets exceeds `MAX_MODEL_CELLS`.
    """
    labelled = labelled.select("text", "lang").filter(col("lang").isNotNull())
    max_languages = MAX_MODEL_CELLS >> bits
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().head(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; use fewer than {bits} bits"
        )
    # The extra last column holds each language's document count.
    shape = (len(languages), 2**bits + 1)

    def count_partition_ngrams(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in sliced(batches, _SLICE_BYTES):
            lang_indices = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            ngrams = ngram_counts(batch["text"], max_n, bits)
            sizes = np.diff(ngrams.offsets)
            flat_indices = np.repeat(lang_indices * shape[1], sizes) + ngrams.columns
            np.add.at(counts.ravel(), flat_indices, ngrams.values)
            np.add.at(counts[:, -1], lang_indices[sizes > 0], 1)
        return counts

    texts = labelled.filter(col("text").isNotNull())
    totals = sum_over_tasks(texts, count_partition_ngrams, shape[0] * shape[1]).reshape(
        shape
    )
    observed = np.flatnonzero(totals[:, -1])
    doc_counts = totals[observed, -1]
    smoothed_counts = totals[observed, :-1] + smoothing
    return LanguageModel(
        [languages[index] for index in observed],
        np.log(doc_counts / doc_counts.sum()),
        np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        *_leave_one_out_stats(totals[observed, :-1], smoothing),
        max_n,
        bits,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability, `score`, based on each row's full `text`.

    The result is `und` with a score of 0 if the text is null, empty or has no letters, or if the
    model has no languages. Ties go to the first language alphabetically. All rows are returned,
    including duplicates and rows with nulls in other columns.
    """
    prediction = _prediction_column(docs, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    max_misfit: float = 1.0,
) -> DataFrame:
    """Return the unmodified rows classified as one of `languages` with at least `min_score`.

    All of the model's languages are allowed by default. Undetermined texts are always dropped.
    The score is only relative to the model's other languages, so a text must also fit its
    predicted language within `max_misfit` (see `LanguageModel.predict`). This filters out
    gibberish, other scripts and languages dissimilar to those in the training data.
    """
    prediction = _prediction_column(docs, model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_allowed = prediction["lang_pred"].isin(sorted(allowed_languages))
    meets_thresholds = (prediction["score"] >= min_score) & (
        prediction["misfit"] <= max_misfit
    )
    return docs.filter(is_allowed & meets_thresholds)


def ngram_counts(texts: pa.Array, max_n: int, bits: int) -> SparseRows:
    """Count each text's n-grams per hash bucket. Texts without letters produce empty rows.

    Letters are lowercased, and each run of non-letters is collapsed into one word boundary.
    """
    codepoints, offsets = code_points([f" {text} " for text in decode_strings(texts)])
    letters = _build_lowercase_table()[codepoints]
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    keep_mask[offsets[:-1]] = sizes > 0
    letters = letters[keep_mask]
    row_indices = offsets_to_row_indices(offsets).astype(np.uint32)[keep_mask]

    rows, buckets = [], []
    hashes = np.ones(len(letters), np.uint32)
    for shift in range(max_n):
        n_ngrams = len(letters[shift:])
        hashes = (hashes[:n_ngrams] + letters[shift:]) * _HASH_FACTOR
        in_same_row = row_indices[:n_ngrams] == row_indices[shift:]
        rows.append(row_indices[shift:][in_same_row])
        buckets.append((hashes >> np.uint32(32 - bits))[in_same_row])
    return SparseRows.count(
        np.concatenate(rows), np.concatenate(buckets), len(texts), bits
    )


def _leave_one_out_stats(
    counts: np.ndarray, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and standard deviation of each language's n-gram log-probabilities.

    Each occurrence is excluded from its own count so that the estimates generalize to unseen text.
    """
    means, variances = np.zeros((2, len(counts)))
    for lang_index, row in enumerate(counts):
        freqs = row[row > 0]
        log_probs = np.log(
            (freqs - 1 + smoothing) / (freqs.sum() - 1 + smoothing * len(row))
        )
        means[lang_index] = np.average(log_probs, weights=freqs)
        variances[lang_index] = np.average(
            (log_probs - means[lang_index]) ** 2, weights=freqs
        )
    return means, np.sqrt(np.maximum(variances, np.finfo(float).eps))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and non-letters to 0."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_letter = np.char.isalpha(codepoints.view("<U1"))
    table = np.zeros_like(codepoints)
    table[is_letter] = [
        ord(chr(cp).lower()[0]) for cp in codepoints[is_letter].tolist()
    ]
    return table


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
        "text",
        _SLICE_BYTES,
    )
