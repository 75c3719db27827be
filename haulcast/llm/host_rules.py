"""Rule-based quality filtering with host-level blocking.

Hosts with a high failure rate are blocked entirely, including their passing pages. Failure rates
are shrunk towards a beta prior fitted to all hosts to avoid blocking a host on a small sample.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_samp,
)

from haulcast.llm import signals
from haulcast.llm.arrays import row_sums
from haulcast.llm.tasks import Columns, apply_text_udf
from haulcast.llm.words import split_words
from haulcast.operators.joins import join_skewed
from haulcast.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Minimum and maximum effective sample size of the prior, in documents.
PRIOR_WEIGHT = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Document and host thresholds. Percentages are relative to the document's word count."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 20
    max_dup_line_percent: int = 10
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the metric columns."""
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * n_words,
            "long_words": col("word_chars") > self.max_mean_word_length * n_words,
        }

    def any_failure(self) -> Column:
        return reduce(or_, self.failures().values())


class BetaPrior(NamedTuple):
    """A beta prior on host failure rates, as pseudo-counts of failed and passed documents."""

    failed: float
    passed: float

    def rate(self, n_failed: Column, n_documents: Column) -> Column:
        """Return the posterior mean failure rate."""
        return (n_failed + self.failed) / (n_documents + self.failed + self.passed)


class RuleResults(NamedTuple):
    """The result of `apply_rules`.

    Attributes:
        documents: one row per input row with `doc_id`, `host`, the `METRIC_COLUMNS`, `base_failed`
            (too short or repetitive), `host_failure_rate`, `host_blocked` and `kept`.
        hosts: one row per host with `n_documents`, `n_failed`, per-rule failure counts,
            `host_failure_rate` and `host_blocked`.
    """

    documents: DataFrame
    hosts: DataFrame
    prior: BetaPrior


def apply_rules(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> RuleResults:
    """Check each row's full `text` and mark it `kept` if both the row and its `host` pass.

    Null text has no words and fails as too short. Values equal to a threshold pass. Rows with a
    null host are checked individually and get a null failure rate. Duplicate rows and rows with a
    null `doc_id` are returned and counted as usual. Only metrics are materialized and joined, never
    the text.
    """
    metrics = apply_text_udf(
        compute_text_metrics,
        pa.schema(dict.fromkeys(METRIC_COLUMNS, pa.int64())),
        "text",
    )
    doc_metrics = docs.select("doc_id", host.alias("host"), metrics.alias("measures"))
    doc_metrics = materialize(doc_metrics.select("doc_id", "host", "measures.*"))

    failures = thresholds.failures()
    host_stats = materialize(
        doc_metrics.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_documents"),
            count_if(thresholds.any_failure()).alias("n_failed"),
            *(
                count_if(condition).alias(f"n_{name}")
                for name, condition in failures.items()
            ),
        )
    )
    prior = fit_prior(host_stats)
    rate = prior.rate(col("n_failed"), col("n_documents"))
    host_columns = {
        "host_failure_rate": rate,
        "host_blocked": rate > thresholds.max_host_failure_rate,
    }
    host_stats = host_stats.withColumns(host_columns)

    is_blocked = coalesce("host_blocked", lit(False))
    documents = join_skewed(
        doc_metrics, host_stats.select("host", *host_columns), "host", "left"
    ).withColumns(
        {
            "host_blocked": is_blocked,
            "base_failed": failures["too_short"] | failures["repetitive"],
            "kept": ~thresholds.any_failure() & ~is_blocked,
        }
    )
    return RuleResults(documents, host_stats, prior)


def extract_domain(url: Column | str) -> Column:
    """Extract a URL's lowercase host without the `www.` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to `n_failed` out of `n_documents` by the method of moments.

    Hosts are weighted equally so that one very large host cannot dominate the prior. The observed
    variance is the between-host variance plus binomial sampling noise, which depends on host size.
    """
    rate = col("n_failed") / col("n_documents")
    moments = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_documents"))
    ).first()
    mean, variance, mean_inverse_size = (moment or 0.0 for moment in moments)
    bernoulli_var = mean * (1 - mean)
    between_var = variance - bernoulli_var * mean_inverse_size
    min_weight, max_weight = PRIOR_WEIGHT
    weight = (
        bernoulli_var * (1 - mean_inverse_size) / between_var - 1
        if between_var > 0
        else max_weight
    )
    weight = min(max(weight, min_weight), max_weight)
    return BetaPrior(mean * weight, (1 - mean) * weight)


def compute_text_metrics(texts: pa.Array) -> Columns:
    """Compute the `METRIC_COLUMNS` for each text."""
    words = split_words(texts)
    return {
        "n_words": words.counts,
        "word_chars": signals.count_word_characters(words),
        "n_symbols": signals.count_bytes(texts, signals.SYMBOLS),
        "n_dup_lines": signals.line_counts(texts)[1],
        "n_repeat_words": row_sums(signals.in_repeated_phrase(words), words.offsets),
    }
