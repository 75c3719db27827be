"""Tests for document quality rules and host-level blocking."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from haulcast.llm.host_rules import (
    METRIC_COLUMNS,
    apply_rules,
    extract_domain,
    fit_prior,
    compute_text_metrics,
)
from haulcast.llm.queries import quality_rule_results
from haulcast.llm.sql import TEXT_MEASURES
from tests.builders import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PROPERTY_TEST_SETTINGS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def compute_expected_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(st.text("aé🚚#  \n\n\r\x0b\x1c\xa0", max_size=40), min_size=1, max_size=5)
)
def test_text_metrics_match_reference_implementation(texts):
    metrics = compute_text_metrics(pa.array(["cut off", *texts])[1:])
    rows = list(zip(*(metrics[name] for name in METRIC_COLUMNS), strict=True))
    assert rows == [compute_expected_metrics(text) for text in texts]


def test_edge_case_rows_with_null_host_use_only_document_rules(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "host", "n_words")
    result_df = apply_rules(
        docs_df.union(docs_df.filter("doc_id = 8")), col("source")
    ).documents
    metrics = collect_sorted_rows(result_df.distinct(), "doc_id", *METRIC_COLUMNS)
    assert metrics == [
        (n, *compute_expected_metrics(text)) for n, text in enumerate(texts)
    ]
    retained_rows = collect_sorted_rows(
        result_df.filter("kept"), "doc_id", "host_failure_rate"
    )
    assert retained_rows == [(6, None), (8, None), (8, None), (9, None)]


def test_host_is_blocked_only_with_many_failures(spark):
    host_counts = {
        "farm": (45, 5),
        "unlucky": (2, 1),
        **{f"site {n}": (n % 3, 20) for n in range(12)},
    }
    rows = [
        (None, text, host)
        for host, (num_failed, num_passed) in host_counts.items()
        for text in ["too short"] * num_failed + [generate_text(0)] * num_passed
    ]
    results = apply_rules(
        create_df(spark, "doc_id long, text string, site string", rows), col("site")
    )
    assert collect_sorted_rows(
        results.hosts.filter("host_blocked"), "host", "n_too_short"
    ) == [("farm", 45)]
    retained_counts = Counter(
        host
        for (host,) in collect_sorted_rows(results.documents.filter("kept"), "host")
    )
    assert (
        retained_counts["farm"],
        retained_counts["unlucky"],
        retained_counts["site 2"],
    ) == (0, 1, 20)
    alpha, beta = results.prior
    failure_rates = dict(
        collect_sorted_rows(results.hosts, "host", "host_failure_rate")
    )
    assert failure_rates["unlucky"] == pytest.approx((2 + alpha) / (3 + alpha + beta))


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    document_counts = rng.integers(1, 60, 20_000)
    failure_counts = rng.binomial(document_counts, rng.beta(2, 8, len(document_counts)))
    hosts_df = create_df(
        spark,
        "n_documents long, n_failed long",
        np.column_stack([document_counts, failure_counts]).tolist(),
    )
    assert fit_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_apply_rules_handles_empty_input(spark):
    results = apply_rules(documents(spark, []), col("source"))
    assert results.documents.isEmpty() and results.hosts.isEmpty()


def test_extracts_domain_from_url(spark):
    urls_df = create_df(
        spark, "url string", [("https://WWW.Example.org:8/a",), ("not a url",), (None,)]
    )
    assert collect_sorted_rows(urls_df.select(extract_domain("url"))) == [
        (None,),
        (None,),
        ("example.org",),
    ]


def test_text_metrics_match_reference_sql(spark, tables):
    result_df = quality_rule_results(spark, tables)
    assert_same_table(
        result_df.drop("kept", "host_failure_rate"), run_sql(tables, TEXT_MEASURES)
    )
    assert result_df.filter("kept AND base_failed").isEmpty()
