"""Tests for Naive Bayes language identification."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from haulcast.llm.language import (
    identify_language,
    filter_languages,
    train_language_model,
)
from haulcast.llm.queries import language_predictions, read_table
from tests.builders import create_df
from tests.llm.corpus import (
    CZECH_LIKE_SYLLABLES,
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

TRAINING_SAMPLES = [
    *((generate_text(seed), "fi") for seed in range(3)),
    (generate_text(3, syllables=CZECH_LIKE_SYLLABLES), "cs"),
    (generate_text(4, syllables=CZECH_LIKE_SYLLABLES), None),
    (None, "only null"),
    ("123", "only digits"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df(spark, "text string, lang string", TRAINING_SAMPLES), bits=20
    )


def count_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )


def test_scores_match_unhashed_naive_bayes_posteriors(spark, model):
    text, joint_probs = "R, t!", {}
    for language, prior in (("cs", 1 / 4), ("fi", 3 / 4)):
        ngram_counts = sum(
            (
                count_ngrams(sample)
                for sample, lang in TRAINING_SAMPLES
                if lang == language
            ),
            Counter(),
        )
        smoothed_total = ngram_counts.total() + 0.1 * 2**20
        joint_probs[language] = prior * math.prod(
            ((ngram_counts[ngram] + 0.1) / smoothed_total) ** count
            for ngram, count in count_ngrams(text).items()
        )
    expected_language = max(joint_probs, key=joint_probs.get)
    (prediction,) = collect_sorted_rows(
        identify_language(documents(spark, [text]), model), "lang_pred", "score"
    )
    assert model.languages == ["cs", "fi"] and prediction[0] == expected_language
    assert 1 - prediction[1] == pytest.approx(
        1 - joint_probs[expected_language] / sum(joint_probs.values()), rel=1e-3
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_language(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score"), model
    )
    rows = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [row for row in rows if row[1] == "und"] == [
        (n, "und", 0.0) for n in (0, 1, 2, 4)
    ]
    assert rows[-1] == (6, "fi", 1.0)


def test_long_text_is_not_truncated(spark, model):
    text = (
        f"{generate_text(1, 20_000)} {generate_text(2, 60_000, CZECH_LIKE_SYLLABLES)}"
    )
    assert collect_sorted_rows(
        identify_language(documents(spark, [text]), model), "lang_pred"
    ) == [("cs",)]


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        create_df(spark, "text string, lang string", [("x", "b"), ("x", "a")])
    )
    predictions_df = identify_language(documents(spark, ["x"]), tied_model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)]


def test_filter_languages_preserves_rows_in_single_pass(spark, model):
    rows = [
        (1, generate_text(7)),
        (1, generate_text(7)),
        (None, generate_text(8)),
        (2, generate_text(9, 9, CZECH_LIKE_SYLLABLES)),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "lang_pred"
    )
    filtered_df = filter_languages(docs_df, model, ["fi"])
    assert collect_sorted_rows(filtered_df, "*") == collect_sorted_rows(
        docs_df.filter("nvl(doc_id, 1) = 1"), "*"
    )
    assert get_physical_plan(filtered_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_language(documents(spark, []), empty_model).isEmpty()
    assert collect_sorted_rows(
        identify_language(documents(spark, ["x"]), empty_model), "lang_pred"
    ) == [("und",)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            create_df(spark, "text string, lang string", TRAINING_SAMPLES), bits=24
        )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tables, tmp_path
):
    docs_df = read_table(spark, tables, "documents")
    predictions_df = language_predictions(spark, tables)
    held_out_df = predictions_df.filter("held_out").join(docs_df, "doc_id")
    assert (
        np.mean(
            [
                label == predicted
                for label, predicted in collect_sorted_rows(
                    held_out_df, "lang", "lang_pred"
                )
            ]
        )
        > 0.98
    )

    masked_label = expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    docs_df.withColumn("lang", masked_label).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        language_predictions(spark, str(tmp_path))
    ) == collect_sorted_rows(predictions_df)
