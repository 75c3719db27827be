"""End-to-end tests for the corpus pipeline. All PII is synthetic."""

from collections import defaultdict
from string import ascii_lowercase

import numpy as np
import pytest

import corpus_pipeline
from haulcast.llm.packing import unpack_sequences
from haulcast.sources.scratch import materialize
from tests.builders import create_df
from tests.llm.corpus import (
    CZECH_LIKE_SYLLABLES,
    LONG_TEXT,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(50, 20)
TEXTS = {
    1: generate_text(1),
    2: None,
    3: "",
    4: "12 345",
    5: generate_text(1),
    6: generate_text(1) + " kalo",
    7: f"{generate_text(7)} {QUESTION}",
    8: f"{generate_text(8)} kalo@misu.example {generate_text(9)}",
    9: LONG_TEXT,
    None: generate_text(10),
}
MASKED_TEXT = f"{generate_text(8)} [EMAIL] {generate_text(9)}"


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_every_stage_takes_effect_and_keeps_clean_rows(spark, folder, encode_whole):
    rows = [
        (doc_id, text, "fi" if doc_id == 1 else None, None, None)
        for doc_id, text in TEXTS.items()
    ]
    docs_df = input_df = with_conflicting_columns(
        create_df(spark, SCHEMA, [*rows, rows[0]]).coalesce(2), "score", "spans"
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    doc_ids_by_stage = []
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 5, 6, 7, 8, 9],
        [None, 1, 7, 8, 9],
        *[[None, 1, 8, 9]] * 2,
    ]
    assert collect_sorted_rows(docs_df.filter("doc_id = 8"), "text", "n_chars") == [
        (MASKED_TEXT, len(MASKED_TEXT))
    ]

    token_ids_by_doc = defaultdict(list)
    for doc_id, _, token_bytes in collect_sorted_rows(
        unpack_sequences(pack(spark, docs_df, folder)), "doc_id", "piece", "ids"
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    assert token_ids_by_doc == {
        n: encode_whole(MASKED_TEXT if n == 8 else TEXTS[n])
        for n in doc_ids_by_stage[-1]
    }


def test_language_filter_drops_unknown_languages(spark, folder):
    labelled_rows = [(generate_text(n), "fi") for n in range(5)]
    labelled_rows += [
        (generate_text(n, syllables=CZECH_LIKE_SYLLABLES), "cs") for n in range(5)
    ]
    known_texts = [
        generate_text(20),
        generate_text(21, 1),
        generate_text(22, 3, CZECH_LIKE_SYLLABLES),
        f"{generate_text(23)} {generate_text(0, 5, 'xqf')}",
    ]
    # Synthetic cases: gibberish, an unseen script, and an unseen language that uses known letters.
    alphabets = (
        ascii_lowercase,
        "абвгдежзик",
        ("the", "ing", "ou", "ed", "al", "ch", "ers"),
    )
    unknown_texts = [generate_text(24, syllables=alphabet) for alphabet in alphabets]
    rows = labelled_rows + [(text, None) for text in known_texts + unknown_texts]
    docs_df = create_df(spark, "text string, lang string", rows)
    filtered_df = corpus_pipeline.filter_by_language(spark, docs_df, folder)
    assert {row.text for row in filtered_df.collect()} == {
        text for text, _ in rows
    } - set(unknown_texts)


def test_language_filter_keeps_alphabetic_text_in_unlabelled_corpus(spark, folder):
    filtered_df = corpus_pipeline.filter_by_language(
        spark, documents(spark, [None, "1", "中"]), folder
    )
    assert collect_sorted_rows(filtered_df, "text") == [("中",)]


def test_empty_input_produces_no_sequences(spark, folder):
    create_df(spark, SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_pipeline_retains_most_of_typical_corpus(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    packed_doc_ids = {
        doc_id
        for row in corpus_pipeline.run(spark, tables_dir).collect()
        for doc_id in row.doc_ids
    }
    input_count = spark.read.parquet(f"{tables_dir}/documents.parquet").count()
    assert 0.8 * input_count < len(packed_doc_ids) < input_count
