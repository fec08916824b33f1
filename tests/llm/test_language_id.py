"""Tests for language identification: Viterbi decoding, spans, scripts and held-out accuracy. Sentences are synthetic."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetwright.llm.arrays import lengths_to_offsets
from fleetwright.llm.language_id import LanguageModel, viterbi
from fleetwright.llm.queries import document_languages, identify_languages, read_table
from tests.llm.support import create_documents_df, table, with_clashing_columns
from tests.support import as_dict, as_multiset

SENTENCES = {
    "de": "der kleine hund schläft nicht und die kinder spielen über den zäunen",
    "en": "the little dog was sleeping while they played with their toys",
    "ru": "маленькая собака спит а дети играют во дворе",
    "zh": "小狗在睡觉 孩子们在院子里玩",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *SENTENCES.items(),
        ("en", SENTENCES["en"]),
        (None, "unlabelled"),
        ("digits", "123"),
        ("nothing", None),
    ]
    return LanguageModel.fit(table(spark, rows, LABELLED_SCHEMA))


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=5), max_size=4),
    st.integers(0, 7),
)
def test_viterbi_finds_highest_scoring_path(sequences, penalty):
    def score_path(emissions, path):
        switches = sum(previous != current for previous, current in pairwise(path))
        return (
            sum(scores[state] for scores, state in zip(emissions, path, strict=True))
            - penalty * switches
        )

    offsets = lengths_to_offsets(list(map(len, sequences)))
    paths = viterbi(
        np.array(sum(sequences, []), np.float32).reshape(-1, 3), offsets, penalty
    )
    for emissions, start in zip(sequences, offsets, strict=False):
        best_score = max(
            score_path(emissions, path)
            for path in product(range(3), repeat=len(emissions))
        )
        assert (
            score_path(emissions, paths[start : start + len(emissions)]) == best_score
        )


def test_labels_mixed_text_by_span_and_ignores_single_foreign_word(spark, model):
    segments = [
        ("en", SENTENCES["en"].upper()),
        ("de", SENTENCES["de"]),
        ("ru", "щфэ"),
        ("zh", "未知"),
    ]
    mixed_text = "🙂 1. " + "! ".join(text for _, text in segments)
    noisy_text = SENTENCES["en"].replace("while", "und")
    mixed_row, noisy_row = sorted(
        model.predict(
            create_documents_df(spark, {1: mixed_text, 2: noisy_text})
        ).collect()
    )
    assert [
        (span.lang, mixed_text[span.start : span.stop]) for span in mixed_row.spans
    ] == segments
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "de",
        pytest.approx(57 / 112, abs=0.01),
    )
    assert (noisy_row.lang_pred, len(noisy_row.spans), noisy_row.score) == (
        "en",
        1,
        pytest.approx(1),
    )


def test_predict_preserves_edge_case_rows(spark, model):
    assert model.languages == tuple(SENTENCES)
    texts = [
        None,
        "",
        "12 🙂 \u0301\u093e",
        "ελληνικά",
        "İ the " * 30_000,
        "the" * 100_000,
    ]
    input_df = with_clashing_columns(
        table(spark, [(None, text) for text in 2 * texts], LABELLED_SCHEMA)
    )
    result_df = model.predict(input_df).select(
        "text", "lang_pred", F.round("score", 2), "start"
    )
    expected = [("und", 0)] * 3 + [("de", 0.25), ("en", 1), ("en", 1)]
    assert as_multiset(result_df) == as_multiset(
        2
        * [
            (text, *prediction, "extra")
            for text, prediction in zip(texts, expected, strict=True)
        ]
    )
    assert as_multiset(
        model.predict(create_documents_df(spark, {1: None}))
    ) == as_multiset([(1, None, "und", 0, [])])
    assert model.predict(create_documents_df(spark, {})).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    untrained_model = LanguageModel.fit(table(spark, [], LABELLED_SCHEMA))
    assert as_multiset(
        untrained_model.predict(create_documents_df(spark, {1: "text"}))
    ) == as_multiset([(1, "text", "und", 0, [])])


def test_held_out_predictions_are_accurate_without_label_leakage(spark, sample_dir):
    documents_df = read_table(spark, sample_dir, "documents")
    true_labels = as_dict(documents_df, "doc_id", "lang")
    predictions = document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in predictions if row.held_out]
    )
    mislabelled_df = documents_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    assert as_multiset(
        identify_languages(mislabelled_df).select(*predictions[0].asDict())
    ) == as_multiset(predictions)


def test_model_is_accurate_with_few_training_documents_per_language(spark, sample_dir):
    documents_df = read_table(spark, sample_dir, "documents")
    predictions_df = LanguageModel.fit(documents_df, documents_per_language=20).predict(
        documents_df
    )
    assert (
        predictions_df.filter("lang = lang_pred").count() > 0.95 * documents_df.count()
    )


def test_duplicate_training_rows_do_not_change_model(spark):
    rows = [*SENTENCES.items(), ("en", "click here")]
    baseline, with_duplicates = (
        LanguageModel.fit(table(spark, rows + num_copies * rows[-1:], LABELLED_SCHEMA))
        for num_copies in (0, 3000)
    )
    assert np.array_equal(baseline.weights, with_duplicates.weights) and np.array_equal(
        baseline.candidates, with_duplicates.candidates
    )
