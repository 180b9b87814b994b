"""Test language identification accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from leadsmith.errors import InvalidDataError
from leadsmith.llm import queries
from leadsmith.llm.language_id import LanguageModel, build_codewords, fit_language_model
from leadsmith.runtime import create_small_dataframe
from tests.llm.corpora import SYLLABLES, sort_rows, create_documents_df, prose


def create_labelled_df(spark, rows: list[tuple]):
    return create_small_dataframe(spark, rows, "lang string, text string").selectExpr(
        "*", "1 AS slot", "2 AS draw"
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(1)
    rows = [
        (language, prose(rng, rng.randrange(5, 80), language))
        for language in SYLLABLES
        for _ in range(40)
    ]
    return fit_language_model(
        create_labelled_df(
            spark, [*rows, rows[0], (None, "ka lo"), ("mute", None), ("mute", "12")]
        ),
        20,
    )


@pytest.mark.parametrize("languages", [4, 5, 12, 200])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    num_bits = codewords.shape[1]
    min_distance = min(
        (codeword != other).sum()
        for i, codeword in enumerate(codewords)
        for other in codewords[:i]
    )
    assert min_distance >= 4
    noisy_scores = (
        5.0 * codewords * np.where(np.arange(num_bits) < (min_distance - 1) // 2, -1, 1)
    )
    decoder = LanguageModel(
        [], codewords, np.zeros(0), np.zeros(0), np.full(codewords.shape, 1 / num_bits)
    )
    assert decoder.decode(noisy_scores).argmax(axis=1).tolist() == list(
        range(languages)
    )


def test_classifies_unseen_texts_and_flags_mixed_languages_as_ambiguous(spark, model):
    rng = random.Random(2)
    expected_languages = [language for language in SYLLABLES for _ in range(20)]
    mixed_text = " ".join(
        prose(rng, 300, language).encode()[:1500].decode(errors="ignore")
        for language in SYLLABLES
    )
    texts = [
        *(prose(rng, 12, language).upper() for language in expected_languages),
        mixed_text,
        "ξψω θφχ",
    ]
    predictions = sorted(
        model.predict(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    assert [row.lang_pred for row in predictions[:-2]] == expected_languages
    assert [row.ambiguous for row in predictions] == [False] * len(
        expected_languages
    ) + [True, True]


def test_prediction_does_not_truncate_long_text(spark, model):
    rng = random.Random(3)
    text = f"{prose(rng, 20_000, 'north')} {prose(rng, 80_000, 'south')}"
    assert (
        model.predict(create_documents_df(spark, [(1, text)])).first().lang_pred
        == "south"
    )


def test_returns_a_prediction_for_every_edge_case_row(
    model, odd_documents, odd_rows, no_documents
):
    predictions = model.predict(odd_documents).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in odd_rows
    ]
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows(expected)
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions
    )
    assert (
        model.languages == sorted(SYLLABLES)
        and model.predict(no_documents).collect() == []
    )


def test_duplicating_training_rows_does_not_change_the_model(spark):
    rng = random.Random(4)
    rows = [
        (language, prose(rng, 60, language)) for language in SYLLABLES for _ in range(3)
    ]
    baseline_model, model_with_duplicates = (
        fit_language_model(create_labelled_df(spark, rows * copies), 5)
        for copies in (1, 400)
    )
    assert np.allclose(
        model_with_duplicates.weights, baseline_model.weights, atol=1e-3
    ) and np.allclose(model_with_duplicates.trust, baseline_model.trust)


def test_too_few_and_too_many_languages(spark):
    documents_df = create_documents_df(spark, [(1, "ka lo")])
    assert fit_language_model(create_labelled_df(spark, [])).predict(
        documents_df
    ).collect() == [(1, "und", 0, True)]
    assert fit_language_model(create_labelled_df(spark, [("north", "mi")])).predict(
        documents_df
    ).collect() == [(1, "north", 1, False)]
    with pytest.raises(InvalidDataError, match="different values"):
        fit_language_model(
            create_labelled_df(spark, [(str(i), "mi") for i in range(600)])
        )


def test_held_out_accuracy_on_sample_tables(spark, sample_dir, sample_documents):
    predictions = (
        queries.predicted_languages(spark, sample_dir)
        .toPandas()
        .merge(sample_documents)
    )
    assert (
        len(predictions) == len(sample_documents)
        and 0.2 < predictions.held_out.mean() < 0.45
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.97
