"""Tests for language identification, evaluated on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import language
from riskloom.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from riskloom.llm.svm import fit_svm
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TRAINING_DOCS = [
    (doc_id, generate_text((lang, doc_id), 5 + doc_id % 60, lang), lang)
    for lang in SYLLABLES
    for doc_id in range(400 if lang == "en" else 60)
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_docs = [
        (1, None, "en"),
        (2, "123", "xx"),
        (None, generate_text(0, 9), None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, TRAINING_DOCS + unusable_docs)
    )
    return train_language_model(docs_df, texts_per_side=50)


def test_svm_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 8))
    is_positive = features[:, 0] + 0.3 * rng.normal(size=300) > 0.5
    weights = fit_svm(features, is_positive, penalty=0.01)
    signs = np.where(is_positive, 1, -1)
    hinge_terms = (signs * np.maximum(1 - signs * (features @ weights), 0))[
        :, None
    ] * features
    gradient = (
        0.01 * weights
        - hinge_terms[is_positive].mean(axis=0)
        - hinge_terms[~is_positive].mean(axis=0)
    )
    assert np.abs(gradient).max() < 2e-3


def test_trains_one_svm_per_family_pair_and_per_language_pair_within_family(model):
    assert model.families == [["de", "en"], ["es", "fr"], ["ru"]]
    assert len(model.weights) == 3 + 1 + 1


def test_identifies_language_of_unseen_texts(spark, model):
    texts = [
        (n, generate_text(("unseen", n), 15, lang), lang)
        for lang in SYLLABLES
        for n in range(100)
    ]
    predictions = identify_languages(make_documents_df(spark, texts), model).toPandas()
    assert (predictions.lang == predictions.lang_pred).groupby(
        predictions.lang
    ).mean().min() >= 0.98
    assert predictions.score.between(0, 1).all() and predictions.score.median() > 0.8


def test_prediction_uses_full_text_and_is_independent_of_batching(model, monkeypatch):
    text = f"{generate_text(1, 3000, 'en')} {generate_text(2, 30_000, 'fr')}"
    assert model.predict(pa.array([text]))["lang_pred"] == ["fr"]
    expected_features = language.extract_ngram_features(pa.array([text]))[0]
    monkeypatch.setattr(language, "CHUNK_BYTES", 1000)
    assert (
        language.extract_ngram_features(pa.array(["before", None, text, "after"]))[2]
        == expected_features
    ).all()


def test_model_is_independent_of_row_order_and_duplicates(spark, model):
    retrained_model = train_language_model(
        make_documents_df(spark, TRAINING_DOCS[::-1] + TRAINING_DOCS[:1] * 500), 50
    )
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-4)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = list(
        enumerate(
            [
                None,
                "",
                "12 ½ 😀 …",
                generate_text(1, 30, "es"),
                generate_text(1, 30, "de"),
            ]
        )
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    predictions = to_sorted_rows(
        identify_languages(docs_df, model).select("doc_id", "lang_pred", "score")
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert to_sorted_rows(filter_by_language(docs_df, model)) == to_sorted_rows(
        docs_df.where("doc_id >= 3")
    )
    assert to_sorted_rows(
        filter_by_language(docs_df, model, languages=["de"]).select("doc_id")
    ) == [(4,)]


@pytest.mark.parametrize(
    ("label", "expected"), [("xx", ("xx", 1.0)), (None, ("und", 0.0))]
)
def test_model_with_at_most_one_language_keeps_all_texts_with_letters(
    spark, label, expected
):
    docs_df = make_documents_df(spark, [(1, "word", label), (2, "?", label)])
    model = train_language_model(docs_df)
    assert (
        identify_languages(docs_df, model).where("doc_id = 1").first()[-2:] == expected
    )
    assert to_sorted_rows(filter_by_language(docs_df, model).select("doc_id")) == [(1,)]


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 4"):
        train_language_model(make_documents_df(spark, TRAINING_DOCS), max_languages=4)
