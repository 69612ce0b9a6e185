"""Tests that boosted trees separate prose from synthetic low-quality text on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.boosted_trees import BoostingConfig
from riskloom.llm.quality_model import score_quality, train_quality_model
from riskloom.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_dataframe,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:2] * 40),
]


def make_labelled_text(doc_id):
    text = generate_text(doc_id, 30 + doc_id % 100)
    return (text, 1) if doc_id % 2 else (TEXT_CORRUPTIONS[doc_id % 3](text.split()), 0)


def test_text_statistics_match_hand_computed_values():
    text_stats, null_stats, empty_stats = compute_text_statistics(
        pa.array(["Go go go!\nAt 10\nAt 10", None, ""])
    )
    actual = dict(zip(STATISTIC_NAMES, text_stats, strict=True))
    expected = {
        "n_bytes": 21,
        "upper_case_share": 3 / 21,
        "digit_share": 4 / 21,
        "n_words": 7,
        "mean_word_bytes": 15 / 7,
        "repeated_1_word_run_share": 3 / 7,
        "commonest_1_word_run_share": 1 / 7,
        "repeated_2_word_run_share": 1 / 6,
        "n_lines": 3,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not null_stats.any() and not empty_stats.any()


def test_trees_learn_feature_interaction_and_match_manual_traversal():
    samples = np.random.default_rng(1).random((3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)).astype(float)
    model = BoostingConfig().fit(samples[:2000], labels[:2000])
    assert ((model.predict(samples[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    for sample, probability in zip(samples[:20], model.predict(samples[:20])):
        log_odds = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            log_odds += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_model_trained_on_bounded_sample_scores_unlabelled_documents_accurately(spark):
    texts = [(doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(100, 700)]
    labels = [(doc_id, make_labelled_text(doc_id)[1]) for doc_id in range(100, 500)]
    labels += [(101, 1), (103, None), (None, 0), (105, 7), (9999, 1)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts + texts[:5] + edge_case_texts())
    )
    training_sizes = []

    class SpyBoostingConfig(BoostingConfig):
        def fit(self, rows, labels):
            training_sizes.append(len(rows))
            return super().fit(rows, labels)

    labels = with_conflicting_columns(make_dataframe(spark, "labels", labels))
    model = train_quality_model(
        docs_df, labels, max_rows=150, boosting=SpyBoostingConfig()
    )
    scores = score_quality(docs_df, model).select("doc_id", "score").collect()
    holdout_scores = [
        (doc_id, score) for doc_id, score in scores if doc_id in range(500, 700)
    ]
    assert 149 <= training_sizes[0] <= 150
    assert (
        np.mean([(score >= 0.7) == doc_id % 2 for doc_id, score in holdout_scores])
        >= 0.97
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "word"), (2, None)])
    model = train_quality_model(docs_df, make_dataframe(spark, "labels", []))
    assert to_sorted_rows(score_quality(docs_df, model).select("score")) == [
        (0.5,),
        (0.5,),
    ]
