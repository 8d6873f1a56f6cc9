"""Tests for the toxicity classifier. The insults in this file are made-up words."""

import numpy as np
import pytest

from tallyhouse.llm import toxicity
from tests.llm.samples import VOCABULARY, documents, make_labelled_texts, table
from tests.support import rows, values


def train_model(spark, examples, **options) -> toxicity.ToxicityModel:
    labels_df = table(
        spark, "labels", [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    )
    return toxicity.train(
        documents(spark, *(text for text, _ in examples)), labels_df, **options
    )


def score_texts(spark, model, *texts) -> list[float]:
    return [
        score
        for _, score in rows(toxicity.score_documents(documents(spark, *texts), model))
    ]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    return train_model(spark, make_labelled_texts(200, seed=1))


def test_classifies_unseen_texts_correctly(spark, model):
    unseen = make_labelled_texts(200, seed=2)
    non_toxic_df = toxicity.drop_toxic(
        documents(spark, *(text for text, _ in unseen)), model
    )
    assert values(non_toxic_df, "doc_id") == [
        doc_id for doc_id, (_, toxic) in enumerate(unseen) if not toxic
    ]


def test_unseen_insult_variants_are_toxic_and_empty_texts_are_not(spark, model):
    insult_score, null_score, empty_score, punctuation_score = score_texts(
        spark, model, "you GROBNIKESQUE snarflingers", None, "", "?!"
    )
    assert 0 < null_score == empty_score == punctuation_score < 0.5 < insult_score < 1


def test_duplicates_and_null_labels_do_not_change_model(spark, model):
    examples = make_labelled_texts(200, seed=1)
    retrained = train_model(spark, [*examples, *[examples[0]] * 100, ("grobnik", None)])
    assert retrained.grams.tolist() == model.grams.tolist()
    assert retrained.weights == pytest.approx(model.weights, abs=1e-3)


def test_sample_size_and_feature_count_are_capped(spark):
    examples = make_labelled_texts(200, seed=1)
    labels_df = table(spark, "labels", [(doc_id, 1) for doc_id in range(200)])
    assert (
        toxicity._sample_examples(
            documents(spark, *(text for text, _ in examples)), labels_df, 30
        ).count()
        == 30
    )
    assert len(train_model(spark, examples, max_features=5).grams) == 5


@pytest.mark.parametrize(
    ("labels", "toxic"),
    [([], False), ([0, 0], False), ([1, 1], True), ([0, 0, 1], False)],
)
def test_too_few_labels_yield_constant_score(spark, labels, toxic):
    model = train_model(spark, list(zip(VOCABULARY, labels)))
    insult_score, empty_score = score_texts(spark, model, "grobnik", "")
    assert insult_score == empty_score and (insult_score >= 0.5) == toxic


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.4)
    labels = features[:, 0] - features[:, 1] + rng.normal(size=300) > 0.5
    weights, bias = toxicity._fit_logistic(
        *features.nonzero(), features[features != 0], labels, 8, penalty=2.0
    )
    residuals = 1 / (1 + np.exp(-features @ weights - bias)) - labels
    assert features.T @ residuals + 2.0 * weights == pytest.approx(
        np.zeros(8), abs=1e-3
    )
