import numpy as np
import pytest

from airshed.llm import classifier
from airshed.llm.classifier import fit_quality_model
from tests.comparing import rows
from tests.llm.made_up import make_edge_case_documents, documents, junk, prose

DOCS = [(n, (prose if n % 4 else junk)(n, 40 + n % 150)) for n in range(600)]
LABELS = [(n, int(n % 4 > 0)) for n in range(300)]


def fit_model(spark, docs, labels, **kwargs):
    labels_df = spark.createDataFrame(labels, "doc_id BIGINT, label INT")
    return fit_quality_model(documents(spark, docs), labels_df, **kwargs)


def score_documents(spark, model, docs) -> list[tuple]:
    return rows(documents(spark, docs).select("doc_id", model.score()))


def test_generalizes_from_bounded_sample_with_noisy_labels(spark):
    noisy_labels = [(n, label ^ (n % 23 == 0)) for n, label in LABELS]
    model = fit_model(spark, DOCS, noisy_labels, max_examples=200)
    is_correct = [
        (score >= 0.5) == (n % 4 > 0)
        for n, score in score_documents(spark, model, DOCS[300:])
    ]
    assert np.mean(is_correct) >= 0.97


def test_multi_block_descent_matches_single_block_hinge_loss(
    spark, scattered, monkeypatch
):
    def compute_objective(model) -> float:
        features = [
            classifier._extract_features(text.encode()) for _, text in DOCS[:300]
        ]
        margins = [
            model.weights[indices] @ classifier._scale_features(model.ratios, indices)
            for indices in features
        ]
        signs = np.array([2 * label - 1 for _, label in LABELS])
        losses = np.maximum(0, 1 - signs * (np.array(margins) + model.bias))
        return (model.weights @ model.weights + model.bias**2) / 2 + losses.sum()

    single_block_objective = compute_objective(fit_model(spark, DOCS, LABELS))
    monkeypatch.setattr(classifier, "_BLOCK_EXAMPLES", 100)
    assert compute_objective(fit_model(spark, DOCS, LABELS)) == pytest.approx(
        single_block_objective, rel=0.12
    )


def test_scores_every_document_with_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents()
    edge_case_labels = [
        (5, 1),
        (5, 1),
        (5, 0),
        (7, 1),
        (14, 1),
        (9, 1),
        (8, 0),
        (8, 1),
        (None, 0),
        (99, 0),
    ]
    scores = score_documents(
        spark, fit_model(spark, docs, [*edge_case_labels, (16, None)]), docs
    )
    # Majority voting on the labels leaves only class 1 examples.
    assert len(scores) == len(docs) and all(0.5 < score <= 1 for _, score in scores)


def test_scores_default_to_one_half_without_training_examples(spark):
    assert {
        score
        for _, score in score_documents(spark, fit_model(spark, DOCS[:5], []), DOCS[:5])
    } == {0.5}
