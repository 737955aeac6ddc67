import zlib

import numpy as np
import pytest

from matinee.llm import additive, jobs
from matinee.llm.additive import AdditiveModel
from matinee.llm.corpus import read_table
from matinee.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    extract_quality_features,
    score_quality,
)
from matinee.runtime.arrays import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, documents

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:4000], labels[:4000], n_pairs) for n_pairs in (0, 1)
    )
    accuracies = [
        ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean()
        for model in (main_effects_model, pairwise_model)
    ]
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95


def test_learns_non_monotonic_shape_function():
    features = np.column_stack([np.linspace(0, 1, 2000), np.ones(2000)])
    model = AdditiveModel.fit(
        features, (np.abs(features[:, 0] - 0.5) < 0.2).astype(float), n_pairs=1
    )
    assert model.probabilities(
        np.array([[0.1, 1], [0.5, 1], [0.9, 7]])
    ) == pytest.approx([0, 1, 0], abs=0.1)


def test_model_matches_row_level_gradient_boosting(monkeypatch):
    monkeypatch.setattr(additive, "SINGLE_CYCLES", 8)
    rng = np.random.default_rng(1)
    features = rng.integers(6, size=(300, 2)).astype(float)
    labels = (rng.random(300) < (features[:, 0] + features[:, 1] % 3) / 7).astype(float)
    log_odds = np.full(300, np.log((labels.sum() + 0.5) / (300.5 - labels.sum())))

    def compute_newton_step(leaf: np.ndarray) -> float:
        return residuals[leaf].sum() / (hessians[leaf].sum() + additive.SHRINKAGE)

    def find_best_split(leaf: np.ndarray) -> tuple:
        splits = [
            (leaf & (values <= threshold), leaf & (values > threshold))
            for threshold in np.unique(values[leaf])[:-1]
        ]
        return max(
            splits,
            key=lambda children: sum(
                residuals[child].sum() * compute_newton_step(child)
                for child in children
            ),
            default=(leaf,),
        )

    for values in [*features.T] * 8:
        predicted = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        for leaf in [
            leaf
            for node in find_best_split(np.ones(300, bool))
            for leaf in find_best_split(node)
        ]:
            log_odds[leaf] += additive.LEARNING_RATE * compute_newton_step(leaf)
    assert AdditiveModel.fit(features, labels, n_pairs=0).probabilities(
        features
    ) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_scores_held_out_documents_without_label_leakage(spark, medium_dir, tmp_path):
    labels_df = read_table(spark, medium_dir, "labels")
    read_table(spark, medium_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores_df = jobs.quality_scores(spark, medium_dir)
    assert sorted(jobs.quality_scores(spark, tmp_path).collect()) == sorted(
        scores_df.collect()
    )
    predictions = scores_df.toPandas().merge(labels_df.toPandas())
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.predicted == predictions.quality)[predictions.held_out].groupby(
        predictions.quality
    ).mean().min() > 0.85


def test_extracts_features_from_known_example_and_edge_case_texts(spark):
    rows = sorted(
        extract_quality_features(
            documents(spark, ["Go go!\nGo go!\n#1.", *EDGE_CASE_TEXTS])
        ).collect()
    )
    features_by_name = dict(zip(FEATURE_NAMES, rows[0].features, strict=True))
    expected = {"capitals": 2 / 13, "words": 5, "distinct_words": 0.6}
    expected |= {"words_in_repeated_pairs": 0.8, "repeated_lines": 1 / 3}
    assert {name: features_by_name[name] for name in expected} == pytest.approx(
        expected
    )
    assert (
        not any(rows[1].features) and np.isfinite([row.features for row in rows]).all()
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [
        ([], 0.5, 0.5),
        ([(0, 1), (0, 0), (1, None), (None, 1), (9, 1)], 0.5, 0.5),
        ([(0, 1), (1, 1)], 0.8, 1),
    ],
)
def test_handles_missing_conflicting_and_single_class_labels(spark, labels, low, high):
    features_df = extract_quality_features(documents(spark, ["some words", None, ""]))
    model = fit_quality_model(
        features_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert all(
        low <= row.score <= high for row in score_quality(features_df, model).collect()
    )
