"""Tests for trained models, evaluated on held-out rows or against brute force. Inline transcripts are synthetic."""

import hashlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, upper

from convoqa.learning import judge_calibration, text_models
from convoqa.learning.clustering import cluster_calls
from convoqa.learning.rubric_weights import fit_rubric_weights, solve_simplex_weights
from convoqa.models.rubric import Criterion, Rubric
from convoqa.queries import learning
from convoqa.sources.tables import GOLD, REPLY_LOG, REVIEWS, SCORECARD, SILVER
from convoqa.vocabulary import TRANSCRIPT_CRITERIA, score_columns
from tests import odd_tables
from tests.building import make_df, reply, make_review, values
from tests.vectors import unit_vectors


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_category_classifier_accuracy_on_held_out_calls(spark, large_dir):
    held_out_df = learning.learn_call_category(spark, large_dir).filter("held_out")
    assert (
        values(held_out_df, "avg(int(predicted_category = known_category))")[0] >= 0.7
    )


def test_sentiment_classifier_accuracy_on_held_out_calls(spark, large_dir):
    predictions = learning.learn_sentiment(spark, large_dir)
    assert (
        values(
            predictions.filter("held_out"),
            "avg(int(predicted_sentiment = known_sentiment))",
        )[0]
        >= 0.6
    )
    assert values(predictions, "every(confidence BETWEEN 0.25 AND 1)") == [True]


def test_qa_score_regressor_beats_mean_baseline_on_held_out_calls(spark, large_dir):
    predictions = learning.learn_qa_score(spark, large_dir)
    (train_mean,) = values(predictions.filter("NOT held_out"), "avg(human_score)")
    mae_exprs = (
        "avg(abs(predicted_score - human_score))",
        f"avg(abs({train_mean} - human_score))",
    )
    ((model_mae, baseline_mae),) = values(predictions.filter("held_out"), *mae_exprs)
    assert model_mae <= 0.8 * baseline_mae


def test_predictions_ignore_held_out_labels_and_letter_case(odd, tmp_path):
    gold_df = odd.read(GOLD)
    relabelled = expr(
        f"IF({text_models.is_held_out('file_path')}, 'Retention', call_category)"
    )
    altered_df = gold_df.withColumns(
        {"call_category": relabelled, "transcription": upper("transcription")}
    )
    first, second = (
        values(
            text_models.train_category_classifier(df, str(tmp_path / name)).drop(
                "known_category"
            )
        )
        for name, df in (("first", gold_df), ("second", altered_df))
    )
    assert first == second and len(first) == len(odd_tables.GOLD)
    assert all(
        held_out == (hashlib.md5(path.encode()).hexdigest() < "4")
        for path, held_out, _ in first
    )


def test_models_predict_defaults_without_training_data(spark, tmp_path):
    gold_df = make_df(spark, GOLD, [{}])
    scorecard_df = make_df(spark, SCORECARD, [{"full_transcript": "Hello"}])
    category_df = text_models.train_category_classifier(
        gold_df, str(tmp_path / "category")
    )
    sentiment_df = text_models.train_sentiment_classifier(
        scorecard_df, str(tmp_path / "sentiment")
    )
    score_df = text_models.train_qa_score_regressor(
        scorecard_df, make_df(spark, REVIEWS), str(tmp_path / "score")
    )

    assert values(category_df, "predicted_category") == ["Other"]
    assert values(sentiment_df, "predicted_sentiment", "confidence") == [
        ("Neutral", 0.25)
    ]
    assert values(score_df, "predicted_score") == [3.0]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-4, 4), min_size=4, max_size=4), min_size=1, max_size=8
    )
)
def test_simplex_weights_match_brute_force_optimum(errors):
    moments = np.transpose(errors) @ np.array(errors) / len(errors)
    feasible_losses = []
    for subset in (
        list(indices)
        for size in range(1, 5)
        for indices in combinations(range(4), size)
    ):
        submatrix = moments[np.ix_(subset, subset)]
        ones = np.ones((len(subset), 1))
        kkt_matrix = np.block([[submatrix, ones], [ones.T, np.zeros((1, 1))]])
        solution = np.linalg.lstsq(kkt_matrix, np.eye(len(kkt_matrix))[-1])[0][:-1]
        if solution.min() > -1e-9:
            feasible_losses.append(solution @ submatrix @ solution)

    weights = solve_simplex_weights(moments)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert weights @ moments @ weights == pytest.approx(min(feasible_losses), abs=1e-7)


def test_recovers_true_weights_using_only_complete_examples(spark):
    scores = np.random.default_rng(1).integers(1, 6, (60, 10)).tolist() + [
        [0] * 10,
        [None] * 10,
    ]
    columns = score_columns(TRANSCRIPT_CRITERIA)
    calls = [
        dict(zip(columns, row, strict=True), interaction_id=str(n))
        for n, row in enumerate(scores)
    ]
    reviews = [
        make_review(str(n), 0.75 * (row[0] or 5) + 0.25 * (row[2] or 5))
        for n, row in enumerate(scores)
    ]
    rubric = Rubric((Criterion("greeting", 0.1),))

    fitted = fit_rubric_weights(
        make_df(spark, SCORECARD, calls), make_df(spark, REVIEWS, reviews), rubric
    )
    assert values(
        fitted.filter("fitted_weight > 1e-6"),
        "criterion",
        "current_weight",
        "round(fitted_weight, 6)",
    ) == [
        ("empathy", None, 0.25),
        ("greeting", 0.1, 0.75),
    ]
    assert values(fitted, "examples", "round(mean_squared_error, 6)") == [(60, 0)] * 10


def test_fitted_weights_are_null_without_examples(spark, empty_dir):
    fitted = learning.fit_rubric_weights(spark, empty_dir)
    assert (
        values(fitted, "fitted_weight", "examples", "mean_squared_error")
        == [(None, 0, None)] * 10
    )


def test_calibration_pools_verdicts_that_violate_monotonicity(spark):
    pairs = [("1", 1.0), ("2", 4.0), ("3", 2.5), ("3", 2.5), ("5", 5.0), ("4", None)]
    reply_log = make_df(
        spark,
        REPLY_LOG,
        [reply(str(n), "judge", verdict) for n, (verdict, _) in enumerate(pairs)],
    )
    reviews = make_df(
        spark,
        REVIEWS,
        [make_review(str(n), score) for n, (_, score) in enumerate(pairs)],
    )
    verdicts = judge_calibration.get_latest_verdicts(reply_log)

    calibrated = judge_calibration.apply_calibration(
        verdicts, judge_calibration.fit_calibration(verdicts, reviews)
    )
    assert dict(values(calibrated, "judge_score", "calibrated_score")) == {
        1: 1,
        2: 3,
        3: 3,
        4: 4,
        5: 5,
    }


def assert_converged(texts_df, clustered_df, expected_clusters):
    paths, matrix = unit_vectors(dict(values(texts_df)))
    actual_paths, labels, distances = map(
        np.array, zip(*values(clustered_df), strict=True)
    )
    cluster_ids, labels = np.unique(labels, return_inverse=True)
    centroid_dists = np.stack(
        [
            np.linalg.norm(matrix - matrix[labels == c].mean(0), axis=1)
            for c in range(len(cluster_ids))
        ],
        1,
    )

    assert (
        actual_paths.tolist() == paths
        and len(cluster_ids) == expected_clusters
        and set(cluster_ids) <= set(range(8))
    )
    assert (
        np.abs(centroid_dists[np.arange(len(paths)), labels] - distances).max() < 1e-6
    )
    assert np.mean(centroid_dists.min(1) > distances - 1e-7) >= 0.97
    vector_keys = [vector.round(9).tobytes() for vector in matrix]
    assert len(set(zip(vector_keys, labels, strict=True))) == len(set(vector_keys))


@pytest.mark.parametrize(
    ("texts", "clusters"),
    [
        (odd_tables.TEXTS * 2, 8),
        (["a", "A a", "b", None], 2),
        (["only"], 1),
        (["copy"] * 200 + list("abcdefg"), 8),
    ],
)
def test_edge_case_texts_use_as_many_clusters_as_possible(spark, texts, clusters):
    df = make_df(spark, SILVER, [{"transcription": text} for text in texts]).select(
        "file_path", "transcription"
    )
    assert_converged(df, cluster_calls(df), clusters)


def test_clustering_converges_despite_hash_collisions(spark):
    texts = [
        "red apple",
        "red apples",
        "blue sky",
        "blue skies",
        "green",
        "green green",
    ]
    df = make_df(spark, SILVER, [{"transcription": text} for text in texts]).select(
        "file_path", "transcription"
    )
    assert_converged(df, cluster_calls(df, k=3, hashed_dimensions=1), 3)


def test_empty_input_returns_no_clusters(spark, empty_dir):
    assert learning.cluster_calls(spark, empty_dir).isEmpty()
