"""Compare the ranking operators with brute-force references, using scores with many ties."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.support import collect_by_key, pairwise_auc, table, collect_tuples
from wardcast.ml import evaluation
from wardcast.operators.bootstrap import draw_poisson_weights
from wardcast.plans import evaluation as jobs

SCHEMA = "row_id long, model_version string, patient_id string, score double, label int"


def scored_rows(spark, **versions: tuple[np.ndarray, np.ndarray]):
    rows = [
        (version, f"p{index // 3}", float(score), int(label))
        for version, (scores, labels) in versions.items()
        for index, (score, label) in enumerate(zip(scores, labels))
    ]
    return table(spark, SCHEMA, *[(row_id, *row) for row_id, row in enumerate(rows)])


def generate_noisy_scores(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    scores = np.where(rng.random(num_rows) < 1 / 3, 0.5, rng.random(num_rows).round(3))
    return scores, rng.random(num_rows) < scores**2


def reference_isotonic_regression(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the isotonic fit for each score, using the max-min formula over interval means."""
    _, inverse, counts = np.unique(scores, return_inverse=True, return_counts=True)
    cum_positives = np.r_[0, np.bincount(inverse, labels).cumsum()]
    cum_counts = np.r_[0, counts.cumsum()]
    fitted = [
        (
            (cum_positives[i + 1 :] - cum_positives[: i + 1, None])
            / (cum_counts[i + 1 :] - cum_counts[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(counts))
    ]
    return np.array(fitted)[inverse]


def test_roc_auc_matches_pairwise_auc_and_spark_evaluator(spark, as_at_scale):
    scores, labels = generate_noisy_scores(600, seed=1)
    df = scored_rows(
        spark, mixed=(scores, labels), all_negative=(scores[:9], np.zeros(9))
    )
    aucs = collect_by_key(
        evaluation.compute_version_metrics(df), "model_version", "roc_auc"
    )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    mixed_df = df.filter("model_version = 'mixed'")
    assert aucs["mixed"] == pytest.approx(evaluator.evaluate(mixed_df))
    assert aucs == {
        "mixed": pytest.approx(pairwise_auc(scores, labels)),
        "all_negative": None,
    }


def test_approx_auc_is_accurate_for_wide_narrow_and_tied_scores(spark):
    rng = np.random.default_rng(2)
    scores = rng.random(30_000)
    labels = rng.random(30_000) < scores**3
    df = scored_rows(
        spark,
        wide=(scores, labels),
        narrow=(0.3 + scores * 1e-9, labels),
        tied=(scores.round(1), labels),
        all_negative=(scores[:5], np.zeros(5)),
    )
    columns = ("model_version", "scored_rows", "positives", "roc_auc", "pr_auc")
    exact = collect_by_key(evaluation.compute_version_metrics(df), *columns)
    estimated = collect_by_key(evaluation.compute_approx_version_metrics(df), *columns)
    assert estimated == {
        version: pytest.approx(values, abs=0.002) for version, values in exact.items()
    }


def test_calibration_matches_isotonic_regression_per_model_version(spark, as_at_scale):
    versions = {
        "rising": generate_noisy_scores(500, seed=3),
        "falling": (np.linspace(0, 1, 60), np.arange(60) < 20),
        "single": (np.array([0.2]), np.array([True])),
    }
    calibrated_df = evaluation.calibrate_scores(scored_rows(spark, **versions)).orderBy(
        "prediction_id"
    )
    expected = np.concatenate(
        [reference_isotonic_regression(*data) for data in versions.values()]
    )
    assert [risk for *_, risk in collect_tuples(calibrated_df)] == pytest.approx(
        expected
    )


def test_confidence_interval_approximates_patient_level_bootstrap(spark, as_at_scale):
    # A patient's three rows share a score and label, so a row-level bootstrap would be too narrow.
    scores, labels = (
        np.repeat(values, 3) for values in generate_noisy_scores(200, seed=4)
    )
    df = scored_rows(
        spark, mixed=(scores, labels), all_negative=(scores[:9], np.zeros(9))
    )
    [(_, auc, lower, upper)] = collect_tuples(
        evaluation.compute_roc_auc_intervals(df, 401, confidence=0.95)
    )

    resamples = 3 * np.random.default_rng(5).integers(200, size=(3_000, 200))
    bounds = np.percentile(
        [pairwise_auc(scores[idx], labels[idx]) for idx in resamples], [2.5, 97.5]
    )
    assert auc == pytest.approx(pairwise_auc(scores, labels))
    assert [lower, upper] == pytest.approx(bounds, abs=0.12 * np.ptp(bounds))


def test_poisson_weights_are_uncorrelated_with_same_distribution_per_cluster():
    hashes = np.random.default_rng(6).integers(-(2**63), 2**63, size=20_000)
    weights = draw_poisson_weights(hashes, resamples=401)
    assert weights.mean(axis=0) == pytest.approx(np.ones(401), abs=0.04)
    assert np.abs(np.cov(weights.T) - np.eye(401)).max() < 0.06
    assert (np.sort(weights) == np.sort(weights[0])).all()


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_approx_bootstrap_and_calibration_jobs_match_exact_metrics(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    metrics_df = jobs.stored_score_metrics(spark, data_dir)
    exact = collect_by_key(metrics_df, "model_version", "positives", "roc_auc")

    estimated_df = jobs.approx_score_metrics(spark, data_dir)
    assert collect_by_key(estimated_df, "model_version", "positives", "roc_auc") == {
        version: pytest.approx(values, abs=0.002) for version, values in exact.items()
    }
    assert collect_by_key(
        jobs.bootstrap_roc_auc(spark, data_dir), "model_version", "roc_auc"
    ) == {
        version: pytest.approx(auc)
        for version, (_, auc) in exact.items()
        if auc is not None
    }
    calibrated_by_version = jobs.calibrate_risk_scores(spark, data_dir).groupBy(
        "model_version"
    )
    assert dict(collect_tuples(calibrated_by_version.sum("calibrated_risk"))) == {
        version: pytest.approx(positives) for version, (positives, _) in exact.items()
    }
