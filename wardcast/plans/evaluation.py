"""Model monitoring jobs that evaluate the stored predictions of each model version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardcast.catalog import job
from wardcast.ml import evaluation
from wardcast.operators.ranking import (
    compute_precision_recall_curve,
    compute_roc_curve,
    find_thresholds_for_recall,
)
from wardcast.sources.warehouse import read_table, read_tables


@job
def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of all stored predictions as a single row."""
    tables = read_tables(spark, data_dir, "readmission_predictions", "encounters")
    return evaluation.compute_confusion_summary(*tables)


@job
def stored_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC, recall and PR-AUC per model version."""
    return evaluation.compute_version_metrics(_read_labeled_scores(spark, data_dir))


@job
def approx_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each version's ROC-AUC and PR-AUC from fixed-size summaries, without a full sort."""
    return evaluation.compute_approx_version_metrics(
        _read_labeled_scores(spark, data_dir)
    )


@job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per model version, with one point per distinct score."""
    return compute_roc_curve(_read_labeled_scores(spark, data_dir), ["model_version"])


@job
def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve per model version, with one point per distinct score."""
    return compute_precision_recall_curve(
        _read_labeled_scores(spark, data_dir), ["model_version"]
    )


@job
def operating_thresholds(
    spark: SparkSession,
    data_dir: str,
    recall_percents: Sequence[int] = (50, 70, 80, 90, 95),
) -> DataFrame:
    """Find the decision threshold that meets each target recall, per model version."""
    return find_thresholds_for_recall(
        _read_labeled_scores(spark, data_dir), ["model_version"], recall_percents
    )


@job
def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted risk, observed risk and cumulative readmissions per score decile."""
    return evaluation.compute_decile_lift(_read_labeled_scores(spark, data_dir))


@job
def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's recall, false positive rate and ROC-AUC by gender, race and ethnicity."""
    tables = read_tables(
        spark, data_dir, "readmission_predictions", "encounters", "patients"
    )
    return evaluation.compute_subgroup_metrics(*tables)


@job
def bootstrap_roc_auc(
    spark: SparkSession, data_dir: str, resamples: int = 401, confidence: float = 0.95
) -> DataFrame:
    """Compute ROC-AUC per model version with a patient-level bootstrap confidence interval."""
    return evaluation.compute_roc_auc_intervals(
        _read_labeled_scores(spark, data_dir), resamples, confidence
    )


@job
def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well two versions rank their shared encounters, with a 95% confidence interval."""
    tables = read_tables(spark, data_dir, "readmission_predictions", "encounters")
    return evaluation.version_differences(*tables)


@job
def calibration_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration errors per model version to show whether its scores need calibrating."""
    return evaluation.compute_calibration_errors(_read_labeled_scores(spark, data_dir))


@job
def calibrate_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate stored scores to observed probabilities, since class weights inflate raw scores."""
    return evaluation.calibrate_scores(_read_labeled_scores(spark, data_dir))


@job
def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year score drift per model version to show whether it needs retraining."""
    return evaluation.compute_yearly_drift(
        read_table(spark, data_dir, "readmission_predictions")
    )


def _read_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, "readmission_predictions", "encounters")
    return evaluation.get_labeled_scores(*tables)
