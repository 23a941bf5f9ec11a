"""Evaluate stored predictions against observed readmissions, per model version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.clinical.cohort import LABEL, readmission_base
from wardcast.clinical.risk import (
    DECISION_THRESHOLD,
    PREDICTED_CLASS,
    PREDICTION_ORDER,
    SCORE,
    filter_valid_predictions,
)
from wardcast.functions.times import utc_year
from wardcast.ml.splits import SEED
from wardcast.operators.bootstrap import bootstrap_roc_auc_interval
from wardcast.operators.isotonic import with_isotonic_fit
from wardcast.operators.joins import SkewedKeys, salted_join
from wardcast.operators.keyed import get_last_per_key
from wardcast.operators.ordered import group_sum, count_before, with_window_measures
from wardcast.operators.ranking import (
    MAX_BINS,
    bin_scores,
    compute_ranking_metrics,
    with_placement_value,
)
from wardcast.sources.scratch import materialize

SUBGROUP_ATTRIBUTES = ("gender", "race", "ethnicity")

_Z_SCORE_95 = 1.96
_SCORE_BINS = 10
_DRIFT_SMOOTHING = 0.5


def with_true_label(predictions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return the predictions for completed acute stays, joined to their ground-truth ``label``."""
    labels_df = readmission_base(encounters).select(
        "encounter_id", F.col(LABEL).alias("label")
    )
    return salted_join(
        predictions, labels_df, "encounter_id", "inner", spread_by=["prediction_id"]
    )


def get_labeled_scores(predictions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return a ``score`` and ``label`` per scored prediction, as input to the metrics below."""
    return with_true_label(predictions.filter(F.isnotnull(SCORE)), encounters).select(
        F.col("prediction_id").alias("row_id"),
        "model_version",
        "patient_id",
        F.col(SCORE).alias("score"),
        "label",
    )


def compute_confusion_summary(
    predictions: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Return the confusion matrix counts for the stored predicted classes as a single row."""
    actual = F.col("label") == 1
    predicted = F.col(PREDICTED_CLASS) == 1
    return with_true_label(
        predictions.filter(F.isnotnull(PREDICTED_CLASS)), encounters
    ).agg(
        F.count("*").alias("total_records"),
        F.count_if(actual).alias("actual_positives"),
        F.count_if(predicted).alias("predicted_positives"),
        F.count_if(predicted & actual).alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
    )


def compute_version_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute exact ROC-AUC, recall and PR-AUC; all are null for a version with only one class."""
    return compute_ranking_metrics(
        scored_df, ["model_version"], DECISION_THRESHOLD
    ).select(
        "model_version",
        "scored_rows",
        "positives",
        "roc_auc",
        F.when(F.isnotnull("roc_auc"), F.col("recall")).alias("recall"),
        "pr_auc",
    )


def compute_approx_version_metrics(scored_df: DataFrame) -> DataFrame:
    """Approximate ROC-AUC within 0.001 and PR-AUC within 0.02 with a fixed bin count per version."""
    binned_df = bin_scores(materialize(scored_df, "scored"), "model_version")
    metrics_df = compute_ranking_metrics(
        binned_df, ["model_version"], threshold=0, most_scores=MAX_BINS
    )
    return metrics_df.select(
        "model_version", "scored_rows", "positives", "roc_auc", "pr_auc"
    )


def compute_subgroup_metrics(
    predictions: DataFrame,
    encounters: DataFrame,
    patients: DataFrame,
    attributes: Sequence[str] = SUBGROUP_ATTRIBUTES,
) -> DataFrame:
    """Compute recall, false-positive rate and ROC-AUC for each value of each patient attribute."""
    group_keys = ["model_version", "attribute", "subgroup"]
    enriched_df = SkewedKeys.find(predictions, "patient_id").join(
        get_labeled_scores(predictions, encounters),
        patients,
        "patient_id",
        "inner",
        ["row_id"],
    )
    unpivoted_df = enriched_df.unpivot(
        ["model_version", "score", "label"], list(attributes), "attribute", "subgroup"
    )
    return compute_ranking_metrics(unpivoted_df, group_keys, DECISION_THRESHOLD).select(
        *group_keys,
        "scored_rows",
        "positives",
        "recall",
        "false_positive_rate",
        "roc_auc",
    )


def compute_roc_auc_intervals(
    scored_df: DataFrame, n_resamples: int, confidence: float
) -> DataFrame:
    """Compute ROC-AUC with a bootstrap CI, resampling patients since their stays are correlated."""
    return bootstrap_roc_auc_interval(
        materialize(scored_df, "scored"),
        "model_version",
        "patient_id",
        n_resamples,
        confidence,
        SEED,
    )


def version_differences(predictions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compare the ROC-AUCs of each version pair on their shared encounters, using DeLong's test.

    Uses each version's latest score per encounter. The standard error of the difference is null
    unless there are at least two encounters in each class.
    """
    latest_df = get_last_per_key(
        filter_valid_predictions(predictions),
        ["model_version", "encounter_id"],
        PREDICTION_ORDER,
    )
    columns = ("encounter_id", "label", "model_version", SCORE)
    scored_df = materialize(
        with_true_label(latest_df, encounters).select(*columns), "latest-scores"
    )
    left_df, right_df = (
        scored_df.toDF("row_id", "label", f"version_{s}", f"score_{s}") for s in "ab"
    )
    paired_df = left_df.join(right_df, ["row_id", "label"]).filter(
        "version_a < version_b"
    )
    pair_keys = ["version_a", "version_b"]
    for side in "ab":
        paired_df = with_placement_value(
            materialize(paired_df, "shared"), pair_keys, f"score_{side}", f"by_{side}"
        )

    placement_diff = F.col("by_b") - F.col("by_a")
    label = F.col("label")
    variances = [
        F.try_divide(
            F.var_samp(F.when(label == value, placement_diff)),
            F.count_if(label == value),
        )
        for value in (0, 1)
    ]
    standard_error = F.sqrt(sum(variances))
    return paired_df.groupBy(*pair_keys).agg(
        F.count("*").alias("shared_encounters"),
        F.count_if(label == 1).alias("positives"),
        F.avg("by_a").alias("roc_auc_a"),
        F.avg("by_b").alias("roc_auc_b"),
        F.avg(placement_diff).alias("auc_difference"),
        standard_error.alias("standard_error"),
        (F.avg(placement_diff) - _Z_SCORE_95 * standard_error).alias("lower_bound"),
        (F.avg(placement_diff) + _Z_SCORE_95 * standard_error).alias("upper_bound"),
    )


def calibrate_scores(scored_df: DataFrame) -> DataFrame:
    """Calibrate each prediction's score to the observed readmission rate by isotonic regression."""
    return with_isotonic_fit(
        scored_df.drop("patient_id"), "model_version", "calibrated_risk"
    ).select(
        F.col("row_id").alias("prediction_id"),
        "model_version",
        F.col("score").alias(SCORE),
        "calibrated_risk",
    )


def compute_calibration_errors(scored_df: DataFrame) -> DataFrame:
    """Compute the Brier score, and the expected calibration error (ECE) over ten score bins."""
    bins_df = scored_df.groupBy("model_version", _score_bin("score")).agg(
        F.count("*").alias("rows"),
        F.sum("score").alias("predicted"),
        F.sum("label").alias("observed"),
        F.sum((F.col("score") - F.col("label")) ** 2).alias("squared_error"),
    )
    row_count = F.sum("rows")
    return bins_df.groupBy("model_version").agg(
        row_count.alias("scored_rows"),
        (F.sum("predicted") / row_count).alias("avg_risk_score"),
        (F.sum("observed") / row_count).alias("observed_rate"),
        (F.sum("squared_error") / row_count).alias("brier_score"),
        (F.sum(F.abs(F.col("predicted") - F.col("observed"))) / row_count).alias(
            "calibration_error"
        ),
    )


def compute_decile_lift(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed risk per version and decile; decile 1 is the highest risk."""
    ranked_df = with_window_measures(
        scored_df.drop("patient_id").withColumn("descending", -F.col("score")),
        ["model_version"],
        ["descending", "row_id"],
        before=count_before(),
        size=group_sum(F.lit(1)),
    )
    decile = F.expr("1 + 10 * before div size").cast("int").alias("decile")
    deciles_df = ranked_df.groupBy("model_version", decile).agg(
        F.count("*").alias("scored_rows"),
        F.sum("label").alias("readmissions"),
        F.avg("score").alias("avg_risk_score"),
        F.avg("label").alias("observed_rate"),
    )
    version_window = Window.partitionBy("model_version")
    total_readmissions = F.sum("readmissions").over(version_window)
    base_rate = total_readmissions / F.sum("scored_rows").over(version_window)
    cumulative_readmissions = F.sum("readmissions").over(
        version_window.orderBy("decile")
    )
    return deciles_df.withColumns(
        {
            "lift": F.try_divide("observed_rate", base_rate),
            "captured_share": F.try_divide(cumulative_readmissions, total_readmissions),
        }
    )


def compute_yearly_drift(predictions: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of scores between consecutive calendar years."""
    score_bin = _score_bin(SCORE)
    smoothed_total = F.count("*") + _SCORE_BINS * _DRIFT_SMOOTHING
    bin_proportions = [
        (F.count_if(score_bin == bin_idx) + _DRIFT_SMOOTHING) / smoothed_total
        for bin_idx in range(_SCORE_BINS)
    ]
    yearly_df = (
        predictions.dropna(subset=[SCORE, "discharge_date"])
        .groupBy("model_version", utc_year("discharge_date").alias("discharge_year"))
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg(SCORE).alias("avg_risk_score"),
            F.array(*bin_proportions).alias("shares"),
        )
    )
    prev_year_window = (
        Window.partitionBy("model_version")
        .orderBy("discharge_year")
        .rangeBetween(-1, -1)
    )
    psi_terms = F.zip_with(
        "shares", "earlier", lambda curr, prev: (curr - prev) * F.log(curr / prev)
    )
    return (
        yearly_df.withColumn("earlier", F.first("shares").over(prev_year_window))
        .withColumn(
            "stability_index",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x),
        )
        .drop("shares", "earlier")
    )


def _score_bin(score_col: str) -> Column:
    return F.least(F.floor(F.col(score_col) * _SCORE_BINS), F.lit(_SCORE_BINS - 1))
