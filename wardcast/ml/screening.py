"""Per-feature diagnostics: univariate AUC, drift and odds ratios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.clinical.cohort import LABEL
from wardcast.functions.times import utc_year
from wardcast.ml.features import NUMERIC_FEATURES
from wardcast.ml.models import RiskModel
from wardcast.operators.ranking import compute_ranking_metrics
from wardcast.session import create_small_dataframe

_MEAN_DIGITS = 9


def compute_univariate_auc(matrix: DataFrame) -> DataFrame:
    """Compute the univariate ROC-AUC of each numeric feature, ignoring missing values.

    An AUC near 0.5 means the feature has no signal on its own; near 0 or 1 suggests label leakage.
    """
    # Round so that equal mean blood pressures tie regardless of floating-point summation order.
    rounded = matrix.withColumn(
        "avg_systolic_bp", F.round("avg_systolic_bp", _MEAN_DIGITS)
    )
    unpivoted = rounded.withColumnRenamed(LABEL, "label").unpivot(
        "label", list(NUMERIC_FEATURES), "feature", "score"
    )
    metrics = compute_ranking_metrics(unpivoted.dropna(), ["feature"], threshold=0)
    return metrics.select(
        "feature", F.col("scored_rows").alias("value_count"), "roc_auc"
    )


def compute_yearly_feature_drift(dated_matrix: DataFrame) -> DataFrame:
    """Compute each numeric feature's mean, null rate and mean shift per discharge year.

    ``mean_shift`` is measured in population standard deviations of the previous calendar year. It
    is null if that year has fewer than two distinct values.
    """
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            (1 - F.count(name) / F.count("*")).alias("missing_share"),
            F.avg(name).alias("mean_value"),
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias("deviation"),
        )
        for name in NUMERIC_FEATURES
    ]
    yearly_stats = (
        dated_matrix.groupBy(utc_year("discharge_date").alias("discharge_year"))
        .agg(F.array(*summaries).alias("features"))
        .select("discharge_year", F.inline("features"))
    )
    prev_year_window = (
        Window.partitionBy("feature").orderBy("discharge_year").rangeBetween(-1, -1)
    )
    mean_delta = F.col("mean_value") - F.first("mean_value").over(prev_year_window)
    return yearly_stats.select(
        "feature",
        "discharge_year",
        "value_count",
        "missing_share",
        "mean_value",
        F.try_divide(mean_delta, F.first("deviation").over(prev_year_window)).alias(
            "mean_shift"
        ),
    )


def compute_odds_ratios(baseline: RiskModel) -> DataFrame:
    """Compute the logistic model's odds ratios, per standard deviation or per category."""
    feature_positions = baseline.preprocessor.slots()
    weights = (
        []
        if baseline.classifier is None
        else baseline.classifier.coefficients.toArray()
    )
    coefficients = create_small_dataframe(
        feature_positions.sparkSession,
        list(enumerate(weights)),
        "position int, coefficient double",
    )
    return (
        feature_positions.join(coefficients, "position")
        .select(
            "feature",
            "category",
            "coefficient",
            F.exp("coefficient").alias("odds_ratio"),
        )
        .orderBy(F.desc("odds_ratio"))
    )
