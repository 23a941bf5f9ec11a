"""Reports and worklists built from stored predictions.

Thresholds always apply to the unrounded score; rounding is only for display. Predictions are not
deduplicated unless a function says otherwise, so an encounter scored twice is counted twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.numbers import flag, round_aggregate
from wardcast.functions.times import utc_date
from wardcast.operators.joins import SkewedKeys
from wardcast.operators.keyed import get_last_per_key

# Inclusive score thresholds for flagging a discharge as high risk and predicting a readmission.
HIGH_RISK = 0.80
DECISION_THRESHOLD = 0.50

SCORE = "readmission_risk_score"
PREDICTED_CLASS = "predicted_readmission_class"
PREDICTION_ORDER = ("scored_at", "prediction_id")
STAY_DETAIL_COLUMNS = ("encounter_id", "organization", "encounterclass", "reasoncode")

_DISPLAY_DECIMALS = 4


def predicted_class(score_column: str) -> Column:
    """Return 1 if ``score_column`` is at or above the decision threshold, otherwise 0."""
    return flag(F.col(score_column) >= DECISION_THRESHOLD)


def filter_high_risk(predictions: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    """Return predictions with a score at or above the threshold."""
    return predictions.filter(F.col(SCORE) >= threshold)


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Drop predictions with a missing encounter id or score."""
    return predictions.dropna(subset=["encounter_id", SCORE])


def with_stay_and_patient_details(
    predictions: DataFrame, encounters: DataFrame, patients: DataFrame
) -> DataFrame:
    """Add stay details and patient demographics for care teams, with nulls where unmatched."""
    stay_details = encounters.select(*STAY_DETAIL_COLUMNS)
    demographics = patients.select("patient_id", "gender", "race", "county")
    skewed_keys = SkewedKeys.find(predictions, "encounter_id", "patient_id")
    with_stay = skewed_keys.join(
        predictions, stay_details, "encounter_id", "left", ["prediction_id"]
    )
    return skewed_keys.join(
        with_stay, demographics, "patient_id", "left", ["prediction_id"]
    )


def high_risk_roster(
    predictions: DataFrame,
    encounters: DataFrame,
    patients: DataFrame,
    threshold: float = HIGH_RISK,
) -> DataFrame:
    """Return high-risk predictions with details, by descending score and then discharge date."""
    return (
        with_stay_and_patient_details(
            filter_high_risk(predictions, threshold), encounters, patients
        )
        .orderBy(F.desc(SCORE), F.desc("discharge_date"), "prediction_id")
        .select(
            "encounter_id",
            "patient_id",
            "discharge_date",
            PREDICTED_CLASS,
            F.round(SCORE, _DISPLAY_DECIMALS).alias(SCORE),
            "model_version",
            "encounterclass",
            "reasoncode",
            "gender",
            "race",
            "county",
        )
    )


def risk_buckets(
    predictions: DataFrame,
    high_threshold: float = HIGH_RISK,
    medium_threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return the count and mean score per risk bucket. Null scores count as low risk."""
    bucket = (
        F.when(F.col(SCORE) >= high_threshold, "High Risk")
        .when(F.col(SCORE) >= medium_threshold, "Medium Risk")
        .otherwise("Low Risk")
    )
    return (
        _summarise_totals(
            _aggregate_totals(predictions, bucket.alias("risk_bucket")), "risk_bucket"
        )
        .select(
            "risk_bucket",
            F.col("total_encounters").alias("encounter_count"),
            "avg_risk_score",
        )
        .orderBy(F.desc("avg_risk_score"))
    )


def compute_monthly_trend(predictions: DataFrame) -> DataFrame:
    """Summarise risk by UTC discharge month, oldest first."""
    month = F.trunc(utc_date("discharge_date"), "month").alias("discharge_month")
    monthly_totals = _aggregate_totals(
        predictions.filter(F.isnotnull("discharge_date")), month
    )
    return (
        _summarise_totals(monthly_totals, "discharge_month")
        .withColumn("discharge_month", F.date_format("discharge_month", "yyyy-MM"))
        .drop("predicted_readmissions")
        .orderBy("discharge_month")
    )


def risk_by_encounter_class(predictions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Summarise risk and predicted readmissions by encounter class, highest risk first."""
    return _summarise_by_attribute(
        predictions, "encounter_id", encounters, "encounterclass"
    )


def risk_by_reason(
    predictions: DataFrame, encounters: DataFrame, min_predictions: int = 10
) -> DataFrame:
    """Summarise risk for reason codes with at least ``min_predictions``, highest risk first."""
    with_reason = encounters.filter(F.isnotnull("reasoncode"))
    return (
        _summarise_by_attribute(predictions, "encounter_id", with_reason, "reasoncode")
        .filter(F.col("total_encounters") >= min_predictions)
        .drop("predicted_readmissions")
    )


def risk_by_county(predictions: DataFrame, patients: DataFrame) -> DataFrame:
    """Summarise risk by patient county, highest risk first."""
    return _summarise_by_attribute(predictions, "patient_id", patients, "county").drop(
        "predicted_readmissions"
    )


def follow_up_worklist(
    predictions: DataFrame,
    encounters: DataFrame,
    patients: DataFrame,
    max_per_hospital: int = 20,
) -> DataFrame:
    """Return the highest-risk living patients for each hospital.

    Patients are ranked by the latest prediction for their most recent scored discharge.
    """
    latest_predictions = get_last_per_key(
        filter_valid_predictions(predictions).select(
            "encounter_id", SCORE, *PREDICTION_ORDER
        ),
        ["encounter_id"],
        PREDICTION_ORDER,
    )
    discharges = encounters.dropna(subset=["patient_id", "stop_time"]).select(
        "encounter_id",
        "patient_id",
        "organization",
        F.col("stop_time").alias("discharge_date"),
    )
    latest_discharges = get_last_per_key(
        discharges.join(
            latest_predictions.select("encounter_id", SCORE), "encounter_id"
        ),
        ["patient_id"],
        ["discharge_date", "encounter_id"],
    )
    living_patients = patients.filter(F.isnull("deathdate")).select("patient_id")
    # Spark pushes the rank limit below the shuffle, so even a large hospital contributes
    # only a few rows per task to its window partition.
    risk_window = Window.partitionBy("organization").orderBy(
        F.desc(SCORE), "patient_id"
    )
    return (
        latest_discharges.filter(F.isnotnull("organization"))
        .join(living_patients, "patient_id")
        .withColumn("list_rank", F.row_number().over(risk_window))
        .filter(F.col("list_rank") <= max_per_hospital)
        .select(
            "organization",
            "list_rank",
            "patient_id",
            "encounter_id",
            "discharge_date",
            SCORE,
        )
    )


def _aggregate_totals(predictions: DataFrame, group_column: Column | str) -> DataFrame:
    return predictions.groupBy(group_column).agg(
        F.count("*").alias("predictions"),
        F.count(SCORE).alias("scores"),
        F.sum(SCORE).alias("score_sum"),
        F.count(PREDICTED_CLASS).alias("classes"),
        F.sum(PREDICTED_CLASS).alias("class_sum"),
    )


def _summarise_totals(totals: DataFrame, group_column: str) -> DataFrame:
    def compute_rounded_mean(sum_column: str, count_column: str) -> Column:
        return round_aggregate(
            F.try_divide(sum_column, count_column), _DISPLAY_DECIMALS
        )

    return totals.select(
        group_column,
        F.col("predictions").alias("total_encounters"),
        compute_rounded_mean("score_sum", "scores").alias("avg_risk_score"),
        F.col("class_sum").alias("predicted_readmissions"),
        compute_rounded_mean("class_sum", "classes").alias("predicted_readmit_rate"),
    )


def _summarise_by_attribute(
    predictions: DataFrame, join_key: str, dimension: DataFrame, attribute: str
) -> DataFrame:
    """Summarise risk by an attribute of the patient or encounter dimension.

    Predictions are pre-aggregated by join key, so a skewed key contributes one row to the join.
    """
    totals_by_key = _aggregate_totals(predictions, join_key)
    sum_exprs = [
        F.sum(name).alias(name) for name in totals_by_key.columns if name != join_key
    ]
    totals = (
        totals_by_key.join(dimension.select(join_key, attribute), join_key)
        .groupBy(attribute)
        .agg(*sum_exprs)
    )
    return _summarise_totals(totals, attribute).orderBy(F.desc("avg_risk_score"))
