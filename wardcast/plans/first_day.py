"""Readmission risk scoring from a stay's first-day data, to allow intervention before discharge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.clinical import diagnoses, vitals
from wardcast.clinical.cohort import LABEL, acute, with_readmission
from wardcast.clinical.matrix import with_demographics
from wardcast.functions.times import utc_date
from wardcast.ml.features import CATEGORICAL_FEATURES, FIRST_DAY_NUMERIC_FEATURES
from wardcast.ml.models import BOOSTED_TREES, Boosting, TrainingSet
from wardcast.ml.registry import ModelRegistry
from wardcast.ml.splits import filter_by_fold, with_bucket, with_fold
from wardcast.ml.validation import holdout_metrics
from wardcast.sources.scratch import materialize
from wardcast.sources.warehouse import Warehouse


@job
def score_before_discharge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train boosted trees on first-day features and score all acute stays, including open ones.

    The model and its ``metrics.json`` are saved in a separate registry, ``first_day_models``.
    """
    features = build_first_day_features(Warehouse(spark, data_dir))
    stays = materialize(with_bucket(features), "first-day")
    completed_stays = with_fold(stays.filter(F.isnotnull(LABEL)))
    training_set = TrainingSet.prepare(
        filter_by_fold(completed_stays, "train"), FIRST_DAY_NUMERIC_FEATURES
    )
    models = {BOOSTED_TREES: training_set.fit_boosted_trees(boosting)}
    test_df = filter_by_fold(completed_stays, "test")
    registry = ModelRegistry(
        Warehouse.for_output(spark, output_dir).home, "first_day_models"
    )
    registry.replace(models, holdout_metrics(models, test_df, test_df.count()))

    open_stays = stays.filter(F.isnull(LABEL)).select(
        *features.columns, F.lit("open").alias("fold")
    )
    output_features = (
        "age",
        "prior_visits",
        "active_conditions",
        "avg_systolic_bp",
        "max_bmi",
    )
    scored_stays = models[BOOSTED_TREES].score(completed_stays.unionByName(open_stays))
    return scored_stays.select(
        "encounter_id", "patient_id", "fold", LABEL, *output_features, "risk_score"
    )


def build_first_day_features(source: Warehouse) -> DataFrame:
    """Build features as of hour 24 for known patients' acute stays. Open stays get a null label."""
    stays = acute(source.read("encounters"))
    conditions = source.read("conditions")
    stays_with_burden = with_readmission(
        stays, diagnoses.burden_changes(conditions), **diagnoses.burden_measures()
    )
    vital_readings = vitals.extract_vital_readings(
        source.read("observations")
    ).withColumn("day", utc_date("observed_at"))
    return (
        with_demographics(
            diagnoses.with_disease_flags(stays_with_burden),
            source.read("patients"),
            stays,
        )
        .join(vitals.first_day_vitals(stays, vital_readings), "encounter_id", "left")
        .withColumnRenamed("active_conditions_count", "active_conditions")
        .withColumn(LABEL, F.when(F.isnotnull("stop_time"), F.col(LABEL)))
        .select(
            "encounter_id",
            "patient_id",
            LABEL,
            *FIRST_DAY_NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES
        )
    )
