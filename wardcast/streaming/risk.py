"""Streaming risk scoring, plus alerts and trends derived from incoming predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.clinical.cohort import STAY_COLUMNS, acute
from wardcast.clinical.matrix import DATED_COLUMNS
from wardcast.clinical.risk import (
    HIGH_RISK,
    PREDICTION_ORDER,
    SCORE,
    STAY_DETAIL_COLUMNS,
    filter_high_risk,
    filter_valid_predictions,
    with_stay_and_patient_details,
)
from wardcast.ml.registry import predictions
from wardcast.operators.keyed import get_first_per_key
from wardcast.plans.records import PATIENTS, PatientRecords
from wardcast.plans.scoring import load_or_train_model
from wardcast.sources.lookups import LookupTable
from wardcast.sources.scratch import materialize
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.runner import Pace, for_each_batch, merge_into, run_stream

LIVE_PREDICTIONS = "live_predictions"

_TIMELINES = LookupTable(
    "encounters", "patient_id", lambda df: acute(df).select(*STAY_COLUMNS)
)
_STAYS = LookupTable(
    "encounters", "encounter_id", lambda df: df.select(*STAY_DETAIL_COLUMNS)
)

_PREDICTIONS_SCHEMA = (
    "encounter_id string, patient_id string, discharge_date timestamp, "
    "predicted_readmission_class int, readmission_risk_score double, model_version string"
)
_ALERTS_SCHEMA = (
    "encounter_id string, prediction_id long, patient_id string, readmission_risk_score double, "
    "scored_at timestamp, organization string, encounterclass string, county string"
)


@job
def stream_score_discharges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming discharges with the saved tree model and append the predictions.

    Each batch builds features for its patients from the tables as of processing time. Encounters
    without a feature matrix row are skipped.
    """
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    model = load_or_train_model(spark, data_dir, output_dir)
    predictions_table = output.table(LIVE_PREDICTIONS, _PREDICTIONS_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        patient_ids = materialize(
            batch_df.select("patient_id").distinct(), "arriving-patients"
        )
        stays = _TIMELINES.up_to_date(source, output, LIVE_PREDICTIONS).near(
            patient_ids
        )
        records = PatientRecords(source, output, LIVE_PREDICTIONS)
        features = records.matrix_of(patient_ids, stays, DATED_COLUMNS)
        predictions_table.append(
            predictions(model, features.join(batch_df, "encounter_id", "semi")),
            batch_id,
        )

    stays = acute(source.stream("encounters", pace.max_files_per_batch))
    discharges = stays.dropna(subset=["patient_id", "stop_time"]).select(
        "encounter_id", "patient_id"
    )
    run_stream(LIVE_PREDICTIONS, for_each_batch(discharges, score_batch), output, pace)
    return predictions_table.read()


@job
def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain one alert per encounter, from its earliest prediction scoring 0.80 or higher."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    high_risk = filter_high_risk(
        filter_valid_predictions(_read_prediction_stream(spark, data_dir, pace))
    )
    earliest_predictions = get_first_per_key(
        high_risk.select(
            "encounter_id", "prediction_id", "patient_id", SCORE, "scored_at"
        ),
        ["encounter_id"],
        PREDICTION_ORDER,
    )
    alerts = output.table("high_risk_alerts", _ALERTS_SCHEMA)

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        encounters, patients = (
            lookup.up_to_date(source, output, "high_risk_alerts").near(batch_df)
            for lookup in (_STAYS, PATIENTS)
        )
        # Filter to the batch's keys first to avoid shuffling whole buckets for a small batch.
        batch_stays = encounters.join(batch_df, "encounter_id", "semi")
        batch_patients = patients.join(
            batch_df.select("patient_id").distinct(), "patient_id", "semi"
        )
        enriched = with_stay_and_patient_details(batch_df, batch_stays, batch_patients)
        alert_updates = enriched.select(
            *batch_df.columns, "organization", "encounterclass", "county"
        )
        alerts.merge(alert_updates, ["encounter_id"])

    writer = for_each_batch(earliest_predictions, upsert_alerts)
    run_stream("high_risk_alerts", writer, output, pace)
    return alerts.read()


@job
def stream_rolling_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate risk by model version over 28-day sliding discharge windows starting on Mondays."""
    output = Warehouse.for_output(spark, output_dir)
    # Windows align to the Unix epoch, a Thursday; a four-day offset makes them start on Mondays.
    window = F.window("discharge_date", "28 days", "7 days", startTime="4 days")
    window_stats = (
        _read_prediction_stream(spark, data_dir, pace)
        .dropna(subset=["discharge_date", SCORE])
        .groupBy("model_version", window["start"].alias("period_start"))
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_if(F.col(SCORE) >= HIGH_RISK).alias("high_risk_rows"),
            F.avg(SCORE).alias("avg_risk_score"),
        )
    )
    trend_table = output.table("rolling_risk", window_stats.schema)
    writer = merge_into(window_stats, trend_table, ["model_version", "period_start"])
    run_stream("rolling_risk", writer, output, pace)
    return trend_table.read()


def _read_prediction_stream(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    return Warehouse(spark, data_dir).stream(
        "readmission_predictions", pace.max_files_per_batch
    )
