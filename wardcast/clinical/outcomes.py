"""Observed readmissions by reason, hospital, payer, comorbidity and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.clinical.cohort import (
    LABEL,
    acute,
    with_timeline_measures,
    discharges,
    is_readmission,
    readmission_base,
    with_readmission,
)
from wardcast.clinical.diagnoses import CHRONIC_DISEASES
from wardcast.clinical.matrix import build_discharge_cohort
from wardcast.functions.numbers import round_aggregate
from wardcast.functions.times import days_between, utc_midnight, utc_year
from wardcast.operators.ordered import next_value, previous_value


def readmission_rate_per_reason(
    encounters: DataFrame, stay_count_threshold: int = 5
) -> DataFrame:
    """Return the readmission percentage per reason code, highest first.

    Only codes with more than ``stay_count_threshold`` stays are included. Stays with a null code
    are dropped after labelling because they can still be readmissions of an earlier stay.
    """
    return (
        with_readmission(acute(encounters))
        .filter(F.isnotnull("reasoncode"))
        .groupBy("reasoncode")
        .agg(
            F.count("*").alias("total_discharges"),
            F.sum(LABEL).alias("total_readmissions"),
            round_aggregate(100 * F.sum(LABEL) / F.count("*"), 2).alias(
                "readmission_rate_pct"
            ),
        )
        .filter(F.col("total_discharges") > stay_count_threshold)
        .orderBy(F.desc("readmission_rate_pct"))
    )


def readmission_rate_per_group(
    labelled_stays: DataFrame, group_column: str
) -> DataFrame:
    """Return the discharge count, readmission count and readmission rate by ``group_column``."""
    return labelled_stays.groupBy(group_column).agg(
        F.count("*").alias("discharges"),
        F.sum(LABEL).alias("readmissions"),
        F.avg(LABEL).alias("readmission_rate"),
    )


def readmission_rate_per_medication(
    encounters: DataFrame, medications: DataFrame, stay_count_threshold: int = 5
) -> DataFrame:
    """Return the readmission rate per drug with more than ``stay_count_threshold`` discharges."""
    prescriptions = medications.select("encounter_id", "code").dropna().distinct()
    return (
        readmission_rate_per_group(
            readmission_base(encounters).join(prescriptions, "encounter_id"), "code"
        )
        .filter(F.col("discharges") > stay_count_threshold)
        .orderBy(F.desc("readmission_rate"))
    )


def readmission_rate_per_organization(encounters: DataFrame) -> DataFrame:
    """Return observed, expected and cross-hospital readmissions per hospital.

    A discharge's expected risk is the rate across all hospitals for its class and reason code.
    """
    cohort = discharges(
        with_readmission(
            acute(encounters), next_organization=next_value("organization")
        )
    )
    is_readmitted_elsewhere = (F.col(LABEL) == 1) & (
        F.col("next_organization") != F.col("organization")
    )
    stratum_counts = cohort.groupBy("organization", "encounterclass", "reasoncode").agg(
        F.count("*").alias("discharges"),
        F.sum(LABEL).alias("readmissions"),
        F.count_if(is_readmitted_elsewhere).alias("readmitted_elsewhere"),
    )
    # After aggregation, each window partition has at most one row per hospital.
    stratum_window = Window.partitionBy("encounterclass", "reasoncode")
    expected_rate = F.sum("readmissions").over(stratum_window) / F.sum(
        "discharges"
    ).over(stratum_window)
    sum_columns = (
        "discharges",
        "readmissions",
        "readmitted_elsewhere",
        "expected_readmissions",
    )
    return (
        stratum_counts.withColumn(
            "expected_readmissions", F.col("discharges") * expected_rate
        )
        .groupBy("organization")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .withColumn(
            "observed_to_expected",
            F.try_divide("readmissions", "expected_readmissions"),
        )
    )


def readmission_cost_per_payer(encounters: DataFrame) -> DataFrame:
    """Return the count and cost of readmissions by payer and admission year."""
    return (
        with_timeline_measures(
            acute(encounters), previous_stop=previous_value("stop_time")
        )
        .filter(is_readmission("previous_stop", "start_time"))
        .groupBy("payer", utc_year("start_time").alias("admission_year"))
        .agg(
            F.count("*").alias("readmissions"),
            round_aggregate(F.sum("total_claim_cost"), 2).alias("total_cost"),
            round_aggregate(F.sum("payer_coverage"), 2).alias("covered_cost"),
        )
    )


def readmission_rate_per_comorbidity(matrix: DataFrame) -> DataFrame:
    """Aggregate outcomes for each combination of chronic diseases; null flags mark subtotals."""
    # The cube expands each row eightfold, so pre-aggregate by patient and disease flags.
    patient_totals = matrix.groupBy("patient_id", *CHRONIC_DISEASES).agg(
        F.count("*").alias("stays"),
        F.sum(LABEL).alias("readmissions"),
        F.count("length_of_stay").alias("timed_stays"),
        F.sum("length_of_stay").alias("days"),
        F.sum("unique_medications_prescribed").alias("medications"),
    )
    stay_count = F.sum("stays")
    return patient_totals.cube(*CHRONIC_DISEASES).agg(
        stay_count.alias("discharges"),
        F.count_distinct("patient_id").alias("patient_count"),
        (F.sum("readmissions") / stay_count).alias("readmission_rate"),
        F.try_divide(F.sum("days"), F.sum("timed_stays")).alias("avg_length_of_stay"),
        (F.sum("medications") / stay_count).alias("avg_medications"),
    )


def time_to_readmission(
    encounters: DataFrame, patients: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Estimate Kaplan-Meier readmission-free survival by encounter class and day since discharge.

    Discharges with no readmission are censored at the earlier of death and the end of the data.
    """
    end_of_data = encounters.select(
        F.max(F.greatest("start_time", "stop_time"))
    ).scalar()
    follow_up_days = days_between(
        "stop_time", F.least(end_of_data, utc_midnight("deathdate"))
    )
    exit_day = F.coalesce("days_to_readmission", follow_up_days.cast("int"))
    day_column = "days_since_discharge"
    exit_counts = (
        build_discharge_cohort(encounters, patients)
        .withColumn(
            day_column, F.least(F.greatest(exit_day, F.lit(0)), F.lit(horizon_days + 1))
        )
        .groupBy("encounterclass", day_column)
        .agg(
            F.count("*").alias("left"), F.count("next_admission_date").alias("returned")
        )
    )

    # Each class is now bounded to one entry per day of the horizon, plus an overflow bucket.
    exits_by_day = F.map_from_entries(
        F.collect_list(F.struct(day_column, F.struct("left", "returned")))
    )
    daily_counts = (
        exit_counts.groupBy("encounterclass")
        .agg(exits_by_day.alias("exits"))
        .withColumn(
            day_column, F.explode(F.sequence(F.lit(0), F.lit(horizon_days + 1)))
        )
        .withColumn("exits", F.try_element_at("exits", F.col(day_column)))
        .select("encounterclass", day_column, "exits.*")
        .fillna(0, ["left", "returned"])
    )
    class_window = Window.partitionBy("encounterclass").orderBy(day_column)
    at_risk_window = class_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    conditional_survival = 1 - F.coalesce(
        F.try_divide("returned", "at_risk"), F.lit(0.0)
    )
    return (
        daily_counts.withColumn("at_risk", F.sum("left").over(at_risk_window))
        .withColumn(
            "share_not_returned", F.product(conditional_survival).over(class_window)
        )
        .filter(F.col(day_column) <= horizon_days)
        .select(
            "encounterclass", day_column, "at_risk", "returned", "share_not_returned"
        )
    )
