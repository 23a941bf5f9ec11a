"""Exploratory analysis of utilisation, cost and individual candidate features."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.catalog import job
from wardcast.clinical import (
    cohort,
    continuity,
    diagnoses,
    prescriptions,
    utilization,
    vitals,
)
from wardcast.sources.warehouse import read_table, read_tables


@job
def encounter_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter count and total claim cost per encounter class, by descending count."""
    return utilization.summarise_encounters_by_class(
        read_table(spark, data_dir, "encounters")
    )


@job
def high_cost_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-cost conditions among those with more than ten patients."""
    return diagnoses.high_cost_conditions(
        *read_tables(spark, data_dir, "conditions", "encounters")
    )


@job
def demographic_stratification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient count and mean lifetime expenses by race and gender."""
    return utilization.summarise_patients_by_demographics(
        read_table(spark, data_dir, "patients")
    )


@job
def high_utilizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with four or more acute visits, by descending visit count."""
    return utilization.high_utilizers(
        *read_tables(spark, data_dir, "patients", "encounters")
    )


@job
def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of acute care cost incurred by the top 1%, 5%, ... of patients by cost."""
    return utilization.compute_cost_concentration(
        read_table(spark, data_dir, "encounters")
    )


@job
def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily inpatient admissions, discharges and occupied beds per hospital."""
    return utilization.compute_bed_census(read_table(spark, data_dir, "encounters"))


@job
def age_at_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient's age at each encounter, in whole years."""
    return utilization.compute_ages_at_encounter(
        *read_tables(spark, data_dir, "encounters", "patients")
    )


@job
def next_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each acute or urgent-care encounter, find when the patient's next one started."""
    return cohort.find_next_admissions(read_table(spark, data_dir, "encounters"))


@job
def readmission_flag_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission flag for each acute encounter, open or completed."""
    return cohort.compute_readmission_flags(read_table(spark, data_dir, "encounters"))


@job
def prior_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patient's prior acute encounters at each acute encounter."""
    return cohort.prior_visits(read_table(spark, data_dir, "encounters"))


@job
def recent_acute_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patient's prior acute stays (1 and 12 months) and emergency visits (6 months)."""
    return continuity.compute_prior_utilization(
        read_table(spark, data_dir, "encounters")
    )


@job
def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each inpatient stay in days."""
    return utilization.compute_inpatient_length_of_stay(
        read_table(spark, data_dir, "encounters")
    )


@job
def active_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patient's active conditions at the start of each encounter of any class."""
    encounters, conditions = read_tables(spark, data_dir, "encounters", "conditions")
    burden_df = diagnoses.compute_burden_at_admission(encounters, conditions)
    return burden_df.select("encounter_id", "active_conditions_count")


@job
def chronic_flags_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime diabetes, hypertension and heart failure flags for each encounter."""
    return diagnoses.compute_lifetime_chronic_flags(
        *read_tables(spark, data_dir, "encounters", "conditions")
    )


@job
def avg_systolic_bp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean systolic blood pressure for each encounter with a reading."""
    encounters, observations = read_tables(
        spark, data_dir, "encounters", "observations"
    )
    return vitals.mean_systolic_pressure(encounters, observations)


@job
def discharge_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest body mass index of each encounter in which it was taken."""
    return vitals.max_bmi_by_encounter(
        *read_tables(spark, data_dir, "encounters", "observations")
    )


@job
def polypharmacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct medications prescribed at each encounter of any class."""
    encounters, medications = read_tables(spark, data_dir, "encounters", "medications")
    return prescriptions.count_medications_by_stay(encounters, medications)


@job
def approx_condition_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per diagnosis using sketches, by onset year and overall."""
    return diagnoses.estimate_patients_per_code(
        read_table(spark, data_dir, "conditions")
    )
