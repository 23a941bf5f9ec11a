"""The feature matrix: 19 features and the label for each discharge of a known patient."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.clinical.cohort import (
    LABEL,
    acute,
    discharges,
    readmission_base,
    with_readmission,
)
from wardcast.clinical.diagnoses import (
    burden_changes,
    burden_measures,
    with_disease_flags,
)
from wardcast.clinical.prescriptions import (
    count_medications_by_encounter,
    with_medication_count,
)
from wardcast.clinical.vitals import aggregate_vitals_by_encounter
from wardcast.functions.times import age_in_years
from wardcast.operators.joins import SkewedKeys, salted_join

# Features derived from conditions, observations and medications.
CARE_COLUMNS = (
    "active_conditions",
    "has_diabetes",
    "has_hypertension",
    "has_heart_failure",
    "avg_systolic_bp",
    "discharge_bmi",
    "unique_medications_prescribed",
)

MATRIX_COLUMNS = (
    "encounter_id",
    "patient_id",
    "gender",
    "race",
    "ethnicity",
    "county",
    "age",
    "encounterclass",
    "reasoncode",
    "length_of_stay",
    "prior_visits",
    "days_to_readmission",
    "total_claim_cost",
    *CARE_COLUMNS,
    "healthcare_expenses",
    "healthcare_coverage",
    LABEL,
)
# The discharge date is not a feature, but it is included in the prediction output.
DATED_COLUMNS = (*MATRIX_COLUMNS, "discharge_date")


@dataclass(frozen=True)
class CareSummaries:
    """Conditions, observations and medications, pre-aggregated to prevent join fan-out."""

    burden_changes: DataFrame
    vitals: DataFrame
    medication_counts: DataFrame

    @classmethod
    def of(
        cls, conditions: DataFrame, observations: DataFrame, medications: DataFrame
    ) -> CareSummaries:
        return cls(
            burden_changes(conditions),
            aggregate_vitals_by_encounter(observations),
            count_medications_by_encounter(medications),
        )

    def limited_to(self, stays: DataFrame) -> CareSummaries:
        """Filter the summaries to the patients and encounters in ``stays``.

        When ``stays`` is small, Spark pushes the semi joins below the aggregations.
        """
        return CareSummaries(
            self.burden_changes.join(
                stays.select("patient_id").distinct(), "patient_id", "semi"
            ),
            self.vitals.join(stays, "encounter_id", "semi"),
            self.medication_counts.join(stays, "encounter_id", "semi"),
        )


def feature_matrix(
    patients: DataFrame,
    encounters: DataFrame,
    care: CareSummaries,
    columns: Sequence[str] = MATRIX_COLUMNS,
) -> DataFrame:
    """Build the feature matrix. Condition burden and the label share a single timeline sort."""
    stays = acute(encounters)
    labelled_stays = with_readmission(stays, care.burden_changes, **burden_measures())
    cohort = with_demographics(
        discharges(with_disease_flags(labelled_stays)), patients, stays
    )
    return assemble_matrix(cohort, care.vitals, care.medication_counts, columns)


def filter_by_patients(stays: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Filter stays or feature matrix rows to the given ``patient_ids``."""
    return salted_join(
        stays, patient_ids, "patient_id", "semi", spread_by=["encounter_id"]
    )


def assemble_matrix(
    cohort: DataFrame,
    vitals: DataFrame,
    medication_counts: DataFrame,
    columns: Sequence[str] = MATRIX_COLUMNS,
) -> DataFrame:
    """Join vitals and medication counts to the cohort and select the output columns.

    ``cohort`` must already include the label, condition burden and demographics.
    """
    with_vitals = cohort.join(vitals, "encounter_id", "left")
    renames = {
        "active_conditions_count": "active_conditions",
        "stop_time": "discharge_date",
    }
    features = with_medication_count(with_vitals, medication_counts)
    return features.withColumnsRenamed(renames).select(*columns)


def with_demographics(
    cohort: DataFrame, patients: DataFrame, stays: DataFrame
) -> DataFrame:
    """Add patient columns and age at admission, dropping stays with no matching patient.

    Skewed patient ids are detected in the cohort's source ``stays``, which are cheaper to scan.
    """
    skewed_keys = SkewedKeys.find(stays, "patient_id")
    joined = skewed_keys.join(
        cohort, patients, "patient_id", "inner", spread_by=["encounter_id"]
    )
    return joined.withColumn("age", age_in_years("birthdate", "start_time"))


def build_discharge_cohort(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Build the cohort with demographics: the feature matrix rows without the care columns."""
    return with_demographics(readmission_base(encounters), patients, acute(encounters))


def with_discharge_date(matrix: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add each stay's ``discharge_date`` to a stored feature matrix."""
    dates = acute(encounters).select(
        "encounter_id", F.col("stop_time").alias("discharge_date")
    )
    return matrix.join(dates, "encounter_id")


def label_distribution(matrix: DataFrame) -> DataFrame:
    """Count feature matrix rows by label."""
    return matrix.groupBy(LABEL).agg(F.count("*").alias("row_count")).orderBy(LABEL)
