"""Analyses of observed readmissions."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.catalog import job
from wardcast.clinical import continuity, diagnoses, episodes, outcomes
from wardcast.plans.features import get_current_matrix
from wardcast.sources.warehouse import read_table, read_tables


@job
def readmission_rate_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate per reason code with at least six acute stays, highest first."""
    return outcomes.readmission_rate_per_reason(
        read_table(spark, data_dir, "encounters")
    )


@job
def readmission_rate_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's observed readmissions with those expected for its case mix."""
    return outcomes.readmission_rate_per_organization(
        read_table(spark, data_dir, "encounters")
    )


@job
def readmission_cost_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and cost of readmissions per payer and year."""
    return outcomes.readmission_cost_per_payer(
        read_table(spark, data_dir, "encounters")
    )


@job
def readmission_rate_by_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readmissions, stay length and drugs by comorbidity set, with all subtotals."""
    return outcomes.readmission_rate_per_comorbidity(
        get_current_matrix(spark, data_dir)
    )


@job
def readmission_rate_by_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate per drug prescribed at six or more discharges, highest first."""
    return outcomes.readmission_rate_per_medication(
        *read_tables(spark, data_dir, "encounters", "medications")
    )


@job
def readmission_rate_by_lace_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate per LACE index score, the clinical baseline for the models."""
    lace_scores = continuity.lace_points(
        *read_tables(spark, data_dir, "encounters", "conditions")
    )
    return outcomes.readmission_rate_per_group(lace_scores, "lace_points").orderBy(
        "lace_points"
    )


@job
def follow_up_after_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each discharge's first routine visit; flag if within 14 days and before readmission."""
    return continuity.find_first_follow_up(read_table(spark, data_dir, "encounters"))


@job
def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain of consecutive readmissions with its start, end, size and cost."""
    return episodes.readmission_chains(read_table(spark, data_dir, "encounters"))


@job
def merge_overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping stays into labelled episodes, so transfers do not count as readmissions."""
    return episodes.merge_stays_into_episodes(read_table(spark, data_dir, "encounters"))


@job
def time_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of readmission-free survival for 90 days after discharge."""
    return outcomes.time_to_readmission(
        *read_tables(spark, data_dir, "encounters", "patients")
    )


@job
def comorbidity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sets of two to four diagnoses and count their readmitted patients."""
    return diagnoses.find_frequent_comorbidity_sets(
        *read_tables(spark, data_dir, "conditions", "encounters")
    )
