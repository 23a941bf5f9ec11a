"""Feature views: the labelled cohort, its three clinical summaries, and the feature matrix."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardcast.catalog import job
from wardcast.clinical import (
    code_history,
    cohort,
    diagnoses,
    matrix,
    prescriptions,
    vitals,
)
from wardcast.session import run_concurrently
from wardcast.sources.schemas import CLINICAL_TABLES, SCHEMAS
from wardcast.sources.scratch import materialize
from wardcast.sources.warehouse import Warehouse, read_table, read_tables

MATRIX_VIEW = "ml_feature_matrix"


@job
def readmission_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed acute stays with prior visits, length of stay, next admission and label."""
    return cohort.readmission_base(read_table(spark, data_dir, "encounters"))


@job
def active_conditions_acute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the active conditions and chronic diseases at admission for each acute stay."""
    encounters, conditions = read_tables(spark, data_dir, "encounters", "conditions")
    return diagnoses.compute_burden_at_admission(cohort.acute(encounters), conditions)


@job
def vitals_acute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each acute stay's mean systolic pressure and highest body mass index, null if not taken."""
    encounters, observations = read_tables(
        spark, data_dir, "encounters", "observations"
    )
    return vitals.aggregate_vitals_by_stay(cohort.acute(encounters), observations)


@job
def medications_acute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct medications prescribed during each acute stay."""
    encounters, medications = read_tables(spark, data_dir, "encounters", "medications")
    return prescriptions.count_medications_by_stay(
        cohort.acute(encounters), medications
    )


@job
def ml_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: 19 features and the label for each discharge of a known patient."""
    patients, encounters = read_tables(spark, data_dir, "patients", "encounters")
    return matrix.feature_matrix(
        patients, encounters, build_care_summaries(spark, data_dir)
    )


_MATRIX_COMPONENT_VIEWS = {
    "readmission_base": readmission_base,
    "active_conditions_acute": active_conditions_acute,
    "vitals_acute": vitals_acute,
    "medications_acute": medications_acute,
}
FEATURE_VIEWS = {**_MATRIX_COMPONENT_VIEWS, MATRIX_VIEW: ml_feature_matrix}


@job
def build_feature_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the five feature views and return the stored matrix's label distribution.

    The views are stored as tables so that training and scoring do not rescan the observations.
    They are also registered for ``spark.sql`` in this session.
    """
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    origins = source.origins(*CLINICAL_TABLES)
    # The matrix can only be refreshed incrementally from encounters stored in the same directory.
    revision = (
        source.table("encounters").revision() if source.home == output.home else 0
    )

    def write_view(name: str) -> DataFrame:
        output.table(name).replace(
            _MATRIX_COMPONENT_VIEWS[name](spark, data_dir), origins=origins
        )
        return output.read(name)

    base, burden, stay_vitals, medication_counts = run_concurrently(
        spark, [partial(write_view, n) for n in _MATRIX_COMPONENT_VIEWS]
    )
    enriched_stays = matrix.with_demographics(base, source.read("patients"), stays=base)
    matrix_df = matrix.assemble_matrix(
        enriched_stays.join(burden, "encounter_id"), stay_vitals, medication_counts
    )
    output.table(MATRIX_VIEW).replace(
        matrix_df, origins=origins, encounters_revision=revision
    )

    output.register_views(*FEATURE_VIEWS)
    stored_matrix = output.read(MATRIX_VIEW)
    if tuple(stored_matrix.columns) != matrix.MATRIX_COLUMNS:
        raise ValueError(
            f"the stored matrix has unexpected columns: {stored_matrix.columns}"
        )
    return matrix.label_distribution(stored_matrix)


@job
def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature matrix rows by readmission label, without writing any output."""
    return matrix.label_distribution(
        get_current_matrix(spark, data_dir, [cohort.LABEL])
    )


@job
def code_history_features(
    spark: SparkSession, data_dir: str, days: int = 365
) -> DataFrame:
    """Compute each code's frequency and recency over the ``days`` days before each discharge."""
    source = Warehouse(spark, data_dir)
    discharges = cohort.discharges(cohort.acute(source.read("encounters")))
    matched_discharges = matrix.filter_by_patients(
        discharges, source.read("patients").select("patient_id")
    )
    event_dfs = map(source.read, ("conditions", "medications", "observations"))
    return code_history.build_code_history(
        matched_discharges, code_history.count_daily_events(*event_dfs), days
    )


def build_care_summaries(spark: SparkSession, data_dir: str) -> matrix.CareSummaries:
    tables = read_tables(spark, data_dir, "conditions", "observations", "medications")
    return matrix.CareSummaries.of(*tables)


def get_current_matrix(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = matrix.MATRIX_COLUMNS
) -> DataFrame:
    """Read the matrix from ``data_dir`` if it is up to date, or compute it from the source tables.

    Conditions, observations and medications are read only if one of the ``columns`` needs them.
    """
    if Warehouse(spark, data_dir).is_up_to_date(MATRIX_VIEW):
        return read_table(spark, data_dir, MATRIX_VIEW).select(*columns)
    if set(columns) & set(matrix.CARE_COLUMNS):
        return ml_feature_matrix(spark, data_dir).select(*columns)
    tables = read_tables(spark, data_dir, "encounters", "patients")
    return matrix.build_discharge_cohort(*tables).select(*columns)


def get_dated_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current matrix with ``discharge_date``. Reusing it does not recompute features."""
    if Warehouse(spark, data_dir).is_up_to_date(MATRIX_VIEW):
        return matrix.with_discharge_date(
            *read_tables(spark, data_dir, MATRIX_VIEW, "encounters")
        )
    return _build_dated_matrix(spark, data_dir)


def store_matrix(warehouse: Warehouse) -> DataFrame:
    """Build and store the matrix from the warehouse's tables; return it with ``discharge_date``."""
    origins = warehouse.origins(*CLINICAL_TABLES)
    revision = warehouse.table("encounters").revision()
    dated_matrix = _build_dated_matrix(warehouse.spark, warehouse.home.path)
    matrix_df = dated_matrix.select(*matrix.MATRIX_COLUMNS)
    warehouse.table(MATRIX_VIEW).replace(
        matrix_df, origins=origins, encounters_revision=revision
    )
    return dated_matrix


def _build_dated_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    patients, encounters = read_tables(spark, data_dir, "patients", "encounters")
    care_summaries = build_care_summaries(spark, data_dir)
    dated_matrix = matrix.feature_matrix(
        patients, encounters, care_summaries, matrix.DATED_COLUMNS
    )
    return materialize(dated_matrix, "matrix")


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the tables in ``data_dir`` and the five feature views for use in ``spark.sql``.

    Stored feature views are used if up to date. Missing or stale ones are computed at query time.
    """
    source = Warehouse(spark, data_dir)
    available_tables = [
        *filter(source.has, SCHEMAS),
        *filter(source.is_up_to_date, FEATURE_VIEWS),
    ]
    source.register_views(*available_tables)
    if set(CLINICAL_TABLES) <= set(available_tables):
        for name in FEATURE_VIEWS.keys() - available_tables:
            FEATURE_VIEWS[name](spark, data_dir).createOrReplaceTempView(name)
