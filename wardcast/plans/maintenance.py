"""Incremental updates to stored tables. Every job in this module is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.clinical.cohort import acute
from wardcast.clinical.matrix import filter_by_patients
from wardcast.clinical.risk import PREDICTION_ORDER, filter_valid_predictions
from wardcast.clinical.updates import get_latest_encounter_changes
from wardcast.operators.keyed import (
    compute_changes,
    get_last_per_key,
    get_newer_records,
)
from wardcast.plans.features import MATRIX_VIEW
from wardcast.plans.records import RECORD_TABLES, PatientRecords
from wardcast.sources.scratch import materialize, short_lived_scratch
from wardcast.sources.tables import StoredTable
from wardcast.sources.versions import VersionStore
from wardcast.sources.warehouse import (
    Warehouse,
    list_files,
    read_table,
    compute_file_state,
)

_KEY = ["encounter_id"]


@job
def merge_encounter_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply CDC messages to the stored encounters and return the updated table."""
    output = Warehouse.for_output(spark, output_dir)
    table = get_or_create_encounters_table(data_dir, output)
    apply_cdc_messages(table, read_table(spark, data_dir, "encounter_updates"))
    table.compact_if_due()
    return output.read("encounters")


@job
def refresh_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply CDC messages to the stored encounters and incrementally refresh the feature matrix.

    Only changed matrix rows are written. The refresh also picks up messages that other jobs have
    merged into the stored encounters since the last refresh.
    """
    output = Warehouse.for_output(spark, output_dir)
    encounters = get_or_create_encounters_table(data_dir, output)
    matrix = _get_encounter_keyed_table(output, MATRIX_VIEW)
    refresh_matrix(data_dir, output)
    apply_cdc_messages(encounters, read_table(spark, data_dir, "encounter_updates"))
    refresh_matrix(data_dir, output)
    encounters.compact_if_due()
    matrix.compact_if_due()
    return matrix.read()


@job
def upsert_current_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid prediction for each encounter and return the updated table.

    The latest scoring run is merged first so its scores are available while the backlog loads.
    """
    table = _get_encounter_keyed_table(
        Warehouse.for_output(spark, output_dir), "current_predictions"
    )
    predictions = read_table(spark, data_dir, "readmission_predictions")
    is_latest_run = F.col("scored_at") == predictions.agg(F.max("scored_at")).scalar()
    upsert_latest_predictions(table, predictions.filter(is_latest_run))
    upsert_latest_predictions(table, predictions.filter(~is_latest_run))
    table.compact_if_due()
    return table.read()


def get_or_create_encounters_table(data_dir: str, output: Warehouse) -> StoredTable:
    """Return the output encounters table, initializing it from ``data_dir`` on first use.

    A table initialized from delivered files also ingests new encounters from later deliveries.
    """
    source = Warehouse(output.spark, data_dir)
    table = _get_encounter_keyed_table(output, "encounters")
    checkpoint = VersionStore(output.home / "progress" / "delivered_encounters")
    if not table.exists() and source.table("encounters").exists():
        table.replace(source.read("encounters"))
    elif not table.exists() or (
        checkpoint.exists() and source.delivered("encounters").exists()
    ):
        fingerprint = (
            compute_file_state(list_files(source.delivered("encounters")))
            .first()
            .fingerprint
        )
        source_df = source.read_delivered("encounters")
        if not table.exists():
            checkpoint.record(files=fingerprint)
            table.replace(source_df)
        elif fingerprint != checkpoint.current().details["files"]:
            table.merge(source_df.join(table.read_with_deleted(), _KEY, "anti"), _KEY)
            checkpoint.record(files=fingerprint)
    return table


def apply_cdc_messages(encounters: StoredTable, messages: DataFrame) -> None:
    """Insert, update or delete each stored encounter according to its latest CDC message."""
    changes = get_latest_encounter_changes(
        messages, encounters.near(messages, with_deleted=True)
    )
    encounters.merge(changes, _KEY, deleted="voided")


def refresh_matrix(data_dir: str, output: Warehouse) -> None:
    """Sync the stored matrix with the stored encounters and the other tables in ``data_dir``.

    If the only changes are encounter merges, only the affected patients' rows are recomputed. The
    matrix is fully rebuilt on the first run, after a reload, or when another source table changes.
    """
    source = Warehouse(output.spark, data_dir)
    encounters = _get_encounter_keyed_table(output, "encounters")
    matrix = _get_encounter_keyed_table(output, MATRIX_VIEW)
    origins = source.origins(*RECORD_TABLES) | output.origins("encounters")
    if origins == (stored_origins := matrix.note("origins")):
        return

    records = PatientRecords(source, output, MATRIX_VIEW)
    history = None
    if stored_origins and all(
        origins[name] == stored_origins[name] for name in RECORD_TABLES
    ):
        history = encounters.history_since(matrix.note("encounters_revision"))
    metadata = {"origins": origins, "encounters_revision": encounters.revision()}
    with short_lived_scratch(output.spark):
        if history is None:
            matrix.replace(records.matrix(output.read("encounters")), **metadata)
        else:
            matrix.merge(
                _compute_matrix_changes(output, history, records),
                _KEY,
                "removed",
                **metadata,
            )


def _compute_matrix_changes(
    output: Warehouse, history: DataFrame, records: PatientRecords
) -> DataFrame:
    """Compute matrix upserts and deletes (flagged ``removed``) from old and new encounter rows.

    A changed stay can alter the label and visit count of adjacent stays, so the timelines of both
    its previous and current patient are rebuilt. All other patients are skipped.
    """
    changed_stays = materialize(_select_acute_stay_ids(history), "changed-stays")
    affected_patients = materialize(
        changed_stays.select("patient_id").distinct(), "affected-patients"
    )
    stay_ids = filter_by_patients(
        _get_patient_stay_index(output).near(affected_patients), affected_patients
    ).unionByName(changed_stays)
    stays, matrix_df = (
        _get_encounter_keyed_table(output, name).near(stay_ids)
        for name in ("encounters", MATRIX_VIEW)
    )
    return compute_changes(
        filter_by_patients(matrix_df, affected_patients),
        records.matrix_of(affected_patients, stays),
        _KEY,
    )


def _get_patient_stay_index(output: Warehouse) -> StoredTable:
    """Refresh and return the index of all acute stay ids by patient. It may hold stale entries."""
    encounters = _get_encounter_keyed_table(output, "encounters")
    index = output.table(f"lookups/{MATRIX_VIEW}/stay_ids", bucket_by=["patient_id"])
    revision = encounters.revision()
    indexed_revision = index.note("batch_id") or 0
    if (history := encounters.history_since(indexed_revision)) is not None:
        index.append(_select_acute_stay_ids(history).distinct(), batch_id=revision)
    elif indexed_revision != revision:
        index.replace(_select_acute_stay_ids(encounters.read()), batch_id=revision)
    index.compact_if_due()
    return index


def _select_acute_stay_ids(encounters: DataFrame) -> DataFrame:
    return acute(encounters).select("patient_id", "encounter_id")


def _get_encounter_keyed_table(output: Warehouse, name: str) -> StoredTable:
    return output.table(name, bucket_by=_KEY)


def upsert_latest_predictions(target: StoredTable, batch_df: DataFrame) -> None:
    """Upsert each encounter's latest valid prediction in a batch, unless a newer one is stored."""
    incoming_df = filter_valid_predictions(batch_df).select(
        *_KEY, *[name for name in batch_df.columns if name not in _KEY]
    )
    if target.exists():
        existing_df = target.near(incoming_df)
        target.merge(
            get_newer_records(incoming_df, existing_df, _KEY, PREDICTION_ORDER), _KEY
        )
    else:
        target.merge(get_last_per_key(incoming_df, _KEY, PREDICTION_ORDER), _KEY)
