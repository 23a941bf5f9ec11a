"""Regulatory compliance for stored tables: audit history and erasure after the retention period."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.clinical.updates import (
    HISTORY_KEY,
    build_initial_history,
    merge_messages_into_history,
)
from wardcast.functions.times import utc_date
from wardcast.operators.joins import join_with_duplicates, salted_join
from wardcast.operators.keyed import compute_changes
from wardcast.session import run_concurrently, create_small_dataframe
from wardcast.sources.schemas import STORED_TABLES
from wardcast.sources.scratch import materialize, short_lived_scratch
from wardcast.sources.tables import StoredTable
from wardcast.sources.warehouse import Warehouse, read_tables


class IncompleteErasureError(RuntimeError):
    """Raised when purged rows remain in files that this run is not allowed to delete."""


@job
def encounter_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain every version of each encounter with its validity period (SCD Type 2).

    The latest day's messages are merged first so they can be audited while the backlog loads.
    """
    encounters, messages = read_tables(
        spark, data_dir, "encounters", "encounter_updates"
    )
    output = Warehouse.for_output(spark, output_dir)
    history = output.table("encounter_history", bucket_by=["encounter_id"])
    if not history.exists():
        history.replace(build_initial_history(encounters))
    latest_date = F.lit(messages.agg(utc_date(F.max("sent_at"))).first()[0])
    merge_encounter_history(
        history, messages.filter(utc_date("sent_at") == latest_date)
    )
    merge_encounter_history(history, messages.filter(utc_date("sent_at") < latest_date))
    return history.read()


def merge_encounter_history(history: StoredTable, messages: DataFrame) -> None:
    """Merge CDC messages into the encounter version history, writing only the changed rows."""
    with short_lived_scratch(messages.sparkSession):
        encounter_ids = materialize(
            messages.select("encounter_id").distinct(), "messaged"
        )
        existing_versions = salted_join(
            history.near(encounter_ids),
            encounter_ids,
            "encounter_id",
            "semi",
            ["version_no"],
        )
        changes = compute_changes(
            existing_versions,
            merge_messages_into_history(existing_versions, messages),
            HISTORY_KEY,
        )
        history.merge(changes, HISTORY_KEY, deleted="removed")


@job
def purge_expired_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2020-01-01",
) -> DataFrame:
    """Delete patients who died before the cutoff, and all their records, from the six tables.

    Each table is purged in the output directory, or copied from the input if it is not there.
    Superseded versions written by this run are deleted immediately. Those from earlier runs cannot
    be deleted by this run, so it raises :class:`IncompleteErasureError` with their paths until
    they are removed.
    """
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    tables = {
        n: (output if output.table(n).exists() else source).read(n)
        for n in STORED_TABLES
    }
    expired_patients = tables["patients"].filter(
        F.col("deathdate") < date.fromisoformat(cutoff)
    )
    patient_ids = materialize(expired_patients.select("patient_id"), "expired-patients")
    expired_encounters = salted_join(
        tables["encounters"], patient_ids, "patient_id", "semi", ["encounter_id"]
    )
    ids_to_purge = {
        "patient_id": patient_ids,
        "encounter_id": materialize(expired_encounters[["encounter_id"]], "stays"),
    }

    def purge_table(name: str) -> tuple[str, int, int]:
        df = tables[name]
        lookups = {key: ids for key, ids in ids_to_purge.items() if key in df.columns}
        count_before = df.count()
        retained_df = join_with_duplicates(df, lookups, "anti")
        output.table(name).replace(retained_df.select(*df.columns))
        output.table(name).free_replaced()
        count_after = output.read(name).count()
        return name, count_after, count_before - count_after

    # Purge parent tables last, because a retry needs them to find the child rows.
    patients_table, encounters_table, *child_tables = STORED_TABLES
    counts = run_concurrently(
        spark, [partial(purge_table, name) for name in child_tables]
    )
    counts += [purge_table(encounters_table), purge_table(patients_table)]
    if stale_paths := [
        location.path
        for name in STORED_TABLES
        for location in output.table(name).unused()
    ]:
        raise IncompleteErasureError(
            f"erased rows remain until these are deleted: {', '.join(stale_paths)}"
        )
    return create_small_dataframe(
        spark, counts, "table_name string, kept_rows long, removed_rows long"
    )
