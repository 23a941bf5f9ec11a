import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql_definition, stopping
from wardcast.clinical.updates import build_initial_history
from wardcast.plans.governance import (
    IncompleteErasureError,
    merge_encounter_history,
    purge_expired_patients,
)
from wardcast.sources.schemas import STORED_TABLES
from wardcast.sources.warehouse import Warehouse

LATE_CUTOFF = "2999-01-01"


def test_history_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    source = Warehouse(spark, odd_dir)
    history = Warehouse(spark, str(tmp_path)).table("history")
    history.replace(build_initial_history(source.read("encounters")))
    for batch_id in (2, 0, 2, 1):
        batch_df = source.read("encounter_updates").filter(
            F.pmod("message_id", F.lit(3)) == batch_id
        )
        merge_encounter_history(history, batch_df)
    assert_same_rows(history.read(), run_sql_definition("encounter_history", odd_dir))


@pytest.fixture
def stored(spark, odd_dir, tmp_path) -> Path:
    source = Warehouse(spark, odd_dir)
    output = Warehouse(spark, str(tmp_path / "stored"))
    for name in STORED_TABLES:
        output.table(name).replace(source.read(name))
    return tmp_path / "stored"


def patients_in_any_file(directory: Path) -> set[str]:
    columns = [
        pq.read_table(file)["patient_id"] for file in directory.rglob("*.parquet")
    ]
    return {patient_id for column in columns for patient_id in column.to_pylist()}


def test_interrupted_purge_resumes_and_erases_patients_from_all_files(
    spark, odd_dir, stored
):
    deceased_df = Warehouse(spark, odd_dir).read("patients").dropna(subset="deathdate")
    deceased_ids = {row.patient_id for row in deceased_df.collect()}
    assert deceased_ids and deceased_ids <= patients_in_any_file(stored)

    with stopping(after_writes=5):
        purge_expired_patients(spark, odd_dir, str(stored), LATE_CUTOFF)
    resumed_df = purge_expired_patients(spark, odd_dir, str(stored), LATE_CUTOFF)
    uninterrupted_df = purge_expired_patients(spark, odd_dir, cutoff=LATE_CUTOFF)
    assert_same_rows(
        resumed_df.drop("removed_rows"), uninterrupted_df.drop("removed_rows")
    )
    assert not deceased_ids & patients_in_any_file(stored)


def test_purge_reports_files_from_previous_run_without_deleting_them(
    spark, odd_dir, stored, tmp_path
):
    copied_dir = shutil.copytree(stored, tmp_path / "inherited")
    with pytest.raises(IncompleteErasureError, match="patients/v000001"):
        purge_expired_patients(spark, odd_dir, str(copied_dir), LATE_CUTOFF)
    assert (
        Warehouse(spark, str(copied_dir))
        .read("patients")
        .dropna(subset="deathdate")
        .isEmpty()
    )
    assert (copied_dir / "patients" / "v000001").exists()
