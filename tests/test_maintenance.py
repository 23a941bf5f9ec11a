import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    run_sql_definition,
    append_to_table,
    make_stay,
    stopping,
    write_tables,
)
from wardcast.catalog import discover_jobs
from wardcast.clinical.cohort import LABEL
from wardcast.plans.features import get_current_matrix
from wardcast.plans.maintenance import merge_encounter_updates, refresh_feature_matrix


@pytest.mark.parametrize(
    ("name", "after_writes"),
    [
        ("merge_encounter_updates", 2),
        ("upsert_current_predictions", 1),
        ("refresh_feature_matrix", 9),
    ],
)
def test_rerunning_interrupted_job_is_idempotent(
    spark, odd_dir, tmp_path, name, after_writes
):
    job = discover_jobs()[name]
    expected = run_sql_definition(name, odd_dir)
    with stopping(after_writes):
        job(spark, odd_dir, str(tmp_path))
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), expected)
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), expected)


def test_reassigning_stay_to_another_patient_rewrites_only_affected_rows(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        patients=[{"patient_id": patient_id} for patient_id in "abc"],
        encounters=[
            make_stay("a1", "a", 0, 1),
            make_stay("moved", "a", 10, 11),
            make_stay("b0", "b", -400, -399),
            make_stay("b1", "b", 0, 1),
            make_stay("c1", "c", 0, 1),
        ],
        encounter_updates=[
            make_stay("moved", "b", 10, 11, message_id=1, sent_at=day(50))
        ],
    )
    matrix_df = refresh_feature_matrix(spark, data_dir, str(tmp_path / "out"))

    assert collect_by_key(matrix_df, "encounter_id", LABEL) == {
        "a1": 0,
        "moved": 0,
        "b0": 0,
        "b1": 1,
        "c1": 0,
    }
    written_df = spark.read.parquet(
        str(tmp_path / "out" / "ml_feature_matrix" / "v000002")
    )
    assert collect_by_key(written_df, "encounter_id", "prior_visits") == {
        "a1": 0,
        "b1": 1,
        "moved": 2,
    }


def test_feature_matrix_reflects_updates_merged_by_another_job(spark, tmp_path):
    stays = [make_stay("finished", "a", 0, 1), make_stay("open", "a", 5, None)]
    data_dir = write_tables(tmp_path, patients=[{"patient_id": "a"}], encounters=stays)
    assert collect_by_key(
        refresh_feature_matrix(spark, data_dir, data_dir), "patient_id", LABEL
    ) == {"a": 1}

    append_to_table(
        data_dir,
        "encounter_updates",
        [make_stay("open", "b", 5, None, message_id=1, sent_at=day(9))],
    )
    merge_encounter_updates(spark, data_dir, data_dir)
    assert collect_by_key(get_current_matrix(spark, data_dir), "patient_id", LABEL) == {
        "a": 0
    }
    assert collect_by_key(
        refresh_feature_matrix(spark, data_dir, data_dir), "patient_id", LABEL
    ) == {"a": 0}
