"""Check that no job uses a materialized feature matrix after any of its source tables changes."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    run_sql_definition,
    append_to_table,
    make_stay,
    collect_tuples,
    write_tables,
)
from wardcast.plans import features
from wardcast.plans.deliveries import ingest_delivery
from wardcast.plans.maintenance import refresh_feature_matrix
from wardcast.plans.scoring import score_and_store_predictions
from wardcast.sources.warehouse import Warehouse

# One late-arriving row per source table, each of which changes the feature matrix.
LATE_ROWS = {
    "patients": {"patient_id": "b"},
    "encounters": make_stay("a2", "a", 9, 10),
    "conditions": {"patient_id": "a", "code": "1", "start_date": date(2019, 1, 1)},
    "observations": {
        "encounter_id": "a1",
        "description": "Body Mass Index",
        "value_text": "31",
    },
    "medications": {"encounter_id": "a1", "code": "1"},
}


@pytest.fixture
def folder(tmp_path) -> str:
    stays = [make_stay("a1", "a", 0, 1), make_stay("b1", "b", 0, 1)]
    return write_tables(tmp_path, patients=[{"patient_id": "a"}], encounters=stays)


def test_refresh_includes_late_arriving_files_from_each_table(spark, folder):
    refresh_feature_matrix(spark, folder, folder)
    for table, row in LATE_ROWS.items():
        append_to_table(folder, table, [row])
        refreshed_df = refresh_feature_matrix(spark, folder, folder)
        assert_same_rows(refreshed_df, run_sql_definition("ml_feature_matrix", folder))
        assert Warehouse(spark, folder).is_up_to_date("ml_feature_matrix")


def test_views_in_separate_directory_become_stale_when_source_changes(
    spark, folder, tmp_path
):
    views = Warehouse(spark, str(tmp_path / "views"))
    features.build_feature_views(spark, folder, views.home.path)
    assert views.is_up_to_date("ml_feature_matrix")
    append_to_table(folder, "patients", [LATE_ROWS["patients"]])
    assert not views.is_up_to_date("ml_feature_matrix")


def test_delivery_updates_views_and_predictions_idempotently(spark, folder, tmp_path):
    session = spark.newSession()
    source = Warehouse(session, folder)
    target = Warehouse(session, str(tmp_path / "store"))
    first_summary_df = ingest_delivery(
        target, "first", {name: source.read(name) for name in LATE_ROWS}
    )
    assert collect_tuples(first_summary_df) == [("first", 1, 0, 0, 0, 0, 1)]

    late_source = Warehouse(
        session, write_tables(tmp_path / "late", encounters=[LATE_ROWS["encounters"]])
    )
    for _ in range(2):
        late_summary_df = ingest_delivery(
            target, "late", {"encounters": late_source.read("encounters")}
        )
        assert collect_tuples(late_summary_df) == [("late", 2, 1, 0, 0, 0, 2)]
    assert session.table("readmission_base").count() == 3
    assert target.table("readmission_predictions").unused() == []


def test_feature_matrix_view_is_not_recomputed_after_delivery(spark, folder, tmp_path):
    session = spark.newSession()
    source = Warehouse(session, folder)
    target = Warehouse(session, str(tmp_path / "store"))
    ingest_delivery(target, "first", {name: source.read(name) for name in LATE_ROWS})

    files = session.table("ml_feature_matrix").inputFiles()
    assert files and all("/ml_feature_matrix/" in file for file in files)
    for name in features.FEATURE_VIEWS:
        assert_same_rows(session.table(name), run_sql_definition(name, folder))
