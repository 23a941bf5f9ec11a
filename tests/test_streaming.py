"""A stream's result must not depend on batching, arrival order, restarts or replays."""

import os
from random import Random

import pytest
from pyspark.sql import DataFrame

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    run_sql_definition,
    append_to_table,
    make_stay,
    stopping,
    collect_tuples,
    write_tables,
)
from wardcast.catalog import discover_jobs
from wardcast.session import settings
from wardcast.sources.tables import BUCKET_BYTES_SETTING, StoredTable
from wardcast.streaming.admissions import (
    stream_daily_admissions,
    stream_readmission_alerts,
)
from wardcast.streaming.intake import stream_merge_encounters
from wardcast.streaming.runner import Pace

# (job name, streaming source tables, number of writes before a batch's final write)
STREAMS = [
    ("stream_load_exports", ["export_lines"], 5),
    ("stream_merge_encounters", ["encounter_updates"], 0),
    ("stream_refresh_feature_matrix", ["encounter_updates"], 2),
    ("stream_daily_admissions", ["encounter_updates"], 1),
    ("stream_readmission_alerts", ["encounters"], 1),
    ("stream_first_day_vitals", ["encounters", "observations"], 2),
    ("stream_high_risk_alerts", ["readmission_predictions"], 0),
    ("stream_rolling_risk", ["readmission_predictions"], 0),
]


@pytest.mark.parametrize(
    ("name", "streamed", "after_writes"), STREAMS, ids=[s[0] for s in STREAMS]
)
def test_out_of_order_batches_with_restart_and_crash(
    spark, tmp_path, name, streamed, after_writes
):
    tables = generate_edge_case_tables(seed=11)
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for table, rows in tables.items():
        Random(1).shuffle(rows)
        append_to_table(data_dir, table, rows[::3] if table in streamed else rows)

    def run_job():
        return discover_jobs()[name](
            spark, data_dir, output_dir, Pace(max_files_per_batch=1)
        )

    assert_same_rows(run_job(), run_sql_definition(name, data_dir))
    for table in streamed:
        append_to_table(data_dir, table, tables[table][1::3])
        append_to_table(data_dir, table, tables[table][2::3])
    with stopping(after_writes):
        run_job()
    with settings(spark, {BUCKET_BYTES_SETTING: 3_000}):
        assert_same_rows(run_job(), run_sql_definition(name, data_dir))


@pytest.mark.parametrize(("name", "streamed"), [stream[:2] for stream in STREAMS[1:-1]])
def test_single_row_batch_prunes_buckets(spark, tmp_path, monkeypatch, name, streamed):
    def make_records(index: int) -> dict[str, dict]:
        ids = {"encounter_id": f"e{index}", "patient_id": f"p{index}"}
        stay = make_stay(*ids.values(), 0, 1)
        observation = {"description": "Body Mass Index", "value_text": "9"}
        return {
            "patients": ids,
            "encounters": stay,
            "encounter_updates": stay | {"message_id": index, "sent_at": day(2)},
            "observations": ids | observation | {"observed_at": day(0.5)},
            "readmission_predictions": ids
            | {"prediction_id": index, "readmission_risk_score": 1},
        }

    def append_and_run(index: int) -> DataFrame:
        for table in streamed:
            append_to_table(data_dir, table, [make_records(index)[table]])
        return discover_jobs()[name](spark, data_dir, str(tmp_path / "out"))

    def folders_spy(table, layers, keys=None):
        folders_by_layer = original_folders(table, layers, keys)
        if spark.streams.active:
            reads.extend(
                folders
                for layer, folders in zip(layers, folders_by_layer)
                if layer.buckets > 1
            )
        return folders_by_layer

    history = {
        table: [make_records(n)[table] for n in range(4, 3_000)]
        for table in make_records(0)
    }
    data_dir = write_tables(tmp_path, **history)
    reads = []
    original_folders = StoredTable._folders
    with settings(spark, {BUCKET_BYTES_SETTING: 12_000}):
        for index in (1, 2):
            append_and_run(index)
        monkeypatch.setattr(StoredTable, "_folders", folders_spy)
        assert_same_rows(append_and_run(3), run_sql_definition(name, data_dir))
    assert reads and all(len(folders) <= 2 for folders in reads)
    assert all("_bucket=" in folder.path for folders in reads for folder in folders)


def test_late_arriving_intermediate_stay_updates_alert(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def append_and_get_alerts(*stays):
        append_to_table(data_dir, "encounters", stays)
        alerts = stream_readmission_alerts(spark, data_dir, output_dir)
        return collect_by_key(alerts, "index_encounter_id", "readmission_encounter_id")

    assert append_and_get_alerts(
        make_stay("first", "a", 0, 1), make_stay("third", "a", 20, 21)
    ) == {"first": "third"}
    assert append_and_get_alerts(make_stay("second", "a", 10, None)) == {
        "first": "second"
    }


def test_older_message_updates_first_report_without_restoring_voided_encounter(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        encounter_updates=[
            make_stay("e", "a", 3, None, message_id=2, sent_at=day(5)),
            make_stay("e", "a", 3, None, message_id=3, sent_at=day(6), voided=True),
        ],
    )
    output_dir = str(tmp_path / "out")
    assert stream_merge_encounters(spark, data_dir, output_dir).isEmpty()
    daily_admissions = stream_daily_admissions(spark, data_dir, output_dir)
    assert collect_tuples(daily_admissions) == [(day(3).date(), "inpatient", 1, 1)]

    append_to_table(
        data_dir,
        "encounter_updates",
        [make_stay("e", "a", 1, None, message_id=9, sent_at=day(2))],
    )
    assert stream_merge_encounters(spark, data_dir, output_dir).isEmpty()
    daily_admissions = stream_daily_admissions(spark, data_dir, output_dir)
    assert collect_tuples(daily_admissions) == [(day(1).date(), "inpatient", 1, 0)]


def test_processes_file_with_old_modification_time(spark, tmp_path):
    for index, encounter_id in enumerate(["on time", "held up for years"]):
        message = make_stay(
            encounter_id, "a", 0, None, message_id=index, sent_at=day(0)
        )
        file = append_to_table(tmp_path, "encounter_updates", [message])
        os.utime(file, (0, day(-1_000 * index).timestamp()))
        daily_admissions = stream_daily_admissions(spark, str(tmp_path), str(tmp_path))
    assert collect_by_key(daily_admissions, "encounterclass", "admissions") == {
        "inpatient": 2
    }


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_daily_admissions(spark, str(tmp_path))
