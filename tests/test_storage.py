import csv
import os
import shutil
import tempfile
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    append_to_table,
    table,
    collect_tuples,
)
from wardcast.session import settings
from wardcast.sources import tables
from wardcast.sources.lookups import LookupTable
from wardcast.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    short_lived_scratch,
)
from wardcast.sources.versions import (
    DEFAULT_RETAINED_VERSIONS,
    RETAINED_VERSIONS_SETTING,
)
from wardcast.sources.warehouse import Warehouse

CHANGES_SCHEMA = "key string, value int, gone boolean"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def test_failed_or_incomplete_write_keeps_previous_version(spark, warehouse):
    target = warehouse.table("numbers")
    target.replace(spark.range(3))
    with pytest.raises(PySparkException):
        target.replace(
            spark.range(9).selectExpr("if(id > 7, raise_error('stop'), id) as id")
        )
    with pytest.raises(ValueError, match="holds 4 rows, not 5"):
        target.replace(spark.range(4), expected_rows=5)
    assert target.read().count() == 3

    target.replace(spark.range(5), expected_rows=5)
    assert target.read().count() == 5


@pytest.mark.parametrize("max_change_sets", [1, 64], ids=["compacted", "layered"])
def test_merge_upserts_deletes_and_restores_rows(
    spark, warehouse, monkeypatch, max_change_sets
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", max_change_sets)
    target = warehouse.table("values")
    target.replace(
        table(spark, "key string, value int", ["a", 1], ["b", 1], ["c", 1], ["d", 1])
    )
    snapshot = target.read()
    for changes in (
        [["a", None, False], ["b", 2, True], ["c", 2, True], ["e", 2, False]],
        [["b", 3, False], ["e", 3, False], ["f", 3, True]],
    ):
        target.merge(table(spark, CHANGES_SCHEMA, *changes), ["key"], deleted="gone")

    assert collect_by_key(target.read(), "key", "value") == {
        "a": None,
        "b": 3,
        "d": 1,
        "e": 3,
    }
    assert collect_by_key(target.read_with_deleted(), "key", "value").keys() == set(
        "abcdef"
    )
    assert collect_by_key(snapshot, "key", "value") == dict.fromkeys("abcd", 1)


def test_only_large_change_sets_trigger_compaction(spark, warehouse, monkeypatch):
    def merge_and_count_folders(df) -> int:
        target.merge(df, ["id"])
        target.compact_if_due()
        return len({Path(file).parent for file in target.read().inputFiles()})

    monkeypatch.setattr(tables, "LARGE_CHANGE_BYTES", 0)
    target = warehouse.table("numbers")
    target.replace(spark.range(100_000))
    assert merge_and_count_folders(spark.range(10, numPartitions=1)) == 2
    assert merge_and_count_folders(spark.range(90_000, 110_000)) == 1
    assert (target.read().count(), target.revision()) == (110_000, 3)


def test_history_is_available_since_last_full_snapshot(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    target = warehouse.table("values")
    target.replace(table(spark, "key string, value int", ["a", 1], ["b", 1], ["c", 1]))
    for revision, key in enumerate("abac", start=2):
        target.merge(table(spark, "key string, value int", [key, revision]), ["key"])

    assert sorted(collect_tuples(target.history_since(4).select("key", "value"))) == [
        ("c", 1),
        ("c", 5),
    ]
    assert target.history_since(3).count() == 4
    assert target.history_since(2) is None


def test_batch_append_is_idempotent_across_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 1)
    target = warehouse.table("log")
    for batch_id in (0, 0, 1):
        target.append(spark.range(2), batch_id)
    target.compact_if_due()
    target.append(spark.range(2), batch_id=1)
    assert sorted(collect_tuples(target.read())) == [(0,), (0,), (1,), (1,)]


def stored_bytes(folder: Path) -> int:
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))


def test_small_merges_keep_storage_bounded_without_rewriting_base(
    spark, warehouse, tmp_path
):
    def make_batch(start_id: int, count: int, batch_id: int):
        ids = spark.range(start_id, start_id + count, numPartitions=1)
        return ids.selectExpr("id", f"xxhash64(id, {batch_id}) as value")

    target = warehouse.table("numbers")
    table_dir = tmp_path / "numbers"
    target.replace(make_batch(0, 100_000, 0))
    base_bytes = stored_bytes(table_dir)
    for batch_id in range(1, 201):
        target.merge(make_batch(batch_id % 2 * 1_000, 1_000, batch_id), ["id"])
        assert stored_bytes(table_dir) < 1.5 * base_bytes
        assert (
            len(list(table_dir.glob("v*.json")))
            <= tables.MAX_CHANGE_SETS + DEFAULT_RETAINED_VERSIONS
        )
    assert (table_dir / "v000001").exists()
    expected = (
        make_batch(0, 1_000, 200)
        .union(make_batch(1_000, 1_000, 199))
        .union(make_batch(2_000, 98_000, 0))
    )
    assert_same_rows(target.read(), expected)


def test_retention_expires_only_current_run_versions_and_lists_unused(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "first")).table("numbers").replace(spark.range(1))
    folder = shutil.copytree(tmp_path / "first", tmp_path / "inherited")
    warehouse = Warehouse(spark, str(folder))
    with settings(spark, {RETAINED_VERSIONS_SETTING: 2}):
        for count in range(4):
            warehouse.table("numbers").replace(spark.range(count))
    remaining_versions = sorted(path.stem for path in folder.glob("numbers/v*.json"))
    assert remaining_versions == ["v000001", "v000004", "v000005"]
    assert {Path(unused.path).stem for unused in warehouse.unused()} == set(
        remaining_versions[:2]
    )


def test_key_lookup_prunes_buckets(spark, warehouse):
    target = warehouse.table("numbers", bucket_by=["id"])
    lookup_keys = spark.range(5, 8)
    with settings(spark, {tables.BUCKET_BYTES_SETTING: 4_000}):
        target.replace(spark.range(20_000).selectExpr("id", "id as value"))
        changes = table(
            spark, "id long, value long, gone boolean", [5, 0, False], [6, 0, True]
        )
        target.merge(changes, ["id"], deleted="gone")
    pruned_df = target.near(lookup_keys)
    assert collect_by_key(pruned_df.join(lookup_keys, "id"), "id", "value") == {
        5: 0,
        7: 7,
    }
    assert pruned_df.count() < 2_500 and target.read().count() == 19_999
    assert target.history_since(1).count() == 4


def test_lookup_table_appends_new_files_and_rebuilds_on_other_changes(
    warehouse, tmp_path
):
    def refresh_lookup() -> tuple[list, int]:
        lookup = LookupTable("patients", "patient_id", lambda df: df)
        refreshed = lookup.up_to_date(warehouse, warehouse, owner="test")
        layers = {Path(file).parent for file in refreshed.read().inputFiles()}
        return sorted(collect_by_key(refreshed.read(), "patient_id", "county")), len(
            layers
        )

    first_file = append_to_table(tmp_path, "patients", [{"patient_id": "a"}])
    assert refresh_lookup() == refresh_lookup() == (["a"], 1)
    append_to_table(tmp_path, "patients", [{"patient_id": "b"}])
    assert refresh_lookup() == (["a", "b"], 2)
    os.utime(
        append_to_table(tmp_path, "patients", [{"patient_id": "backdated"}]), (0, 0)
    )
    assert refresh_lookup() == (["a", "b", "backdated"], 1)
    first_file.unlink()
    assert refresh_lookup() == (["b", "backdated"], 1)


def test_equivalent_paths_resolve_to_same_table(spark, tmp_path):
    folder = tmp_path / "ward 3, Añasco"
    equivalent_paths = [str(folder), f"file://{folder}/", f"{folder}/../{folder.name}"]
    for write_count, path in enumerate(equivalent_paths, start=1):
        target = Warehouse(spark, path).table("log")
        target.append(spark.range(1), batch_id=write_count)
        assert target.read().count() == write_count


def test_reading_unwritten_table_requires_declared_schema(warehouse):
    assert warehouse.table("alerts", "key string").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.read("alerts")


def test_report_round_trips_as_standard_csv(spark, warehouse):
    texts = ['a "b", c', " padded ", "two\nlines", "back\\slash", "Añasco", "", None]
    values = [(index, text, day(index)) for index, text in enumerate(texts)]
    df = table(spark, "n int, text string, at timestamp", *values)
    report = warehouse.report("odd")
    report.replace(df.limit(1))
    report.replace(df.orderBy("n"))
    assert_same_rows(report.read(), df)

    csv_rows = []
    for path in sorted(Path(report.folder()).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)
    assert [row["text"] for row in csv_rows] == [text or "" for text in texts]
    assert csv_rows[0]["at"] == "2020-01-01T00:00:00Z"


def test_latest_report_is_published_at_stable_path(spark, warehouse, tmp_path):
    for count in (9, 3):
        warehouse.report("ids").replace(
            spark.range(count).orderBy("id", ascending=False), True
        )
    [manifest_entry] = (tmp_path / "reports" / "ids.manifest").read_text().split()
    for file in (tmp_path / "reports" / "ids.csv", Path(urlparse(manifest_entry).path)):
        assert file.read_text() == "id\n2\n1\n0\n"


def test_scratch_uses_shared_folder_and_cleans_up_short_lived_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_file = get_first_input_file(materialize(spark.range(2), "kept"))
    with short_lived_scratch(spark):
        temporary_file = get_first_input_file(materialize(spark.range(3), "passing"))
        assert temporary_file.exists()

    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, tempfile.gettempdir())
    assert retained_file.is_relative_to(urlparse(shared_folder).path)
    assert retained_file.exists() and not temporary_file.exists()
