from tests.support import collect_by_key, table
from wardcast.operators.keyed import (
    compute_changes,
    get_first_per_key,
    get_last_per_key,
    get_newer_records,
)

SCHEMA = "key string, time int, id int, value string"
ORDER_COLUMNS = ["time", "id"]


def test_first_and_last_per_key_return_entire_row_including_nulls(spark):
    rows = [["a", None, 9, "unknown time"], ["a", 1, 1, "tied"], ["a", 1, 2, None]]
    df = table(spark, SCHEMA, *rows)
    assert collect_by_key(
        get_first_per_key(df, ["key"], ORDER_COLUMNS), "key", "value"
    ) == {"a": "unknown time"}
    assert collect_by_key(
        get_last_per_key(df, ["key"], ORDER_COLUMNS), "key", "id", "value"
    ) == {"a": (2, None)}


def test_get_newer_records_keeps_only_newer_rows_and_new_keys(spark):
    stored_df = table(
        spark, SCHEMA, *[[key, 5, 5, "old"] for key in ("newer", "same", "older")]
    )
    versions = {"newer": (5, 6), "same": (5, 5), "older": (4, 9), "new": (0, 0)}
    incoming_df = table(
        spark, SCHEMA, *[[key, *version, "x"] for key, version in versions.items()]
    )
    newer_df = get_newer_records(incoming_df, stored_df, ["key"], ORDER_COLUMNS)
    assert collect_by_key(newer_df, "key", "id") == {"newer": 6, "new": 0}


def test_compute_changes_returns_inserted_updated_and_deleted_keys(spark):
    schema = "key string, value int"
    old_df = table(spark, schema, ["kept", None], ["changed", 1], ["gone", None])
    new_df = table(spark, schema, ["kept", None], ["changed", None], ["added", None])
    actual = collect_by_key(compute_changes(old_df, new_df, ["key"]), "key", "removed")
    assert actual == {"changed": False, "added": False, "gone": True}
