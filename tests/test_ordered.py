from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, table
from wardcast.operators.ordered import (
    MAX_SLICES,
    SlicedWindow,
    next_value,
    group_sum,
    max_before,
    previous_value,
    count_before,
    running_sum,
    with_window_measures,
)
from wardcast.session import settings

SCHEMA = "key string, time int, id int, value int"

pytestmark = pytest.mark.usefixtures("as_at_scale")


def generate_skewed_rows(num_rows: int = 900) -> list[tuple]:
    """Generate rows where about half share one hot key, and most of those tie on time."""
    rng = Random(3)
    keys = ["hot"] * 5 + [None, None, ""]
    return [
        (
            rng.choice([*keys, f"cold {row_id % 60}", f"cold {row_id % 61}"]),
            rng.choice([None, 5, 5, 5, rng.randint(0, 50)]),
            row_id,
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for row_id in range(num_rows)
    ]


def compute_expected_measures(rows: list[tuple]) -> dict[int, tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row[0]), row[1] is not None, row[1] or 0, row[2])
    )
    results = {}
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        _, _, ids, values = zip(*group_rows)
        for index, row_id in enumerate(ids):
            preceding = [value for value in values[:index] if value is not None]
            following_rare = [
                v for i, v in zip(ids[index + 1 :], values[index + 1 :]) if i % 70 == 0
            ]
            non_null = [value for value in values if value is not None]
            results[row_id] = (
                index,
                sum(preceding) + (values[index] or 0),
                sum(non_null) if non_null else None,
                max(preceding, default=None),
                values[index + 1] if index + 1 < len(ids) else None,
                values[index - 1] if index else None,
                sum(preceding_id % 70 == 0 for preceding_id in ids[:index]),
                following_rare[0] if following_rare else None,
            )
    return results


@pytest.mark.parametrize("largest_group", [None, 0], ids=["sliced", "plain"])
def test_window_measures_match_reference_implementation(spark, largest_group):
    rows = generate_skewed_rows()
    is_rare = F.col("id") % 70 == 0
    measures = {
        "before": count_before(),
        "running": running_sum("value"),
        "total": group_sum("value"),
        "highest": max_before("value"),
        "next": next_value("value"),
        "previous": previous_value("value"),
        "rare_before": count_before(among=is_rare),
        "next_rare": next_value("value", among=is_rare),
    }
    df = table(spark, SCHEMA, *rows)
    result_df = with_window_measures(
        df, ["key"], ["time", "id"], largest_group, **measures
    )
    assert collect_by_key(result_df, "id", *measures) == compute_expected_measures(rows)


def test_hot_key_is_split_into_small_slices_despite_tied_times(spark):
    df = table(spark, SCHEMA, *generate_skewed_rows(3_000))
    sliced_df = SlicedWindow.fit(df, ["key"], ["time", "id"]).sliced(df)
    sizes_df = sliced_df.groupBy("key", sliced_df.columns[-1]).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 3_000 / 25
    assert sizes_df.filter(F.col("key").startswith("cold")).count() <= 65


def test_ranks_are_exact_when_slice_count_is_capped(spark):
    df = spark.range(250_000).selectExpr(
        "'hot' as key", "lpad(id, 36, '0') as name", "id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 20_000}):
        window = SlicedWindow.fit(df, ["key"], ["name"])
    assert MAX_SLICES / 2 < len(window.cuts) <= MAX_SLICES

    result_df = window.scan(df, before=count_before(), next=next_value("id"))
    assert result_df.filter("before = id and next = id + 1").count() == 249_999


def test_small_uniform_groups_are_not_sliced(spark):
    df = spark.range(2_000).select((F.col("id") % 500).alias("key"), "id")
    assert SlicedWindow.fit(df, ["key"], ["id"]).cuts == ()
