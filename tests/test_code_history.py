"""Tests for pre-discharge code history features across time slice boundaries."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    day,
    run_sql_definition,
    make_stay,
    write_tables,
)
from wardcast.operators.ordered import MIN_SLICE_ROWS_SETTING
from wardcast.plans.features import code_history_features
from wardcast.session import settings


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write one patient with few records and one with duplicate observations and daily discharges."""
    discharges = [
        ("few", 400),
        ("few", 400),
        ("few", 1_300),
        *(("many", n) for n in range(1_200)),
    ]
    observations = [("few", n) for n in (34, 35, 35, 399, 400)]
    observations += [("many", 7 * n) for n in range(99)] * 3
    return write_tables(
        tmp_path_factory.mktemp("history"),
        patients=[{"patient_id": "few"}, {"patient_id": "many"}],
        encounters=[
            make_stay(f"e{n}", patient_id, end - 1, end)
            for n, (patient_id, end) in enumerate(discharges)
        ],
        observations=[
            {"patient_id": p, "code": "1", "observed_at": day(n)}
            for p, n in observations
        ],
    )


def test_lookback_window_is_exactly_one_year_across_slices(
    spark, data_dir, as_at_scale
):
    expected = run_sql_definition("code_history_features", data_dir)
    assert_same_rows(code_history_features(spark, data_dir), expected)


def test_codes_are_shuffled_once_as_events_and_once_as_counts(
    spark, data_dir, as_at_scale, capsys
):
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 100_000}):
        code_history_features(spark, data_dir).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\bcode#", capsys.readouterr().out)) == 2
    )
