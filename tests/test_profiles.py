import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest

from tests.support import run_sql_definition, table, collect_tuples
from wardcast.ml.features import NUMERIC_FEATURES
from wardcast.operators.profiles import profile_columns
from wardcast.plans.exploration import approx_condition_patients
from wardcast.plans.preparation import approx_feature_quantiles
from wardcast.sources.warehouse import read_table


@pytest.mark.parametrize(
    "sample_values", [10_000, 1_500, 3], ids=["whole", "bracket", "miss"]
)
def test_medians_are_exact_regardless_of_sample_size(spark, as_at_scale, sample_values):
    rng = Random(5)
    columns = {
        "smooth": [rng.lognormvariate(0, 2) for _ in range(2_000)],
        "two_halves": [0.0, 10.0] * 1_000,
        "sparse": [None] * 1_997 + [-4.0, 1.0, 9.0],
        "absent": [None] * 2_000,
    }
    df = table(
        spark, ", ".join(f"{name} double" for name in columns), *zip(*columns.values())
    )
    profiles = profile_columns(df, sample_values)

    assert profiles["smooth"].median == statistics.median(columns["smooth"])
    assert profiles["smooth"].variance == pytest.approx(
        statistics.pvariance(columns["smooth"])
    )
    assert profiles["two_halves"].median == 5.0
    assert (profiles["sparse"].median, profiles["sparse"].missing) == (1.0, 1_997)
    assert (profiles["absent"].median, profiles["absent"].present) == (None, 0)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_quantiles_are_within_rank_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matrix = run_sql_definition("ml_feature_matrix", data_dir)
    actual = collect_tuples(approx_feature_quantiles(spark, data_dir))

    assert len({(feature, percent) for feature, percent, *_ in actual}) == 5 * len(
        NUMERIC_FEATURES
    )
    for feature, percent, count, quantile in actual:
        values = sorted(matrix[feature].drop_null().to_pylist())
        assert count == len(values)
        if not values:
            assert quantile is None
            continue
        assert quantile in values
        assert bisect_left(values, quantile) <= (percent / 100 + 0.001) * count + 1
        assert bisect_right(values, quantile) >= (percent / 100 - 0.001) * count - 1


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_distinct_patients_per_diagnosis_are_within_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    conditions_df = read_table(spark, data_dir, "conditions")
    onsets_df = conditions_df.select("code", "start_date", "patient_id").dropna()
    patient_ids = defaultdict(list)
    for code, start_date, patient_id in collect_tuples(onsets_df):
        patient_ids[code, start_date.year].append(patient_id)
        patient_ids[code, None].append(patient_id)

    actual = collect_tuples(approx_condition_patients(spark, data_dir))
    assert len(actual) == len(patient_ids)
    for code, year, row_count, estimate in actual:
        assert row_count == len(patient_ids[code, year])
        assert estimate == pytest.approx(len(set(patient_ids[code, year])), rel=0.05)
