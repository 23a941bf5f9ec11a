import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    FAST_BOOSTING_PARAMS,
    assert_same_rows,
    collect_by_key,
    day,
    run_sql_definition,
    make_stay,
    collect_tuples,
    write_tables,
)
from wardcast.clinical.cohort import LABEL
from wardcast.ml import models, preprocessing, screening
from wardcast.ml.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from wardcast.ml.models import RiskModel, TrainingSet
from wardcast.ml.splits import filter_by_fold
from wardcast.plans.first_day import score_before_discharge
from wardcast.plans.preparation import folded_matrix, one_hot_encode
from wardcast.plans.scoring import explain_risk_scores
from wardcast.sources.folders import Location


def fit_reference_baseline(
    train_pdf: pd.DataFrame, rows: pd.DataFrame
) -> tuple[np.ndarray, dict]:
    """Fit the logistic baseline by Newton's method; return scores for ``rows`` and coefficients."""
    transforms = {("intercept", None): lambda pdf: np.ones(len(pdf))}
    for name in NUMERIC_FEATURES:
        median = train_pdf[name].median()
        imputed = train_pdf[name].fillna(median)
        stats = (median, imputed.mean(), imputed.std(ddof=0) or 1)
        transforms[name, None] = (
            lambda pdf, n=name, s=stats: (pdf[n].fillna(s[0]) - s[1]) / s[2]
        )
    for name in CATEGORICAL_FEATURES:
        mode = train_pdf[name].mode()[0]
        for level in train_pdf[name].dropna().unique():
            transforms[name, level] = (
                lambda pdf, n=name, m=mode, v=level: pdf[n].fillna(m) == v
            )
    x, x_score = (
        np.column_stack([fn(pdf) for fn in transforms.values()])
        for pdf in (train_pdf, rows)
    )

    y = train_pdf[LABEL].to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag(np.r_[0.0, np.ones(len(transforms) - 1)])
    beta = np.zeros(len(transforms))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * (weights * p * (1 - p))) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)
    return 1 / (1 + np.exp(-x_score @ beta)), dict(zip(transforms, beta))


def log_odds(score_col: str):
    return F.log(F.col(score_col) / (1 - F.col(score_col)))


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return folded_matrix(spark, sample_dir)


@pytest.fixture(scope="module")
def training_set(rows) -> TrainingSet:
    return TrainingSet.prepare(filter_by_fold(rows, "train"))


@pytest.fixture(scope="module")
def baseline(training_set) -> RiskModel:
    return training_set.fit_logistic()


@pytest.fixture(scope="module")
def boosted(training_set) -> RiskModel:
    return training_set.fit_boosted_trees(FAST_BOOSTING_PARAMS)


def test_odds_ratios_match_reference_per_feature_and_category(sample_dir, baseline):
    matrix_pdf = run_sql_definition("folded_matrix", sample_dir).to_pandas()
    _, coefficients = fit_reference_baseline(
        matrix_pdf[matrix_pdf["fold"] == "train"], matrix_pdf
    )
    del coefficients["intercept", None]

    ratios = collect_tuples(screening.compute_odds_ratios(baseline))
    actual = {(name, level): ratio for name, level, _, ratio in ratios}
    assert actual == pytest.approx(
        {k: np.exp(beta) for k, beta in coefficients.items()}, rel=0.02
    )


@pytest.mark.parametrize("name", ["baseline", "boosted"])
def test_save_and_load_preserves_scores_including_for_unseen_values(
    spark, request, rows, tmp_path, name
):
    model = request.getfixturevalue(name)
    edge_values = {
        "county": F.lit("Nowhere"),
        "age": F.lit(None),
        "discharge_bmi": F.lit(float("inf")),
    }
    unseen_df = rows.withColumns(edge_values).withColumn(
        "encounter_id", F.upper("encounter_id")
    )
    input_df = rows.unionByName(unseen_df).select("encounter_id", *FEATURES)

    model.save(Location(spark, str(tmp_path)))
    loaded_model = RiskModel.load(Location(spark, str(tmp_path)))
    scores = collect_by_key(loaded_model.score(input_df), "encounter_id", "risk_score")
    assert scores == collect_by_key(model.score(input_df), "encounter_id", "risk_score")
    assert all(0 <= score <= 1 for score in scores.values())


def test_boosted_trees_are_independent_of_partitioning_and_row_order(rows, boosted):
    shuffled_df = (
        filter_by_fold(rows, "train")
        .repartition(5)
        .sortWithinPartitions("total_claim_cost")
    )
    retrained = TrainingSet.prepare(shuffled_df).fit_boosted_trees(FAST_BOOSTING_PARAMS)
    assert_same_rows(
        retrained.score(filter_by_fold(rows, "train")),
        boosted.score(filter_by_fold(rows, "train")),
    )


def make_cost_driven_readmissions(
    num_patients: int, first_day: int = 0
) -> dict[str, list[dict]]:
    """Build tables where every second patient has a high-cost stay and an open readmission."""
    patient_ids = [f"p{first_day}-{i}" for i in range(num_patients)]
    return {
        "patients": [{"patient_id": patient_id} for patient_id in patient_ids],
        "encounters": [
            *[
                make_stay(
                    patient_id,
                    patient_id,
                    first_day,
                    first_day + 1,
                    total_claim_cost=100.0 * (i % 2),
                )
                for i, patient_id in enumerate(patient_ids)
            ],
            *[
                make_stay(f"{patient_id} again", patient_id, first_day + 5, None)
                for patient_id in patient_ids[1::2]
            ],
        ],
    }


def test_one_hot_encoding_matches_sql_when_levels_exceed_broadcast_limit(
    spark, odd_dir, as_at_scale, monkeypatch
):
    monkeypatch.setattr(preprocessing, "MAX_BROADCAST_LEVEL_BYTES", 0)
    assert_same_rows(
        one_hot_encode(spark, odd_dir), run_sql_definition("one_hot_encode", odd_dir)
    )


def test_first_day_scores_use_early_observations_without_data_leakage(spark, tmp_path):
    def make_bmi_observation(encounter_id: str, day_offset: float, value: str) -> dict:
        base_fields = {"encounter_id": encounter_id, "description": "Body Mass Index"}
        return base_fields | {"observed_at": day(day_offset), "value_text": value}

    tables = make_cost_driven_readmissions(80)
    early = [
        make_bmi_observation(f"p0-{n}", 0.5, "40" if n % 4 == 1 else "20")
        for n in range(80)
    ]
    late = [make_bmi_observation(f"p0-{n}", 1, "99") for n in range(1, 80, 2)]
    data_dir = write_tables(tmp_path, **tables, observations=early + late)
    scored_pdf = score_before_discharge(
        spark, data_dir, data_dir, FAST_BOOSTING_PARAMS
    ).toPandas()

    assert scored_pdf["fold"].value_counts().to_dict() == {
        "train": 64,
        "open": 40,
        "test": 16,
    }
    assert (scored_pdf[LABEL].isna() == (scored_pdf["fold"] == "open")).all()
    scores = scored_pdf.groupby("max_bmi")["risk_score"].agg(["min", "max"])
    assert list(scores.index) == [20, 40] and (scores["min"] == scores["max"]).all()
    assert (
        scores["max"][20] < 0.5 < scores["max"][40]
        and scored_pdf["risk_score"].notna().all()
    )
    assert (tmp_path / "first_day_models" / "metrics.json").exists()
    assert not (tmp_path / "models").exists()
