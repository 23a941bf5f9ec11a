import json
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    collect_by_key,
    make_stay,
    collect_tuples,
    write_tables,
)
from wardcast.catalog import discover_jobs
from wardcast.plans import reporting
from wardcast.session import settings
from wardcast.sources.warehouse import read_table


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("encounter_class_distribution", "total_encounters", True),
        ("high_cost_conditions", "total_cost", True),
        ("demographic_stratification", "race", False),
        ("high_utilizers", "total_acute_visits", True),
        ("readmission_rate_by_reason", "readmission_rate_pct", True),
        ("high_risk_roster", "readmission_risk_score", True),
        ("monthly_risk_trend", "discharge_month", False),
        ("risk_by_encounter_class", "avg_risk_score", True),
        ("risk_by_reason", "avg_risk_score", True),
        ("risk_by_county", "avg_risk_score", True),
    ],
)
def test_reports_are_sorted_with_nulls_as_lowest_values(
    spark, odd_dir, name, column, descending
):
    values = discover_jobs()[name](spark, odd_dir).toArrow()[column].to_pylist()
    ascending = reversed(values) if descending else values
    assert len(values) > 2
    assert all(
        low is None or (high is not None and low <= high)
        for low, high in pairwise(ascending)
    )


def test_risk_thresholds_apply_before_rounding(spark, tmp_path):
    scores = [0.79999, 0.8, 0.5, 0.49999, None]
    predictions = [
        {"prediction_id": n, "readmission_risk_score": s} for n, s in enumerate(scores)
    ]
    data_dir = write_tables(tmp_path, readmission_predictions=predictions)

    buckets = collect_by_key(
        reporting.risk_buckets(spark, data_dir), "risk_bucket", "encounter_count"
    )
    assert buckets == {"High Risk": 1, "Medium Risk": 2, "Low Risk": 2}
    roster_df = reporting.high_risk_roster(spark, data_dir)
    assert collect_tuples(roster_df.select("readmission_risk_score", "county")) == [
        (0.8, None)
    ]


def test_buckets_cover_all_predictions_and_roster_matches_high_risk_count(
    spark, sample_dir
):
    buckets = collect_by_key(
        reporting.risk_buckets(spark, sample_dir), "risk_bucket", "encounter_count"
    )
    predictions_df = read_table(spark, sample_dir, "readmission_predictions")
    trend_total_df = reporting.monthly_risk_trend(spark, sample_dir).agg(
        F.sum("total_encounters")
    )

    assert sum(buckets.values()) == predictions_df.count()
    assert buckets["High Risk"] == reporting.high_risk_roster(spark, sample_dir).count()
    assert (
        trend_total_df.first()[0]
        == predictions_df.dropna(subset="discharge_date").count()
    )


def test_publishing_dashboard_overwrites_larger_previous_export(
    spark, odd_dir, tmp_path
):
    dashboard_dir = tmp_path / "dashboard"
    with settings(spark, LARGE_SCALE_CONF):
        reporting.publish_dashboard_folder(spark, odd_dir, str(dashboard_dir))
    part_files = sorted(dashboard_dir.glob("high_risk_patients.csv/*.csv"))
    assert len(part_files) > 1
    assert pd.concat(map(pd.read_csv, part_files))[
        "readmission_risk_score"
    ].is_monotonic_decreasing

    prediction = {
        "encounter_id": "e",
        "model_version": "v",
        "readmission_risk_score": 0.9,
    }
    tables = {
        "readmission_predictions": [prediction],
        "encounters": [make_stay("e", "a", 0, 1)],
    }
    manifest_df = reporting.publish_dashboard_folder(
        spark, write_tables(tmp_path, **tables), str(dashboard_dir)
    )
    assert (
        collect_by_key(manifest_df, "path", "data_rows")["high_risk_patients.csv"] == 1
    )
    assert {path.name for path in dashboard_dir.glob("[!.]*")} == collect_by_key(
        manifest_df, "path", "data_rows"
    ).keys()
    metrics = json.loads((dashboard_dir / "metrics.json").read_text())
    assert metrics == {"v": {"roc_auc": None, "recall": None, "pr_auc": None}}
