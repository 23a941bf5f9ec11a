"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from wardcast.catalog import discover_jobs


@pytest.fixture
def plan_of(spark, odd_dir, as_at_scale, capsys):
    def explain(job_name: str) -> str:
        discover_jobs()[job_name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "ml_feature_matrix",
        "active_conditions",
        "recent_acute_use",
        "readmission_chains",
        "time_to_readmission",
        "stored_score_metrics",
        "foreign_key_orphans",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(name))


def test_feature_matrix_scans_observations_once_with_column_pruning(plan_of):
    scans = re.findall(
        r"ReadSchema: struct<(.*value_text.*)>", plan_of("ml_feature_matrix")
    )
    assert scans == ["encounter_id:string,description:string,value_text:string"]


def test_filters_are_pushed_down_to_file_scans(plan_of):
    assert "In(encounterclass, [emergency,inpatient])" in plan_of("readmission_base")
    assert "EqualTo(description,Body Mass Index)" in plan_of("discharge_bmi")
    assert "GreaterThanOrEqual(readmission_risk_score,0.8)" in plan_of(
        "high_risk_roster"
    )


def test_jobs_without_vitals_do_not_scan_observations(plan_of):
    assert "value_text" not in plan_of("readmission_rate_by_comorbidity")
    assert "value_text" not in plan_of("class_weights")


def test_worklist_applies_partial_window_group_limit_before_shuffle(plan_of):
    plan = plan_of("follow_up_worklist")
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .* 20, Partial", plan)
