"""Tests for the clinical rules, each using a minimal set of rows."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    run_sql_definition,
    make_stay,
    collect_tuples,
    write_tables,
)
from wardcast.clinical.cohort import LABEL
from wardcast.plans import exploration, features, outcomes


def test_label_uses_exact_gap_while_days_to_readmission_is_truncated(spark, tmp_path):
    stays = [
        make_stay("exactly 30", "a", 0, 1),
        make_stay("just over 30", "a", 31, 32),
        make_stay("overlapped", "a", 62.4, 70),
        make_stay("last", "a", 69.1, 71),
        make_stay("not acute", "a", 72, 73, encounterclass="Inpatient"),
    ]
    base_df = features.readmission_base(spark, write_tables(tmp_path, encounters=stays))
    assert collect_by_key(base_df, "encounter_id", "days_to_readmission", LABEL) == {
        "exactly 30": (30, 1),
        "just over 30": (30, 0),
        "overlapped": (0, 1),
        "last": (None, 0),
    }


def test_timeline_includes_stays_with_null_start_or_stop(spark, tmp_path):
    stays = [
        make_stay("no start", None, None, 1),
        make_stay("open", None, 5, None),
        make_stay("tie b", None, 99, 100),
        make_stay("tie a", None, 99, 100),
    ]
    base_df = features.readmission_base(spark, write_tables(tmp_path, encounters=stays))
    actual = collect_by_key(base_df, "encounter_id", "prior_visits", LABEL)
    assert actual == {"no start": (0, 1), "tie a": (2, 1), "tie b": (3, 0)}


def test_active_condition_interval_includes_start_date_and_excludes_stop_date(
    spark, tmp_path
):
    def make_condition(code, description, start, stop):
        interval = {
            "start_date": day(start).date(),
            "stop_date": stop and day(stop).date(),
        }
        return {"patient_id": "a", "code": code, "description": description, **interval}

    data_dir = write_tables(
        tmp_path,
        encounters=[
            make_stay("before", "a", 9.9, 11),
            make_stay("first", "a", 10, 11),
            make_stay("last", "a", 20, 21),
        ],
        conditions=[
            *[make_condition("1", "Prediabetes", 10, 20)] * 2,
            make_condition(None, "HEART FAILURE", 10, None),
            make_condition("2", "Hypertension", 15, 5),
        ],
    )
    flags = ("has_diabetes", "has_hypertension", "has_heart_failure")
    active_conditions_df = features.active_conditions_acute(spark, data_dir)
    assert collect_by_key(
        active_conditions_df, "encounter_id", "active_conditions_count", *flags
    ) == {
        "before": (0, 0, 0, 0),
        "first": (2, 1, 0, 1),
        "last": (0, 0, 0, 1),
    }
    lifetime_flags = collect_by_key(
        exploration.chronic_flags_ever(spark, data_dir), "encounter_id", *flags
    )
    assert set(lifetime_flags.values()) == {(1, 1, 1)}


def test_nested_stay_does_not_end_episode(spark, tmp_path):
    intervals = [(0, 10), (1, 2), (10, 12), (42, 43), (80, 81), (90, 85)]
    stays = [
        make_stay(str(index), "a", *interval)
        for index, interval in enumerate(intervals)
    ]
    episodes_df = outcomes.merge_overlapping_stays(
        spark, write_tables(tmp_path, encounters=stays)
    )
    assert collect_by_key(
        episodes_df, "episode_start", "episode_stop", "stay_count", "readmitted_30d"
    ) == {
        day(0): (day(12), 3, 1),
        day(42): (day(43), 1, 0),
        day(80): (day(81), 1, 0),
    }


def test_readmission_chain_spans_multiple_slices(spark, tmp_path, as_at_scale):
    stays = [
        make_stay(f"{n:03d}", "a", 10 * n, 10 * n + 1, total_claim_cost=0.1)
        for n in range(300)
    ]
    chains_df = outcomes.readmission_chains(
        spark, write_tables(tmp_path, encounters=stays)
    )
    assert collect_tuples(chains_df) == [
        ("000", "299", "a", 300, day(0), day(2_991), 30.0)
    ]


def test_survival_curve_censors_deceased_patients(spark, tmp_path):
    patients = [
        {"patient_id": "died", "deathdate": date(2020, 1, 4)},
        {"patient_id": "back"},
    ]
    stays = [
        make_stay("before death", "died", 0, 1),
        make_stay("before return", "back", 0, 1),
        make_stay("return", "back", 6, 7),
        make_stay("end of the data", "unknown", 0, 99),
    ]
    data_dir = write_tables(tmp_path, patients=patients, encounters=stays)
    curve_df = outcomes.time_to_readmission(spark, data_dir)
    curve_by_day = collect_by_key(
        curve_df, "days_since_discharge", "at_risk", "returned", "share_not_returned"
    )
    assert (
        curve_by_day.items()
        >= {2: (3, 0, 1), 3: (2, 0, 1), 5: (2, 1, 0.5), 90: (1, 0, 0.5)}.items()
    )


@pytest.fixture(scope="module")
def stored_views(spark, odd_dir, tmp_path_factory) -> str:
    views_dir = str(tmp_path_factory.mktemp("views"))
    features.build_feature_views(spark, odd_dir, views_dir)
    return views_dir


@pytest.mark.parametrize("view", features.FEATURE_VIEWS)
def test_new_session_reads_materialized_view_by_name(
    spark, odd_dir, stored_views, view
):
    new_session = spark.newSession()
    features.register_views(new_session, stored_views)
    assert_same_rows(new_session.table(view), run_sql_definition(view, odd_dir))
