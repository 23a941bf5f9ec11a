"""Tests for bed census, recent utilization, the LACE index and follow-up care, using hand-computed results."""

from datetime import date

from tests.support import collect_by_key, day, make_stay, collect_tuples, write_tables
from wardcast.clinical.continuity import lace_points
from wardcast.plans import exploration, outcomes, preparation
from wardcast.sources.warehouse import read_tables


def test_census_includes_days_without_events_and_counts_open_stays_separately(
    spark, tmp_path
):
    stays = [
        make_stay("three nights", "a", 0.5, 3.5, organization="h"),
        make_stay("never closed", "b", 1.5, None, organization="h"),
        make_stay("day case", "c", 5.2, 5.8, organization="h"),
        make_stay("reversed", "d", 9, 8, organization="h"),
    ]
    census_df = exploration.daily_bed_census(
        spark, write_tables(tmp_path, encounters=stays)
    )
    counts = collect_by_key(
        census_df,
        "census_day",
        "admissions",
        "discharges",
        "occupied_beds",
        "open_stays",
    )
    assert counts == {
        date(2020, 1, 1): (1, 0, 1, 0),
        date(2020, 1, 2): (1, 0, 1, 1),
        date(2020, 1, 3): (0, 0, 1, 1),
        date(2020, 1, 4): (0, 1, 0, 1),
        date(2020, 1, 5): (0, 0, 0, 1),
        date(2020, 1, 6): (1, 1, 0, 1),
    }


def test_recent_acute_use_applies_lookback_windows_to_exact_timestamps(spark, tmp_path):
    stays = [
        make_stay("morning", "a", 0.25, 0.3, encounterclass="emergency"),
        make_stay("evening", "a", 0.75, 2),
        make_stay("30 days after morning", "a", 30.25, 30.3),
        make_stay("a second later", "a", 30.25 + 1 / 86_400, 31),
        make_stay("next year", "a", 365.5, 366),
        make_stay("undated", "a", None, 1),
        make_stay("nobody's", None, 0, 1),
        make_stay("nobody's either", None, 1, 2),
    ]
    utilization_df = exploration.recent_acute_use(
        spark, write_tables(tmp_path, encounters=stays)
    )
    assert collect_by_key(
        utilization_df.drop("patient_id"), *utilization_df.drop("patient_id").columns
    ) == {
        "morning": (0, 0, 0),
        "evening": (1, 1, 1),
        "30 days after morning": (2, 2, 1),
        "a second later": (2, 3, 1),
        "next year": (0, 3, 0),
        **dict.fromkeys(["undated", "nobody's", "nobody's either"], (0, 0, 0)),
    }


def test_lace_comorbidity_score_uses_highest_severity_and_caps_at_five(spark, tmp_path):
    cases = {
        "look-alikes": (["Prediabetes", "Heatstroke", "Hypertension"], 0),
        "graver form": (["Diabetes", "Diabetic neuropathy"], 2),
        "three": (["COPD", "Old myocardial infarction"], 3),
        "four": (["Dementia", "Stroke"], 5),
        "many": (["Metastatic cancer", "End-stage renal disease"], 5),
    }
    conditions = [
        {"patient_id": name, "description": description, "start_date": date(2019, 1, 1)}
        for name, (descriptions, _) in cases.items()
        for description in descriptions
    ]
    stays = [make_stay(name, name, 0, 0.5) for name in cases]
    stays += [
        make_stay(f"visit {n}", "often", n / 10, 8, encounterclass="emergency")
        for n in range(6)
    ]
    data_dir = write_tables(tmp_path, encounters=stays, conditions=conditions)
    points_df = lace_points(*read_tables(spark, data_dir, "encounters", "conditions"))
    assert collect_by_key(points_df, "encounter_id", "lace_points") == {
        **{name: expected for name, (_, expected) in cases.items()},
        **{f"visit {n}": 5 + 3 + min(n, 4) for n in range(6)},
    }


def test_discharge_with_null_patient_id_is_kept_without_follow_up(spark, tmp_path):
    stays = [
        make_stay("known", "a", 0, 1),
        make_stay("unknown", None, 0, 1),
        *[
            make_stay(f"visit of {patient_id}", patient_id, 3, 3, encounterclass="home")
            for patient_id in ("a", None)
        ],
    ]
    follow_up_df = outcomes.follow_up_after_discharge(
        spark, write_tables(tmp_path, encounters=stays)
    )
    assert collect_by_key(
        follow_up_df, "encounter_id", "follow_up_date", "followed_up"
    ) == {
        "known": (day(3), 1),
        "unknown": (None, 0),
    }


def test_feature_screening_distinguishes_one_cent_differences(spark, tmp_path):
    stays = [
        make_stay("no return", "a", 0, 1, total_claim_cost=20_000_000.00),
        make_stay("returns", "b", 0, 1, total_claim_cost=20_000_000.01),
        make_stay("the return", "b", 5, None),
    ]
    patients = [{"patient_id": patient_id} for patient_id in "ab"]
    data_dir = write_tables(tmp_path, patients=patients, encounters=stays)
    screening_df = preparation.feature_screening(spark, data_dir)
    assert ("total_claim_cost", 2, 1.0) in collect_tuples(screening_df)
