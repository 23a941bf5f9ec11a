"""Diagnosis analytics: condition burden at admission, chronic diseases and comorbidities."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.clinical.cohort import LABEL, with_timeline_measures, readmission_base
from wardcast.functions.numbers import flag, round_aggregate
from wardcast.functions.text import contains_ignore_case
from wardcast.functions.times import utc_midnight
from wardcast.operators.itemsets import frequent_sets
from wardcast.operators.joins import join_with_duplicates, salted_join, splittable_join
from wardcast.operators.ordered import WindowMeasure, running_sum
from wardcast.sources.scratch import materialize

# Chronic disease flag -> substring to match in the condition description.
CHRONIC_DISEASES = {
    "has_diabetes": "diabetes",
    "has_hypertension": "hypertension",
    "has_heart_failure": "heart failure",
}

BURDEN_COLUMNS = ("active_conditions_count", *CHRONIC_DISEASES)

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_SKETCH_BITS = 13


def burden_changes(conditions: DataFrame) -> DataFrame:
    """Compute daily condition burden deltas with :func:`compute_daily_condition_deltas`.

    Rows with a null code are excluded from the active count but can still set a disease flag.
    """
    predicates = {
        name: contains_ignore_case("description", term)
        for name, term in CHRONIC_DISEASES.items()
    }
    return compute_daily_condition_deltas(
        conditions, {"active_conditions_count": F.isnotnull("code"), **predicates}
    )


def compute_daily_condition_deltas(
    conditions: DataFrame, predicates: Mapping[str, Column]
) -> DataFrame:
    """Compute the net change in each patient's active condition counts at the start of each day.

    Each named predicate produces a ``_<name>`` column. A condition is active from its start date
    (inclusive) to its stop date (exclusive).
    """
    valid_conditions = conditions.dropna(subset=["patient_id", "start_date"]).filter(
        F.isnull("stop_date") | (F.col("stop_date") > F.col("start_date"))
    )
    boundary_events = F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("step")),
        F.struct(F.col("stop_date").alias("day"), F.lit(-1).alias("step")),
    )
    return (
        valid_conditions.withColumns(
            {name: flag(predicate) for name, predicate in predicates.items()}
        )
        .select("patient_id", *predicates, F.inline(boundary_events))
        .filter(F.isnotnull("day"))
        .groupBy("patient_id", utc_midnight("day").alias("start_time"))
        .agg(
            *[
                F.sum(F.col(name) * F.col("step")).alias(f"_{name}")
                for name in predicates
            ]
        )
    )


def burden_measures() -> dict[str, WindowMeasure]:
    """Return window measures that count active conditions, overall and per chronic disease.

    Running sums of :func:`burden_changes` over the timeline avoid a many-to-many join between
    each patient's stays and conditions.
    """
    return {name: running_sum(f"_{name}") for name in BURDEN_COLUMNS}


def with_disease_flags(stays_with_burden: DataFrame) -> DataFrame:
    """Convert the active condition count for each chronic disease to a 0/1 flag."""
    return stays_with_burden.withColumns(
        {name: flag(F.col(name) > 0) for name in CHRONIC_DISEASES}
    )


def compute_burden_at_admission(stays: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return each stay's active condition count and chronic disease flags, defaulting to 0."""
    stays_with_burden = with_timeline_measures(
        stays, burden_changes(conditions), **burden_measures()
    )
    return with_disease_flags(stays_with_burden).select("encounter_id", *BURDEN_COLUMNS)


def compute_lifetime_chronic_flags(
    encounters: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Flag each encounter using the patient's full history, including later diagnoses."""
    flags = {
        name: contains_ignore_case("description", term)
        for name, term in CHRONIC_DISEASES.items()
    }
    lifetime_flags = (
        conditions.withColumns(flags)
        .filter(" or ".join(flags))
        .groupBy("patient_id")
        .agg(*[F.bool_or(name).alias(name) for name in flags])
    )
    return salted_join(
        encounters, lifetime_flags, "patient_id", "left", spread_by=["encounter_id"]
    ).select(
        "encounter_id", *[flag(F.col(name)).alias(name) for name in CHRONIC_DISEASES]
    )


def high_cost_conditions(
    conditions: DataFrame,
    encounters: DataFrame,
    patient_threshold: int = 10,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` costliest conditions with more than ``patient_threshold`` patients.

    Each condition row contributes the full claim cost of its encounter.
    """
    claim_costs = encounters.select("encounter_id", "total_claim_cost")
    diagnoses = conditions.select("encounter_id", "patient_id", "description")
    return (
        join_with_duplicates(diagnoses, {"encounter_id": claim_costs}, "inner")
        .groupBy(F.col("description").alias("condition_name"))
        .agg(
            F.count_distinct("patient_id").alias("patient_count"),
            round_aggregate(F.sum("total_claim_cost"), 2).alias("total_cost"),
        )
        .filter(F.col("patient_count") > patient_threshold)
        .orderBy(F.desc("total_cost"), "condition_name")
        .limit(top_n)
    )


def estimate_patients_per_code(conditions: DataFrame) -> DataFrame:
    """Estimate distinct patients per code and onset year; a null year marks the all-years total.

    The totals are computed by merging yearly HyperLogLog sketches, so the table is scanned once.
    """
    yearly_sketches = (
        conditions.dropna(subset=["code", "patient_id", "start_date"])
        .groupBy("code", F.year("start_date").alias("onset_year"))
        .agg(
            F.count("*").alias("condition_rows"),
            # Hash first, because the sketch would otherwise skip empty-string IDs.
            F.hll_sketch_agg(F.xxhash64("patient_id"), _SKETCH_BITS).alias("patients"),
        )
    )
    return yearly_sketches.groupingSets(
        [["code", "onset_year"], ["code"]], "code", "onset_year"
    ).agg(
        F.sum("condition_rows").alias("condition_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
    )


def find_frequent_comorbidity_sets(
    conditions: DataFrame,
    encounters: DataFrame,
    min_percent: int = 1,
    min_patients: int = 5,
    max_codes: int = 4,
) -> DataFrame:
    """Find frequent itemsets of condition codes, with total and readmitted patient counts.

    An itemset's support must reach both ``min_patients`` and ``min_percent`` percent of all
    diagnosed patients.
    """
    patient_codes = conditions.select("patient_id", "code").dropna().distinct()
    diagnoses = materialize(patient_codes, "diagnoses")
    total_patients = diagnoses.select("patient_id").distinct().count()
    min_support = max(min_patients, -(-total_patients * min_percent // 100))

    frequent_codes = (
        diagnoses.groupBy("code").count().filter(F.col("count") >= min_support)
    )
    patient_labels = (
        readmission_base(encounters)
        .groupBy("patient_id")
        .agg(F.max(LABEL).alias(LABEL))
    )
    # Few codes are frequent, so baskets stay small even for patients with many codes.
    baskets = (
        splittable_join(diagnoses, frequent_codes, "code", "left_semi")
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_list("code")).alias("items"))
        .filter(F.size("items") > 1)
        .join(patient_labels, "patient_id", "left")
        .groupBy("items")
        .agg(
            F.count("*").alias("patient_count"),
            F.count_if(F.col(LABEL) == 1).alias("readmitted_patients"),
        )
    )
    itemsets = frequent_sets(
        materialize(baskets, "baskets"),
        support="patient_count",
        min_support=min_support,
        max_size=max_codes,
        totals=["readmitted_patients"],
    )
    return itemsets.withColumnRenamed("members", "codes")
