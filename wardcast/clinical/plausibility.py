"""Plausibility checks for records with valid types and keys but impossible values.

These records are loaded and used in features unchanged, so review the violation counts before
relying on derived values such as length of stay or age.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.times import utc_date
from wardcast.operators.joins import join_with_duplicates, salted_join


def run_plausibility_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that can be evaluated and the rows that fail for each table and rule."""
    patients = tables["patients"]
    encounters = tables["encounters"]
    encounter_lookup = encounters.select(
        "encounter_id",
        "start_time",
        "stop_time",
        F.col("patient_id").alias("visiting_patient"),
    )

    def join_encounters(name: str, *time_columns: str) -> DataFrame:
        records = tables[name].select("encounter_id", "patient_id", *time_columns)
        return join_with_duplicates(records, {"encounter_id": encounter_lookup}, "left")

    admission_date = utc_date("start_time")
    observed_at = F.col("observed_at")
    claim_cost = F.col("total_claim_cost")
    has_patient_mismatch = F.col("patient_id") != F.col("visiting_patient")
    has_reversed_dates = F.col("stop_date") < F.col("start_date")
    results = [
        _count_violations(
            "patients",
            patients,
            death_before_birth=F.col("deathdate") < F.col("birthdate"),
        ),
        _count_violations(
            "encounters",
            salted_join(
                encounters, patients, "patient_id", "left", spread_by=["encounter_id"]
            ),
            stop_before_start=F.col("stop_time") < F.col("start_time"),
            before_birth=admission_date < F.col("birthdate"),
            after_death=admission_date > F.col("deathdate"),
            negative_claim=claim_cost < 0,
            coverage_above_claim=F.col("payer_coverage") > claim_cost,
        ),
        _count_violations(
            "observations",
            join_encounters("observations", "observed_at"),
            before_admission=observed_at < F.col("start_time"),
            after_discharge=observed_at > F.col("stop_time"),
            visit_of_other_patient=has_patient_mismatch,
        ),
        *[
            _count_violations(
                name,
                join_encounters(name, "start_date", "stop_date"),
                stop_before_start=has_reversed_dates,
                visit_of_other_patient=has_patient_mismatch,
            )
            for name in ("conditions", "medications")
        ],
    ]
    return reduce(DataFrame.unionByName, results)


def _count_violations(table: str, df: DataFrame, **rules: Column) -> DataFrame:
    rule_metrics = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.count(is_violation).alias("checked_rows"),
            F.count_if(is_violation).alias("failing_rows"),
        )
        for rule, is_violation in rules.items()
    ]
    return df.agg(F.array(*rule_metrics).alias("findings")).select(F.inline("findings"))
