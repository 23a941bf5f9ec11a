"""Healthcare utilization and cost metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.clinical.cohort import acute, filter_by_class
from wardcast.functions.numbers import flag, round_aggregate
from wardcast.functions.times import age_in_years, days_between, utc_date
from wardcast.operators.joins import salted_join
from wardcast.operators.ordered import group_sum, count_before, with_window_measures


def summarise_encounters_by_class(encounters: DataFrame) -> DataFrame:
    """Return the encounter count and total claim cost by raw class value, highest count first."""
    return (
        encounters.groupBy("encounterclass")
        .agg(
            F.count("*").alias("total_encounters"),
            round_aggregate(F.sum("total_claim_cost"), 2).alias("aggregate_cost"),
        )
        .orderBy(F.desc("total_encounters"))
    )


def summarise_patients_by_demographics(patients: DataFrame) -> DataFrame:
    """Return the patient count and mean lifetime expenses by raw race and gender values."""
    return (
        patients.groupBy("race", "gender")
        .agg(
            F.count("*").alias("patient_count"),
            round_aggregate(F.avg("healthcare_expenses"), 2).alias(
                "avg_lifetime_expenses"
            ),
        )
        .orderBy("race", F.desc("patient_count"))
    )


def high_utilizers(
    patients: DataFrame, encounters: DataFrame, visit_count_threshold: int = 3
) -> DataFrame:
    """Return known patients with over ``visit_count_threshold`` acute visits, most visits first."""
    return (
        acute(encounters)
        .groupBy("patient_id")
        .agg(F.count("*").alias("total_acute_visits"))
        .filter(F.col("total_acute_visits") > visit_count_threshold)
        .join(patients, "patient_id")
        .select("patient_id", "gender", "total_acute_visits")
        .orderBy(F.desc("total_acute_visits"))
    )


def compute_ages_at_encounter(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute the patient's age at each encounter that has a matching patient."""
    joined = salted_join(
        encounters, patients, "patient_id", "inner", spread_by=["encounter_id"]
    )
    return joined.select(
        "encounter_id",
        "patient_id",
        F.col("start_time").alias("encounter_date"),
        "birthdate",
        age_in_years("birthdate", "start_time").alias("age_at_encounter"),
    )


def compute_inpatient_length_of_stay(encounters: DataFrame) -> DataFrame:
    """Compute days per inpatient stay: null if still open, negative if its times are reversed."""
    return filter_by_class(encounters, ["inpatient"]).select(
        "encounter_id",
        days_between("start_time", "stop_time").alias("length_of_stay_days"),
    )


def compute_bed_census(encounters: DataFrame) -> DataFrame:
    """Compute each hospital's end-of-day (UTC) inpatient census from its first to its last event.

    ``occupied_beds`` counts stays with a later discharge. Stays with no stop time may or may not
    still occupy a bed, so they are counted separately in ``open_stays``. Stays with a stop time
    before the start time are excluded.
    """
    stays = filter_by_class(encounters, ["inpatient"]).filter(
        F.isnotnull("organization")
        & (F.col("start_time") <= F.coalesce("stop_time", "start_time"))
    )
    stay_events = F.posexplode(F.array("start_time", "stop_time")).alias(
        "end", "moment"
    )
    daily_counts = (
        stays.select("organization", "stop_time", stay_events)
        .filter(F.isnotnull("moment"))
        .groupBy("organization", utc_date("moment").alias("day"))
        .agg(
            F.count_if(F.col("end") == 0).alias("admissions"),
            F.count_if(F.col("end") == 1).alias("discharges"),
            F.count_if(F.isnull("stop_time")).alias("opened"),
        )
    )
    # After aggregation, even the largest hospital's window partition has at most one row per day.
    hospital_window = Window.partitionBy("organization").orderBy("day")
    epoch_day = F.unix_date("day")
    occupancy_delta = F.col("admissions") - F.col("opened") - F.col("discharges")
    census_columns = {
        "occupied_beds": F.sum(occupancy_delta).over(hospital_window),
        "open_stays": F.sum("opened").over(hospital_window),
        "quiet_days": F.coalesce(
            F.lead(epoch_day).over(hospital_window) - epoch_day - 1, F.lit(0)
        ),
    }
    day_offset = F.col("days_on")
    return (
        daily_counts.withColumns(census_columns)
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "organization",
            F.date_add("day", day_offset).alias("census_day"),
            (F.col("admissions") * flag(day_offset == 0)).alias("admissions"),
            (F.col("discharges") * flag(day_offset == 0)).alias("discharges"),
            "occupied_beds",
            "open_stays",
        )
    )


def compute_cost_concentration(
    encounters: DataFrame, top_percents: Sequence[int] = (1, 5, 10, 20, 50, 100)
) -> DataFrame:
    """Compute acute-care cost and cost share for the top N percent of billed patients by cost."""
    patient_costs = (
        acute(encounters)
        .dropna(subset=["patient_id", "total_claim_cost"])
        .groupBy("patient_id")
        .agg(F.sum("total_claim_cost").alias("spent"))
    )
    ranked = with_window_measures(
        patient_costs.withColumns(
            {"cohort": F.lit("acute"), "descending": -F.col("spent")}
        ),
        ["cohort"],
        ["descending", "patient_id"],
        costlier=count_before(),
        patients=group_sum(F.lit(1)),
        all_spent=group_sum("spent"),
    )
    return (
        ranked.withColumn("top_percent", F.explode(F.lit(list(top_percents))))
        .filter(100 * F.col("costlier") < F.col("top_percent") * F.col("patients"))
        .groupBy("top_percent")
        .agg(
            F.count("*").alias("patient_count"),
            round_aggregate(F.sum("spent"), 2).alias("total_cost"),
            F.try_divide(F.sum("spent"), F.max("all_spent")).alias("cost_share"),
        )
        .orderBy("top_percent")
    )
