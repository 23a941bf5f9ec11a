"""Blood pressure and body mass index, read from free-text observations.

Observations are the largest table and one stay can hold a good part of them, so they are filtered
and, where their times do not matter, summed per encounter before they meet another table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.text import parse_leading_number, contains_ignore_case
from wardcast.functions.times import days_between, utc_date

# Descriptions are matched by case-insensitive substring for systolic readings, exactly for BMI.
SYSTOLIC_TERM = "systolic blood pressure"
BMI_DESCRIPTION = "Body Mass Index"


def is_systolic() -> Column:
    return contains_ignore_case("description", SYSTOLIC_TERM)


def is_bmi() -> Column:
    return F.col("description") == BMI_DESCRIPTION


def extract_vital_readings(observations: DataFrame) -> DataFrame:
    """Parse vital readings with a non-null value into numeric ``systolic`` and ``bmi`` columns."""
    value = parse_leading_number("value_text")
    return observations.filter(
        F.isnotnull("value_text") & (is_bmi() | is_systolic())
    ).select(
        "encounter_id",
        "observed_at",
        F.when(~is_bmi(), value).alias("systolic"),
        F.when(is_bmi(), value).alias("bmi"),
    )


def aggregate_vitals_by_encounter(observations: DataFrame) -> DataFrame:
    """Return mean systolic pressure and maximum BMI per encounter id with a value for either."""
    return (
        extract_vital_readings(observations)
        .groupBy("encounter_id")
        .agg(
            F.avg("systolic").alias("avg_systolic_bp"),
            F.max("bmi").alias("discharge_bmi"),
        )
    )


def vital_totals(observations: DataFrame) -> DataFrame:
    """Compute partial aggregates per encounter id, to be combined by :func:`merge_vital_totals`."""
    systolic_aggs = F.sum("systolic").alias("sum"), F.count("systolic").alias("count")
    return (
        extract_vital_readings(observations)
        .groupBy("encounter_id")
        .agg(*systolic_aggs, F.max("bmi").alias("bmi"))
    )


def merge_vital_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into the same result as :func:`aggregate_vitals_by_encounter`."""
    avg_systolic = F.try_divide(F.sum("sum"), F.sum("count")).alias("avg_systolic_bp")
    return totals.groupBy("encounter_id").agg(
        avg_systolic, F.max("bmi").alias("discharge_bmi")
    )


def aggregate_vitals_by_stay(stays: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per stay with both vitals, null where there is no reading."""
    return stays.select("encounter_id").join(
        aggregate_vitals_by_encounter(observations), "encounter_id", "left"
    )


def explode_first_24h_dates(stays: DataFrame) -> DataFrame:
    """Explode each stay into one row per UTC ``day`` that its first 24 hours can overlap."""
    admission_date = utc_date("start_time")
    day = F.explode(F.array(admission_date, F.date_add(admission_date, 1))).alias("day")
    return stays.select("encounter_id", "start_time", day)


def first_day_vitals(stays: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate the readings from each stay's first 24 hours, omitting stays with none.

    ``readings`` is the output of :func:`extract_vital_readings` plus a ``day`` column. Including
    ``day`` in the join key distributes a very long stay's readings across tasks to reduce skew.
    """
    joined = readings.join(explode_first_24h_dates(stays), ["encounter_id", "day"])
    days_since_admission = days_between("start_time", "observed_at")
    return (
        joined.filter((days_since_admission >= 0) & (days_since_admission < 1))
        .groupBy("encounter_id")
        .agg(
            F.count("systolic").alias("systolic_readings"),
            F.avg("systolic").alias("avg_systolic_bp"),
            F.max("bmi").alias("max_bmi"),
        )
    )


def mean_systolic_pressure(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Return mean systolic pressure per encounter with a reading, null if none has a value."""
    avg_systolic = F.avg(parse_leading_number("value_text")).alias("avg_systolic_bp")
    return _aggregate_by_known_encounter(
        encounters, observations.filter(is_systolic()), avg_systolic
    )


def max_bmi_by_encounter(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Return maximum BMI per encounter with a reading, null if none has a value."""
    max_bmi = F.max(parse_leading_number("value_text")).alias("discharge_bmi")
    return _aggregate_by_known_encounter(
        encounters, observations.filter(is_bmi()), max_bmi
    )


def _aggregate_by_known_encounter(
    encounters: DataFrame, observations: DataFrame, agg_expr: Column
) -> DataFrame:
    aggregated = observations.groupBy("encounter_id").agg(agg_expr)
    return aggregated.join(encounters.select("encounter_id"), "encounter_id")
