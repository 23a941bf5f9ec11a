"""Medication counts per encounter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEDICATION_COUNT = "unique_medications_prescribed"


def drugs_prescribed(medications: DataFrame) -> DataFrame:
    """Return distinct (encounter id, drug code) pairs, the minimal input for medication counts."""
    return medications.select("encounter_id", "code").distinct()


def count_medications_by_encounter(medications: DataFrame) -> DataFrame:
    """Count distinct drug codes for each encounter id that has a prescription."""
    return medications.groupBy("encounter_id").agg(
        F.count_distinct("code").alias(MEDICATION_COUNT)
    )


def with_medication_count(stays: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the count from :func:`count_medications_by_encounter` to each stay, defaulting to 0."""
    return stays.join(counts, "encounter_id", "left").fillna(0, [MEDICATION_COUNT])


def count_medications_by_stay(stays: DataFrame, medications: DataFrame) -> DataFrame:
    """Return one row per stay with its distinct medication count."""
    counts = count_medications_by_encounter(medications)
    return with_medication_count(stays.select("encounter_id"), counts)
