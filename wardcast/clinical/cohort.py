"""Acute cohort selection, patient timelines and the readmission label.

A stay is labelled as readmitted if the patient's next stay starts at most 30 days (24 hours each)
after discharge. This includes overlapping stays. Open stays remain in the timeline, and all stays
with a null ``patient_id`` share one timeline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.numbers import flag
from wardcast.functions.times import days_between
from wardcast.operators.ordered import (
    SlicedWindow,
    WindowMeasure,
    next_value,
    count_before,
)

# Encounter classes that define the cohort, and the readmission window in days.
ACUTE_CLASSES = ("inpatient", "emergency")
UNPLANNED_CLASSES = ("inpatient", "emergency", "urgentcare")
READMISSION_DAYS = 30

LABEL = "target_readmitted_30d"
TIMELINE_ORDER = ("start_time", "encounter_id")

# Encounter columns retained in the cohort.
STAY_COLUMNS = (
    "encounter_id",
    "patient_id",
    "start_time",
    "stop_time",
    "encounterclass",
    "reasoncode",
    "total_claim_cost",
)


def filter_by_class(encounters: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return encounters whose class exactly matches one of ``classes``."""
    return encounters.filter(F.col("encounterclass").isin(*classes))


def acute(encounters: DataFrame) -> DataFrame:
    """Return inpatient stays and emergency visits."""
    return filter_by_class(encounters, ACUTE_CLASSES)


def fit_timeline(stays: DataFrame) -> SlicedWindow:
    """Fit a per-patient window ordered by start time (nulls first), then encounter ID."""
    return SlicedWindow.fit(stays, ["patient_id"], TIMELINE_ORDER)


def is_readmission(
    discharge_time: Column | str, admission_time: Column | str
) -> Column:
    """Check whether an admission is within the readmission window; null if either time is null."""
    return days_between(discharge_time, admission_time) <= READMISSION_DAYS


def is_stay() -> Column:
    """Return a predicate that distinguishes stays from other events in a timeline."""
    return F.isnotnull("encounter_id")


def with_timeline_measures(
    stays: DataFrame, other_events: DataFrame | None = None, **measures: WindowMeasure
) -> DataFrame:
    """Add per-patient window measures to the stays using a single shuffle and sort.

    ``other_events`` must have ``patient_id`` and ``start_time`` columns. They contribute to the
    measures and sort before stays with the same timestamp, but are excluded from the output.
    """
    timeline = fit_timeline(stays)
    if other_events is None:
        return timeline.scan(stays, **measures)
    events = stays.unionByName(other_events, allowMissingColumns=True)
    return (
        timeline.scan(events, **measures)
        .filter(is_stay())
        .select(*stays.columns, *measures)
    )


def with_readmission(
    stays: DataFrame,
    other_events: DataFrame | None = None,
    **extra_measures: WindowMeasure
) -> DataFrame:
    """Add ``prior_visits``, ``next_admission_date``, ``days_to_readmission`` and the label.

    The label uses the exact gap, while the day count is truncated: 30.4 days gives 30 and label 0.
    ``extra_measures`` are computed in the same pass; see :func:`with_timeline_measures`.
    """
    stay_filter = None if other_events is None else is_stay()
    stays_with_measures = with_timeline_measures(
        stays,
        other_events,
        prior_visits=count_before(stay_filter),
        next_admission_date=next_value("start_time", stay_filter),
        **extra_measures,
    )
    return stays_with_measures.withColumns(
        {
            "days_to_readmission": days_between(
                "stop_time", "next_admission_date"
            ).cast("int"),
            LABEL: flag(is_readmission("stop_time", "next_admission_date")),
        }
    )


def discharges(labelled_stays: DataFrame) -> DataFrame:
    """Filter to completed stays and add ``length_of_stay``.

    Compute labels before calling this, because open stays can count as readmissions.
    """
    completed_stays = labelled_stays.filter(F.isnotnull("stop_time"))
    return completed_stays.withColumn(
        "length_of_stay", days_between("start_time", "stop_time")
    )


def readmission_base(encounters: DataFrame) -> DataFrame:
    """Build the labelled cohort with one row per completed acute encounter."""
    return discharges(with_readmission(acute(encounters))).select(
        *STAY_COLUMNS,
        "prior_visits",
        "next_admission_date",
        "length_of_stay",
        "days_to_readmission",
        LABEL,
    )


def compute_readmission_flags(encounters: DataFrame) -> DataFrame:
    """Compute days to readmission and the readmission flag for each acute encounter.

    Open stays have a null ``days_to_readmission`` and a flag of 0.
    """
    return with_readmission(acute(encounters)).select(
        "encounter_id",
        "patient_id",
        "days_to_readmission",
        F.col(LABEL).alias("is_30_day_readmit"),
    )


def find_next_admissions(
    encounters: DataFrame, classes: Sequence[str] = UNPLANNED_CLASSES
) -> DataFrame:
    """Find each encounter's next admission and the gap in days, considering only ``classes``."""
    return with_readmission(filter_by_class(encounters, classes)).select(
        "encounter_id",
        "patient_id",
        F.col("start_time").alias("admission_date"),
        F.col("stop_time").alias("discharge_date"),
        "next_admission_date",
        "days_to_readmission",
    )


def prior_visits(encounters: DataFrame) -> DataFrame:
    """Count the patient's inpatient and emergency encounters before each acute encounter."""
    return with_readmission(acute(encounters)).select(
        "encounter_id",
        "patient_id",
        "start_time",
        F.col("prior_visits").alias("prior_inpatient_visits"),
    )


def find_readmission_pairs(stays: DataFrame) -> DataFrame:
    """Return pairs of index stays and their readmissions."""
    labelled_stays = with_readmission(
        stays, readmission_encounter_id=next_value("encounter_id")
    )
    return labelled_stays.filter(F.col(LABEL) == 1).select(
        F.col("encounter_id").alias("index_encounter_id"),
        "patient_id",
        F.col("stop_time").alias("discharge_date"),
        "readmission_encounter_id",
        F.col("next_admission_date").alias("readmission_date"),
        "days_to_readmission",
    )
