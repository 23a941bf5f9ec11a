"""Sessionize each patient's stays into readmission chains and episodes.

Both analyses flag the stays that start a session, assign session ids with a running sum of the
flags, and aggregate by id. This avoids collecting a whole session in one place, whatever its size.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wardcast.clinical.cohort import TIMELINE_ORDER, acute, fit_timeline, is_readmission
from wardcast.functions.numbers import flag, round_aggregate
from wardcast.operators.ordered import (
    WindowMeasure,
    next_value,
    max_before,
    previous_value,
    running_sum,
)


def readmission_chains(encounters: DataFrame) -> DataFrame:
    """Return one row per chain of two or more consecutive stays linked by readmissions."""
    sessions = _sessionize_stays(
        acute(encounters).filter(F.isnotnull("patient_id")),
        continues=is_readmission("previous_stop", "start_time"),
        previous_stop=previous_value("stop_time"),
    )
    stay = F.struct(*TIMELINE_ORDER, "stop_time")
    chains = sessions.agg(
        F.min(stay).alias("first"),
        F.max(stay).alias("last"),
        F.count("*").alias("encounter_count"),
        round_aggregate(F.sum("total_claim_cost"), 2).alias("total_cost"),
    )
    return chains.filter(F.col("encounter_count") > 1).select(
        F.col("first.encounter_id").alias("first_encounter_id"),
        F.col("last.encounter_id").alias("last_encounter_id"),
        "patient_id",
        "encounter_count",
        F.col("first.start_time").alias("chain_start"),
        F.col("last.stop_time").alias("chain_stop"),
        "total_cost",
    )


def merge_stays_into_episodes(encounters: DataFrame) -> DataFrame:
    """Merge overlapping or contiguous stays into episodes and add a readmission label.

    Merging prevents transfers and duplicate registrations from counting as readmissions. Stays
    with a null patient id, a null timestamp or a stop time before the start time are excluded.
    """
    is_valid = F.isnotnull("patient_id") & (F.col("start_time") <= F.col("stop_time"))
    sessions = _sessionize_stays(
        acute(encounters).filter(is_valid),
        continues=F.col("start_time") <= F.col("covered_until"),
        covered_until=max_before("stop_time"),
        next_start=next_value("start_time"),
    )
    episodes = sessions.agg(
        F.min("start_time").alias("episode_start"),
        F.max("stop_time").alias("episode_stop"),
        F.count("*").alias("stay_count"),
        F.max("next_start").alias("next_start"),
    )
    has_next_episode = F.col("next_start") > F.col("episode_stop")
    is_readmitted = has_next_episode & is_readmission("episode_stop", "next_start")
    return episodes.select(
        "patient_id",
        "episode_start",
        "episode_stop",
        "stay_count",
        flag(is_readmitted).alias("readmitted_30d"),
    )


def _sessionize_stays(
    stays: DataFrame, continues: Column, **measures: WindowMeasure
) -> GroupedData:
    """Group stays by patient and session.

    ``continues`` is a predicate over ``measures``, true when a stay extends the current session.
    """
    timeline = fit_timeline(stays)
    flagged_stays = timeline.scan(timeline.sliced(stays), **measures).withColumn(
        "begins_run", 1 - flag(continues)
    )
    return timeline.scan(flagged_stays, run=running_sum("begins_run")).groupBy(
        "patient_id", "run"
    )
