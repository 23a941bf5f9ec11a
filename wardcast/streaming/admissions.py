"""Streaming jobs for acute admissions: daily counts and readmission alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.clinical.cohort import TIMELINE_ORDER, acute, find_readmission_pairs
from wardcast.functions.numbers import flag
from wardcast.functions.times import days_between, utc_date
from wardcast.operators.joins import salted_join
from wardcast.operators.keyed import compute_changes, get_last_per_key
from wardcast.sources.scratch import materialize
from wardcast.sources.tables import StoredTable
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.runner import Pace, for_each_batch, run_stream

LATE_AFTER_DAYS = 1

_DAILY_KEY = ["admission_day", "encounterclass"]
_DAILY_SCHEMA = (
    "admission_day date, encounterclass string, admissions long, reported_late long"
)
_ALERTS_SCHEMA = (
    "index_encounter_id string, patient_id string, discharge_date timestamp, "
    "readmission_encounter_id string, readmission_date timestamp, days_to_readmission int"
)


@job
def stream_daily_admissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count total and late-reported acute admissions by day and class as messages arrive.

    Each stay is counted once, using its earliest message. If that message arrives out of order,
    the stay is reassigned to the admission day it reports.
    """
    output = Warehouse.for_output(spark, output_dir)
    daily_counts = output.table("daily_admissions", _DAILY_SCHEMA)
    messages = Warehouse(spark, data_dir).stream(
        "encounter_updates", pace.max_files_per_batch
    )
    reports = acute(messages).filter(
        F.isnotnull("start_time") & ~F.col("voided").eqNullSafe(True)
    )
    admission = F.struct(
        utc_date("start_time").alias("admission_day"),
        "encounterclass",
        (days_between("start_time", "sent_at") > LATE_AFTER_DAYS).alias("late"),
    )
    first_report = F.min_by(admission, F.struct("sent_at", "message_id")).alias("first")
    admissions = (
        reports.groupBy("encounter_id")
        .agg(first_report)
        .select("encounter_id", "first.*")
    )
    first_reports = output.table(
        "first_admission_reports", admissions.schema, bucket_by=["encounter_id"]
    )
    writer = for_each_batch(
        admissions, partial(_update_daily_counts, first_reports, daily_counts)
    )
    run_stream("daily_admissions", writer, output, pace)
    return daily_counts.read()


@job
def stream_readmission_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of 30-day readmissions, correcting it for late-arriving encounters.

    Timelines are stored in a table rather than in per-patient streaming state, which would force
    a single task to process all of a very long timeline.
    """
    output = Warehouse.for_output(spark, output_dir)
    alerts = output.table(
        "readmission_alerts", _ALERTS_SCHEMA, bucket_by=["patient_id"]
    )
    encounters = Warehouse(spark, data_dir).stream(
        "encounters", pace.max_files_per_batch
    )
    stays = acute(encounters).filter(F.isnotnull("patient_id"))
    stays = stays.select("encounter_id", "patient_id", "start_time", "stop_time")
    timelines = output.table("alert_timelines", bucket_by=["patient_id"])
    writer = for_each_batch(
        stays, lambda batch_df, _: _update_alerts(timelines, alerts, batch_df)
    )
    run_stream("readmission_alerts", writer, output, pace)
    return alerts.read()


def _update_daily_counts(
    firsts: StoredTable, daily: StoredTable, updated: DataFrame, batch_id: int
) -> None:
    """Add the updated admissions to the daily counts and retract their previous contributions.

    The previous values in ``firsts`` are overwritten last, so a replayed batch can still complete.
    """

    def to_deltas(reports: DataFrame, sign: int) -> DataFrame:
        late_delta = (sign * flag(F.col("late"))).alias("reported_late")
        return reports.select(*_DAILY_KEY, F.lit(sign).alias("admissions"), late_delta)

    if daily.note("batch_id") != batch_id:
        previous_reports = firsts.near(updated).join(updated, "encounter_id", "semi")
        deltas = to_deltas(updated, 1).unionByName(to_deltas(previous_reports, -1))
        counts = (
            daily.read()
            .join(deltas.select(*_DAILY_KEY).distinct(), _DAILY_KEY, "semi")
            .unionByName(deltas)
            .groupBy(*_DAILY_KEY)
            .agg(*[F.sum(name).alias(name) for name in ("admissions", "reported_late")])
            .withColumn("removed", F.col("admissions") == 0)
        )
        daily.merge(counts, _DAILY_KEY, deleted="removed", batch_id=batch_id)
    firsts.merge(updated, ["encounter_id"])


def _update_alerts(
    timelines: StoredTable, alerts: StoredTable, new_stays: DataFrame
) -> None:
    """Upsert the new stays into the timelines and recompute any alerts they may affect."""
    timelines.merge(new_stays, ["encounter_id"])
    affected_stays = materialize(
        _get_affected_stays(timelines.near(new_stays), new_stays), "affected-stays"
    )
    key_cols = ["index_encounter_id"]
    affected_ids = affected_stays.select(F.col("encounter_id").alias(*key_cols))
    existing_alerts = alerts.near(new_stays).join(affected_ids, key_cols, "semi")
    alerts.merge(
        compute_changes(
            existing_alerts, find_readmission_pairs(affected_stays), key_cols
        ),
        key_cols,
        deleted="removed",
    )


def _get_affected_stays(stays: DataFrame, new_stays: DataFrame) -> DataFrame:
    """Return each affected patient's timeline, starting one stay before their earliest new stay."""
    sort_key = F.struct(*TIMELINE_ORDER)
    earliest = new_stays.groupBy("patient_id").agg(F.min(sort_key).alias("earliest"))
    joined = salted_join(
        stays, earliest, "patient_id", "inner", spread_by=["encounter_id"]
    )
    is_earlier = sort_key < F.col("earliest")
    preceding_stays = get_last_per_key(
        joined.filter(is_earlier), ["patient_id"], TIMELINE_ORDER
    )
    return joined.filter(~is_earlier).unionByName(preceding_stays).drop("earliest")
