"""Streaming aggregation of first-day vitals, available while the patient is still in hospital."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.clinical.cohort import acute
from wardcast.clinical.vitals import (
    first_day_vitals,
    explode_first_24h_dates,
    extract_vital_readings,
)
from wardcast.functions.times import utc_date
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.runner import Pace, for_each_batch, run_stream

FIRST_DAY_VITALS = "first_day_vitals"

_SCHEMA = "encounter_id string, systolic_readings long, avg_systolic_bp double, max_bmi double"


@job
def stream_first_day_vitals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate blood pressure and BMI over each acute stay's first 24 hours, from two streams.

    Encounters and observations may arrive in either order, with any delay. A stream-stream join
    without a watermark would keep all of a stay's readings in one state partition indefinitely.
    Instead, both sides are staged in tables, and each batch reads and re-aggregates only the first
    two calendar days of the affected stays.
    """
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    stays = acute(source.stream("encounters", pace.max_files_per_batch))
    admissions = stays.select("encounter_id", "start_time").dropna()
    readings = extract_vital_readings(
        source.stream("observations", pace.max_files_per_batch)
    )
    events = admissions.unionByName(
        readings.dropna(subset=["encounter_id", "observed_at"]),
        allowMissingColumns=True,
    )
    writer = for_each_batch(events, partial(_update_vitals, output))
    run_stream(FIRST_DAY_VITALS, writer, output, pace)
    return output.table(FIRST_DAY_VITALS, _SCHEMA).read()


def _update_vitals(output: Warehouse, arrivals: DataFrame, batch_id: int) -> None:
    admissions = output.table("bedside_admissions", bucket_by=["encounter_id"])
    readings = output.table("bedside_readings", bucket_by=["encounter_id", "day"])
    is_admission = F.isnotnull("start_time")
    admissions.append(
        arrivals.filter(is_admission).select("encounter_id", "start_time"), batch_id
    )
    new_readings = arrivals.filter(~is_admission).drop("start_time")
    readings.append(new_readings.withColumn("day", utc_date("observed_at")), batch_id)

    affected_ids = arrivals.select("encounter_id").distinct()
    affected_stays = admissions.near(arrivals).join(
        affected_ids, "encounter_id", "semi"
    )
    vitals = first_day_vitals(
        affected_stays, readings.near(explode_first_24h_dates(affected_stays))
    )
    output.table(FIRST_DAY_VITALS).merge(vitals, ["encounter_id"])
