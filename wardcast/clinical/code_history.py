"""Frequency and recency of diagnosis, medication and observation codes before each discharge."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.times import utc_date
from wardcast.operators.joins import SkewedKeys

# Join events to discharge days within time buckets rather than across a patient's full history.
_TIME_BUCKET_DAYS = 512
_TIME_BUCKET_KEY = ["patient_id", "stretch"]


def count_daily_events(
    conditions: DataFrame, medications: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count records per patient, ``source`` table, code and UTC epoch ``day``.

    A key may have multiple rows, whose ``count`` values must be summed. Most keys have only one
    record, so pre-aggregation is only worth a shuffle for skewed patients too large for one task.
    """
    sources = {
        "conditions": conditions.withColumn("day", F.col("start_date")),
        "medications": medications.withColumn("day", F.col("start_date")),
        "observations": observations.withColumn("day", utc_date("observed_at")),
    }
    event_dfs = [
        df.selectExpr(
            "patient_id", f"'{source}' as source", "code", "unix_date(day) as day"
        )
        for source, df in sources.items()
    ]
    events = reduce(DataFrame.union, event_dfs)
    skewed_keys = SkewedKeys.find(events, "patient_id")
    is_skewed = skewed_keys.includes("patient_id")
    non_skewed_events = (
        events.filter(~is_skewed).dropna().selectExpr("*", "1L as count")
    )
    skewed_counts = events.filter(is_skewed).dropna().groupBy(*events.columns).count()
    return (
        non_skewed_events.union(skewed_counts)
        if skewed_keys.hashes
        else non_skewed_events
    )


def build_code_history(
    discharges: DataFrame, events: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute event count and recency per discharge, source and code.

    The lookback window covers 1 to ``lookback_days`` days before the UTC discharge date.

    To avoid joining discharges to individual events, each code's count is computed once per
    interval in which it is constant, and discharge days are range-joined to those intervals.
    Window and bucket sizes are bounded by calendar days, regardless of a patient's record count.

    Events are shuffled once, into the time buckets they contribute to. Events too early or too
    late for every discharge in a bucket are filtered out before sorting.
    """
    day = F.col("day")
    series_key = [*_TIME_BUCKET_KEY, "source", "code"]
    encounter_days = discharges.select(
        "encounter_id", "patient_id", F.unix_date(utc_date("stop_time")).alias("day")
    )
    buckets = encounter_days.groupBy(
        "patient_id", _time_bucket(day).alias("stretch")
    ).agg(F.collect_set("day").alias("days"))
    bucket_bounds = buckets.selectExpr(
        *_TIME_BUCKET_KEY, "array_min(days) as first", "array_max(days) as last"
    )
    event_buckets = F.explode(
        F.sequence(_time_bucket(day + 1), _time_bucket(day + lookback_days))
    )
    daily_counts = (
        events.withColumn("stretch", event_buckets)
        .join(bucket_bounds.hint("shuffle_hash"), _TIME_BUCKET_KEY)
        .filter(day.between(F.col("first") - lookback_days, F.col("last") - 1))
        .groupBy(*series_key, "day")
        .agg(F.sum("count").alias("count"))
    )

    def build_delta(offset_days: int, delta: Column, event_day: Column) -> Column:
        effective_day = (day + offset_days).alias("since")
        return F.struct(effective_day, delta.alias("step"), event_day.alias("day"))

    deltas = build_delta(1, F.col("count"), day), build_delta(
        lookback_days + 1, -F.col("count"), F.lit(None)
    )
    window = Window.partitionBy(*series_key).orderBy("since")
    intervals = (
        daily_counts.select(*series_key, F.inline(F.array(*deltas)))
        .select(
            *series_key,
            "since",
            (F.lead("since").over(window) - 1).alias("until"),
            F.sum("step").over(window).alias("event_count"),
            F.max("day").over(window).alias("last_day"),
        )
        .filter((F.col("event_count") > 0) & (F.col("since") <= F.col("until")))
    )
    discharge_days = buckets.select(*_TIME_BUCKET_KEY, F.explode("days").alias("day"))
    return (
        intervals.join(discharge_days.hint("shuffle_hash"), _TIME_BUCKET_KEY)
        .filter(day.between(F.col("since"), F.col("until")))
        .join(encounter_days.hint("shuffle_hash"), ["patient_id", "day"])
        .withColumn("days_since_last", day - F.col("last_day"))
        .select("encounter_id", "source", "code", "event_count", "days_since_last")
    )


def _time_bucket(day: Column) -> Column:
    return F.floor(day / _TIME_BUCKET_DAYS)
