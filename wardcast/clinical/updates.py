"""Derive encounter changes and history from admission, discharge, correction and void messages.

Each message is a full snapshot of an encounter. Conflicts are resolved by latest send time, then
highest message id, so results are unaffected by redelivery, arrival order or batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.keyed import get_last_per_key, get_newer_records
from wardcast.operators.ordered import next_value, running_sum, with_window_measures
from wardcast.sources.schemas import ENCOUNTERS

MESSAGE_ORDER = ("last_sent_at", "last_message_id")
HISTORY_KEY = ("encounter_id", "version_no")

_VALIDITY_COLUMNS = ("message_id", "valid_from", "valid_to", "voided")
_HISTORY_COLUMNS = (*HISTORY_KEY, *_VALIDITY_COLUMNS, *ENCOUNTERS.names[1:])


def get_latest_encounter_changes(
    messages: DataFrame, stored_encounters: DataFrame
) -> DataFrame:
    """Return each encounter's latest state: its 14 columns, ``MESSAGE_ORDER`` and ``voided``.

    ``stored_encounters`` must include voided encounters. If it has the ``MESSAGE_ORDER`` columns,
    messages that are not newer than the stored state are dropped.
    """
    snapshots = messages.select(
        *ENCOUNTERS.names,
        F.col("sent_at").alias("last_sent_at"),
        F.col("message_id").alias("last_message_id"),
        F.col("voided").eqNullSafe(True).alias("voided"),
    )
    if not set(MESSAGE_ORDER) <= set(stored_encounters.columns):
        return get_last_per_key(snapshots, ["encounter_id"], MESSAGE_ORDER)
    versioned_encounters = stored_encounters.filter(F.isnotnull("last_message_id"))
    return get_newer_records(
        snapshots, versioned_encounters, ["encounter_id"], MESSAGE_ORDER
    )


def build_initial_history(encounters: DataFrame) -> DataFrame:
    """Build the first history version of each encounter, before any messages are applied."""
    defaults = {"version_no": F.lit(1).cast("long"), "voided": F.lit(False)}
    null_types = {
        "message_id": "long",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    }
    null_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in null_types.items()
    }
    return encounters.withColumns(defaults | null_columns).select(*_HISTORY_COLUMNS)


def merge_messages_into_history(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Add an SCD Type 2 version per new message and recompute version numbers and validity."""
    incoming = messages.withColumnRenamed("sent_at", "valid_from").fillna(
        False, ["voided"]
    )
    versions = history.select(*incoming.columns).union(incoming)
    merged_history = with_window_measures(
        versions.dropDuplicates(["encounter_id", "message_id"]),
        ["encounter_id"],
        ["valid_from", "message_id"],
        version_no=running_sum(F.lit(1)),
        valid_to=next_value("valid_from"),
    )
    return merged_history.select(*_HISTORY_COLUMNS)
