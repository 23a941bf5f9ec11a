"""Streaming ingestion of export lines and encounter CDC messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.plans.features import MATRIX_VIEW
from wardcast.plans.maintenance import (
    apply_cdc_messages,
    refresh_matrix,
    get_or_create_encounters_table,
)
from wardcast.session import run_concurrently
from wardcast.sources.export_lines import records, parse_typed_rows
from wardcast.sources.schemas import CLINICAL_TABLES, ENCOUNTERS, EXPORT_LINES
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.runner import Pace, for_each_batch, run_stream

MALFORMED_LINES = "malformed_lines"


@job
def stream_load_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Parse export lines into typed staging tables, and count staged and malformed rows per file.

    Keys are not validated here, because a row's parent may not have arrived yet.
    """
    output = Warehouse.for_output(spark, output_dir)
    lines = records(
        Warehouse(spark, data_dir).stream("export_lines", pace.max_files_per_batch)
    )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dfs = _split_into_staging_tables(batch_df).items()
        run_concurrently(
            spark,
            [
                partial(output.table(name).append, df, batch_id)
                for name, df in staging_dfs
            ],
        )

    run_stream(
        "staging",
        for_each_batch(lines, stage_batch, partition_by="target_table"),
        output,
        pace,
    )

    stored_dfs = {
        name: output.table(name, df.schema).read()
        for name, df in _split_into_staging_tables(lines).items()
    }
    load_status = stored_dfs[MALFORMED_LINES].selectExpr(
        "target_table", "file_name", "false as staged"
    )
    for table in CLINICAL_TABLES:
        staged_df = stored_dfs[f"staged_{table}"]
        load_status = load_status.union(
            staged_df.select(F.lit(table), "file_name", F.lit(True))
        )
    return load_status.groupBy("target_table", "file_name").agg(
        F.count_if("staged").alias("staged_rows"),
        F.count_if(~F.col("staged")).alias("malformed_rows"),
    )


@job
def stream_merge_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Merge incoming CDC messages into the encounters table, tracking each row's last message ID.

    Voided encounters leave tombstones, so an older, late-arriving message cannot restore them.
    """
    output = Warehouse.for_output(spark, output_dir)
    table = get_or_create_encounters_table(data_dir, output)
    messages = Warehouse(spark, data_dir).stream(
        "encounter_updates", pace.max_files_per_batch
    )
    writer = for_each_batch(
        messages, lambda batch_df, _: apply_cdc_messages(table, batch_df)
    )
    run_stream("encounters", writer, output, pace)

    encounters = table.read()
    if "last_message_id" not in encounters.columns:
        encounters = encounters.withColumn("last_message_id", F.lit(None).cast("long"))
    return encounters.select(*ENCOUNTERS.names, "last_message_id")


@job
def stream_refresh_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update both the encounters table and the feature matrix from incoming CDC messages.

    Run this instead of :func:`stream_merge_encounters`, since a table allows one writer at a time.
    Each batch looks up only its own patients, unless one of the other four tables has changed.
    """
    output = Warehouse.for_output(spark, output_dir)
    encounters = get_or_create_encounters_table(data_dir, output)
    refresh_matrix(data_dir, output)

    def merge_and_refresh(batch_df: DataFrame, _: int) -> None:
        apply_cdc_messages(encounters, batch_df)
        refresh_matrix(data_dir, output)

    messages = Warehouse(spark, data_dir).stream(
        "encounter_updates", pace.max_files_per_batch
    )
    run_stream(MATRIX_VIEW, for_each_batch(messages, merge_and_refresh), output, pace)
    return output.read(MATRIX_VIEW)


def _split_into_staging_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Split validated lines into one DataFrame per staging table, plus one for malformed lines."""
    valid_lines = lines.filter("well_formed")
    passthrough_cols = ["line_id", "file_name"]
    staging_dfs = {
        f"staged_{table}": parse_typed_rows(valid_lines, table, passthrough_cols)
        for table in CLINICAL_TABLES
    }
    return staging_dfs | {
        MALFORMED_LINES: lines.filter("not well_formed").select(*EXPORT_LINES.names)
    }
