"""Load the CSV export into typed tables, enforcing primary and foreign key constraints."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.clinical.integrity import (
    LINE_KEY,
    compute_control_totals,
    refusals,
    count_rows_by_table,
    with_orphan_flag,
    with_rejection_reason,
)
from wardcast.operators.joins import split_by_candidates
from wardcast.session import run_concurrently
from wardcast.sources.csv_files import read_csv_files, read_export
from wardcast.sources.export_lines import records, parse_typed_rows
from wardcast.sources.schemas import CLINICAL_TABLES, PARENTS, STORED_TABLES
from wardcast.sources.scratch import materialize, short_lived_scratch
from wardcast.sources.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_lines"


@job
def load_clinical_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the five clinical tables from the export; count loaded and rejected rows per table.

    The export is read from the ``export_lines`` table in ``data_dir``, or else from its CSV files.
    The predictions table is truncated, because existing scores refer to the replaced records.
    """
    output = _load(spark, data_dir, output_dir, CLINICAL_TABLES)
    output.table("readmission_predictions").clear()

    rejected_counts = (
        output.read(QUARANTINE_TABLE)
        .groupBy(F.col("target_table").alias("table_name"))
        .count()
    )
    return (
        count_rows_by_table({name: output.read(name) for name in STORED_TABLES})
        .join(rejected_counts, "table_name", "left")
        .select(
            "table_name",
            F.col("row_count").alias("loaded_rows"),
            F.coalesce("count", F.lit(0)).alias("rejected_rows"),
        )
    )


@job
def load_patients_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the patients table, deduplicating by id and keeping the first well-formed line."""
    return _load_with_parents(spark, data_dir, output_dir, "patients")


@job
def load_encounters_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load encounters and their parent table, patients."""
    return _load_with_parents(spark, data_dir, output_dir, "encounters")


@job
def load_conditions_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load diagnosis periods, along with the parent patients and encounters."""
    return _load_with_parents(spark, data_dir, output_dir, "conditions")


@job
def load_observations_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load observations with untruncated text, along with the parent patients and encounters."""
    return _load_with_parents(spark, data_dir, output_dir, "observations")


@job
def load_medications_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load prescriptions with costs and fills, along with the parent patients and encounters."""
    return _load_with_parents(spark, data_dir, output_dir, "medications")


@job
def rejected_export_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid export lines with their rejection reasons, for correction upstream."""
    quarantine = Warehouse.for_output(spark, output_dir).table(QUARANTINE_TABLE)
    quarantine.replace(
        _get_rejected_lines(with_rejection_reason(read_export(spark, data_dir)))
    )
    return quarantine.read()


def load_csv_files(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV files and return control totals for reconciliation with the source.

    The result has one row per column of the five tables, with the table's loaded and rejected row
    counts and the column's null count and total text length.
    """
    output = Warehouse.for_output(spark, output_dir)
    counts = load_clinical_exports(spark, csv_dir, output.home.path)
    totals = compute_control_totals(
        {name: output.read(name) for name in CLINICAL_TABLES}
    )
    return totals.join(counts, "table_name").select(
        "table_name",
        "column_name",
        "loaded_rows",
        "rejected_rows",
        "null_count",
        "text_length",
    )


def import_csv_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    name_mapping: Mapping[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Stage CSV files in the ``export_lines`` table of ``output_dir`` and count lines per file.

    The load jobs can read a CSV directory directly. Use this when files need custom reader options.
    """
    export_table = Warehouse(spark, output_dir).table("export_lines")
    export_table.replace(
        read_csv_files(Warehouse(spark, csv_dir).home, name_mapping, multi_line)
    )
    return (
        export_table.read()
        .groupBy("target_table", "file_name")
        .agg(F.count("*").alias("lines"))
    )


def load_tables(lines: DataFrame, output: Warehouse, tables: Sequence[str]) -> None:
    """Overwrite ``tables`` and their quarantined lines. ``tables`` must include all parent tables.

    All keys are validated first, so the tables can then be parsed and written concurrently. Only
    lines that are candidates for rejection are joined with the rejections.
    """
    rejections = materialize(refusals(lines, tables), "refusals")
    reject_candidates, valid_lines = split_by_candidates(
        records(lines, tables), rejections, "line_id"
    )
    accepted_lines = valid_lines.unionByName(
        reject_candidates.join(rejections, LINE_KEY, "anti")
    )
    table_dfs = {table: parse_typed_rows(accepted_lines, table) for table in tables}
    table_dfs[QUARANTINE_TABLE] = _get_rejected_lines(
        reject_candidates.join(rejections, LINE_KEY)
    )
    if set(tables) != set(CLINICAL_TABLES) and output.table(QUARANTINE_TABLE).exists():
        other_rejections = output.read(QUARANTINE_TABLE).filter(
            ~F.col("target_table").isin(*tables)
        )
        table_dfs[QUARANTINE_TABLE] = table_dfs[QUARANTINE_TABLE].unionByName(
            other_rejections
        )
    run_concurrently(
        output.spark,
        [partial(output.table(name).replace, df) for name, df in table_dfs.items()],
    )


def _quarantine_orphans(output: Warehouse, table: str) -> None:
    """Move orphaned rows to quarantine, serialized as JSON since the source line is unavailable."""
    df = output.read(table)
    flagged_df = with_orphan_flag(
        df, {parent: output.read(parent) for parent in PARENTS[table]}
    )
    if flagged_df.filter("is_orphan").isEmpty():
        return
    orphans = flagged_df.filter("is_orphan").select(
        F.lit(table).alias("target_table"),
        F.lit("orphan").alias("reason"),
        F.to_json(F.struct(*df.columns), {"timeZone": "UTC"}).alias("line_text"),
    )
    quarantine = output.read(QUARANTINE_TABLE)
    new_orphans = orphans.exceptAll(quarantine.select(*orphans.columns))
    output.table(QUARANTINE_TABLE).replace(
        quarantine.unionByName(new_orphans, allowMissingColumns=True)
    )
    output.table(table).replace(flagged_df.filter("not is_orphan").drop("is_orphan"))


def _get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    rejected_lines = validated_lines.filter(F.isnotnull("reason"))
    return rejected_lines.select(
        "line_id", "file_name", "target_table", "reason", "line_text"
    )


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, tables: Sequence[str]
) -> Warehouse:
    output = Warehouse.for_output(spark, output_dir)
    with short_lived_scratch(spark):
        load_tables(read_export(spark, data_dir), output, tables)
    return output


def _load_with_parents(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    """Load a table and its parents, then quarantine orphaned rows in the other stored tables."""
    tables = (*PARENTS[table], table)
    output = _load(spark, data_dir, output_dir, tables)
    for other_table in STORED_TABLES:
        if other_table not in tables and output.table(other_table).exists():
            _quarantine_orphans(output, other_table)
    return output.read(table)
