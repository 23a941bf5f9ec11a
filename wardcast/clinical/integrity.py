"""Key validation and data audits. Parquet has no key constraints, so jobs must enforce them."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators.joins import SkewedKeys
from wardcast.sources.export_lines import records, extract_column_text
from wardcast.sources.schemas import (
    CLINICAL_TABLES,
    EXPORT_LINES,
    PARENTS,
    PRIMARY_KEYS,
)

# line_id alone is unique. Adding the table lets a single-table join skip other tables' rejections.
LINE_KEY = ["target_table", "line_id"]

_PARENT_TABLES = ("patients", "encounters")


def with_rejection_reason(
    lines: DataFrame, tables: Sequence[str] = CLINICAL_TABLES
) -> DataFrame:
    """Return the export records for ``tables`` with a rejection ``reason``, null if valid."""
    records_with_reason = records(lines, tables).join(
        refusals(lines, tables), LINE_KEY, "left"
    )
    return records_with_reason.select(*EXPORT_LINES.names, "reason")


def refusals(lines: DataFrame, tables: Sequence[str] = CLINICAL_TABLES) -> DataFrame:
    """Return the key and ``reason`` of each rejected record, without shuffling the line text.

    The first matching reason is reported: ``malformed``, ``missing_key``, ``duplicate_key`` (an
    earlier well-formed line has the same key) or ``orphan`` (it references a missing or rejected
    patient or encounter). Rejections cascade from parent to child records, so ``tables`` must
    include the parents of every listed table.
    """
    line_id = F.col("line_id")
    table = F.col("target_table")
    lines = lines.filter(table.isin(*tables))
    has_unknown_patient = F.isnotnull("patient_id") & F.isnull("patient_line")
    patients = (
        _extract_keyed_records(lines, "patients")
        .groupBy(F.col("record_id").alias("patient_id"))
        .agg(F.min(line_id).alias("patient_line"))
    )
    deduplicated_encounters = (
        _extract_keyed_records(lines, "encounters")
        .withColumn("patient_id", extract_column_text("patient_id", ["encounters"]))
        .groupBy(F.col("record_id").alias("encounter_id"))
        .agg(
            F.min(line_id).alias("encounter_line"),
            F.min_by("patient_id", line_id).alias("patient_id"),
        )
    )

    join_keys = ("patient_id", "encounter_id")
    keyed_records = records(lines, tables).withColumns(
        {key: extract_column_text(key) for key in join_keys}
    )
    skewed_keys = SkewedKeys.find(keyed_records, *join_keys)
    encounters = skewed_keys.join(
        deduplicated_encounters,
        patients,
        "patient_id",
        "left",
        spread_by=["encounter_line"],
    ).select(
        "encounter_id",
        "encounter_line",
        F.col("patient_id").alias("encounter_patient"),
        (~has_unknown_patient).alias("encounter_loads"),
    )
    keyed_records = skewed_keys.join(
        keyed_records, encounters, "encounter_id", "left", spread_by=["line_id"]
    )

    is_patient = table == "patients"
    is_encounter = table == "encounters"
    # A valid encounter's patient is already validated, so most lines can skip the patient join.
    is_valid = (
        F.col("well_formed")
        & F.col("encounter_loads")
        & (F.col("patient_id") == F.col("encounter_patient"))
        & (~is_encounter | (line_id == F.col("encounter_line")))
    )
    keyed_records = keyed_records.filter(~is_valid.eqNullSafe(True)).drop(
        "encounter_patient"
    )
    keyed_records = skewed_keys.join(
        keyed_records, patients, "patient_id", "left", spread_by=["line_id"]
    )

    has_unknown_encounter = F.isnotnull("encounter_id") & ~F.col(
        "encounter_loads"
    ).eqNullSafe(True)
    reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(is_patient & F.isnull("patient_id"), "missing_key")
        .when(is_encounter & F.isnull("encounter_id"), "missing_key")
        .when(is_patient & (line_id > F.col("patient_line")), "duplicate_key")
        .when(is_encounter & (line_id > F.col("encounter_line")), "duplicate_key")
        .when(has_unknown_patient | has_unknown_encounter, "orphan")
    )
    return keyed_records.select(*LINE_KEY, reason.alias("reason")).dropna(
        subset="reason"
    )


def with_orphan_flag(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``is_orphan``, true when any non-null foreign key has no match in its parent table."""
    parents_by_key = {PRIMARY_KEYS[name]: parent for name, parent in parents.items()}
    skewed_keys = SkewedKeys.find(df, *parents_by_key)
    flagged = df.withColumn("is_orphan", F.lit(False))
    for key, parent in parents_by_key.items():
        parent_keys = parent.select(key, F.lit(True).alias("is_known"))
        is_orphan = F.col("is_orphan") | (F.isnotnull(key) & F.isnull("is_known"))
        flagged = skewed_keys.join(
            flagged, parent_keys, key, "left", spread_by=df.columns
        )
        flagged = flagged.select(*df.columns, is_orphan.alias("is_orphan"))
    return flagged


def find_duplicate_keys(lines: DataFrame) -> DataFrame:
    """Return duplicate keys in well-formed export lines, with line and distinct version counts."""
    return (
        reduce(
            DataFrame.unionByName,
            [_extract_keyed_records(lines, table) for table in _PARENT_TABLES],
        )
        .groupBy("target_table", "record_id")
        .agg(
            F.count("record_id").alias("line_count"),
            F.count_distinct("line_text").alias("version_count"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("line_count") > 1)
    )


def foreign_key_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the checked rows, orphan rows and distinct orphan values for each foreign key.

    A parent table and all its children are counted by key in a single aggregation. This avoids a
    join, and partial aggregation reduces a skewed key to one row per task before the shuffle.
    """

    def count_orphans(parent: str) -> DataFrame:
        key = PRIMARY_KEYS[parent]
        children = [name for name in tables if parent in PARENTS[name]]
        table_names = [parent, *children]
        key_dfs = [
            tables[name].select(key, F.lit(name).alias("table")).dropna()
            for name in table_names
        ]
        count_exprs = [
            F.count_if(F.col("table") == name).alias(name) for name in table_names
        ]
        is_orphan = F.col(parent) == 0
        child_metrics = [
            F.struct(
                F.lit(child).alias("child_table"),
                F.lit(key).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                _sum_or_zero(F.col(child)).alias("checked_rows"),
                _sum_or_zero(F.when(is_orphan, F.col(child))).alias("orphan_rows"),
                F.count_if(is_orphan & (F.col(child) > 0)).alias("orphan_keys"),
            )
            for child in children
        ]
        counts_by_key = (
            reduce(DataFrame.unionByName, key_dfs).groupBy(key).agg(*count_exprs)
        )
        return counts_by_key.agg(F.array(*child_metrics).alias("findings")).select(
            F.inline("findings")
        )

    return reduce(DataFrame.unionByName, map(count_orphans, _PARENT_TABLES))


def count_nulls_by_column(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and null count for each column, scanning each table once."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        null_count_exprs = [
            f"count(*) - count({column}) as {column}" for column in df.columns
        ]
        return (
            df.selectExpr("count(*) as row_count", *null_count_exprs)
            .unpivot("row_count", df.columns, "column_name", "null_count")
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                "row_count",
                "null_count",
            )
        )

    return reduce(
        DataFrame.unionByName, [count_nulls(name, df) for name, df in tables.items()]
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null count and total string length (0 for non-string columns)."""

    def build_totals_struct(table: str, column: str, data_type: str) -> Column:
        length = F.length(column) if data_type == "string" else F.lit(0)
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count_if(F.isnull(column)).alias("null_count"),
            _sum_or_zero(length).alias("text_length"),
        )

    def audit_table(table: str, df: DataFrame) -> DataFrame:
        column_totals = F.array(
            *[build_totals_struct(table, *field) for field in df.dtypes]
        )
        return df.agg(column_totals.alias("columns")).select(F.inline("columns"))

    return reduce(
        DataFrame.unionByName, [audit_table(table, df) for table, df in tables.items()]
    )


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _extract_keyed_records(lines: DataFrame, table: str) -> DataFrame:
    """Return the well-formed lines of a keyed table, with its primary key as ``record_id``."""
    well_formed = records(lines, [table]).filter("well_formed")
    return well_formed.withColumn(
        "record_id", extract_column_text(PRIMARY_KEYS[table], [table])
    )


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
