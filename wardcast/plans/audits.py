"""Data-quality checks before and after a load."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.catalog import job
from wardcast.clinical import integrity, plausibility
from wardcast.sources.csv_files import read_export
from wardcast.sources.schemas import CLINICAL_TABLES, STORED_TABLES
from wardcast.sources.warehouse import read_table


@job
def primary_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate patient and encounter IDs in the export and report whether the rows differ."""
    return integrity.find_duplicate_keys(read_export(spark, data_dir))


@job
def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows and key values for each of the nine foreign keys."""
    return integrity.foreign_key_orphans(_read_stored_tables(spark, data_dir))


@job
def table_counts_and_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per stored table and nulls per column."""
    return integrity.count_nulls_by_column(_read_stored_tables(spark, data_dir))


@job
def implausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible records, such as a visit before birth or a stop time before the start."""
    tables = {name: read_table(spark, data_dir, name) for name in CLINICAL_TABLES}
    return plausibility.run_plausibility_checks(tables)


def _read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
