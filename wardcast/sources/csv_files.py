"""Convert standard CSV files to export lines, allowing reordered and extra columns."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardcast.session import run_concurrently
from wardcast.sources.export_lines import LAYOUTS, CsvLayout
from wardcast.sources.folders import Location
from wardcast.sources.schemas import EXPORT_LINES
from wardcast.sources.scratch import materialize
from wardcast.sources.warehouse import Warehouse, list_files, compute_file_state

_CSV_GLOB = "*.{csv,csv.gz}"
_CORRUPT_RECORD_COLUMN = "_unreadable"
_DIALECT = {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
_MULTILINE_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    **_DIALECT,
}
_GLOB_METACHAR_PATTERN = re.compile(r"[*?\[\]{}\\]")
# Identifies an input split: the part of a file read by a single task.
_FILE_SPLIT_KEY = ["file_name", "file_block_start"]
# Compression ratios vary widely, so cap files by row count to keep downstream tasks balanced.
_LINE_WRITE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": 100_000}


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``export_lines`` table in ``data_dir``, falling back to its CSV files."""
    source = Warehouse(spark, data_dir)
    if source.has("export_lines"):
        return source.read("export_lines")
    return read_csv_files(source.home)


def compute_export_fingerprint(source: Warehouse) -> str:
    """Return a fingerprint for detecting changes to the input of :func:`read_export`."""
    if source.has("export_lines"):
        return source.fingerprint("export_lines")
    return compute_file_state(list_files(source.home / _CSV_GLOB)).first().fingerprint


def read_csv_files(
    folder: Location,
    column_mapping: Mapping[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read ``patients*.csv``, ``encounters*.csv``, etc. and normalize them to the export layouts.

    Records are numbered by file name, then by position in the file. Columns are matched by header
    name; ``column_mapping`` maps source names to export names. A missing required column raises
    an error. A record with the wrong field count is emitted as a single field so that the load
    quarantines it. Gzipped files (``.csv.gz``) are supported, but are skipped if an uncompressed
    copy exists.

    Quoted fields may contain newlines, so each file is read by one task. With ``multi_line=False``,
    large uncompressed files are split across tasks and lines with unclosed quotes are quarantined.
    """
    group_dfs = [
        _read_records(
            folder, LAYOUTS[table], header, files, column_mapping or {}, multi_line
        )
        for table, header, files in _group_files_by_header(folder)
    ]
    lines_df = materialize(
        reduce(DataFrame.unionByName, group_dfs), "csv-records", **_LINE_WRITE_OPTIONS
    )
    # One row per split is small enough for an unpartitioned window and a broadcast join.
    preceding_count = F.sum("records").over(Window.orderBy(*_FILE_SPLIT_KEY)) - F.col(
        "records"
    )
    offsets_df = (
        lines_df.groupBy(*_FILE_SPLIT_KEY)
        .agg(F.count("*").alias("records"), F.min("place").alias("first_place"))
        .select(
            *_FILE_SPLIT_KEY, (preceding_count - F.col("first_place")).alias("shift")
        )
    )
    joined_df = lines_df.join(
        F.broadcast(materialize(offsets_df, "csv-splits")), _FILE_SPLIT_KEY
    )
    numbered_df = joined_df.withColumn("line_id", F.col("place") + F.col("shift"))
    return numbered_df.select(*EXPORT_LINES.names)


def _group_files_by_header(folder: Location) -> list[tuple[str, list[str], list[str]]]:
    """Return ``(table, header, file names)`` for each distinct header of each table."""
    text_df = folder.spark.read.text(
        [(folder / f"{table}{_CSV_GLOB}").path for table in LAYOUTS]
    )
    all_names = {unquote(uri.rpartition("/")[2]) for uri in text_df.inputFiles()}
    names = sorted(all_names - {f"{name}.gz" for name in all_names})
    headers = run_concurrently(
        folder.spark, [(folder / name).first_line for name in names]
    )
    groups = defaultdict(list)
    for name, header in zip(names, headers):
        if header is not None:
            groups[re.match("|".join(LAYOUTS), name)[0], header].append(name)
    return [
        (table, next(csv.reader([header])), files)
        for (table, header), files in groups.items()
    ]


def _read_records(
    folder: Location,
    layout: CsvLayout,
    header: list[str],
    files: list[str],
    column_mapping: Mapping[str, str],
    multi_line: bool,
) -> DataFrame:
    """Read records with their split key and ``place``, an ID that is consecutive within a split."""
    positions = {
        column_mapping.get(name, name): position for position, name in enumerate(header)
    }
    required_fields = [
        layout.fields[position] for position in layout.positions.values()
    ]
    if missing_fields := [name for name in required_fields if name not in positions]:
        raise ValueError(f"{min(files)} lacks the columns {missing_fields}")

    schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    paths = [
        (folder / _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", name)).path for name in files
    ]
    parsed_df = (_parse_files if multi_line else _parse_lines)(
        folder.spark, paths, schema
    )
    record = F.col("record")
    # Reference every column: the CSV reader only checks the field count if none are pruned.
    quoted_fields = F.transform(
        F.array(*[record[name] for name in header]), _quote_csv_field
    )
    fields = [
        F.get("fields", positions[name]) if name in required_fields else F.lit("")
        for name in layout.fields
    ]
    line = F.when(F.isnull(record[_CORRUPT_RECORD_COLUMN]), F.concat_ws(",", *fields))
    return parsed_df.withColumn("fields", quoted_fields).select(
        _decode_file_name("file"),
        "file.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.lit(layout.table).alias("target_table"),
        line.otherwise(_quote_csv_field(record[_CORRUPT_RECORD_COLUMN])).alias(
            "line_text"
        ),
    )


def _parse_files(
    spark: SparkSession, files: list[str], schema: StructType
) -> DataFrame:
    records_df = spark.read.csv(files, schema, **_MULTILINE_READ_OPTIONS)
    return records_df.select(
        F.col("_metadata").alias("file"), F.struct("*").alias("record")
    )


def _parse_lines(
    spark: SparkSession, files: list[str], schema: StructType
) -> DataFrame:
    line = F.col("value")
    record = F.col("record")
    header = schema.names[:-1]
    lines_df = (
        spark.read.text(files)
        .filter(line != "")
        .select(F.col("_metadata").alias("file"), line)
    )
    parsed_df = lines_df.withColumn(
        "record", F.from_csv(line, schema.toDDL(), _DIALECT)
    )
    is_header = F.array(*[record[name] for name in header]).eqNullSafe(F.lit(header))
    has_unclosed_quote = F.regexp_count(line, F.lit('"')) % 2 == 1
    corrupt_record = F.when(has_unclosed_quote, line).otherwise(
        record[_CORRUPT_RECORD_COLUMN]
    )
    return parsed_df.filter(~is_header).withColumn(
        "record", record.withField(_CORRUPT_RECORD_COLUMN, corrupt_record)
    )


def _decode_file_name(metadata_column: str) -> Column:
    """Decode Spark's URI-encoded file name, preserving literal plus signs."""
    encoded_name = F.replace(
        F.col(metadata_column)["file_name"], F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(encoded_name).alias("file_name")


def _quote_csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = text.contains(",") | text.contains('"')
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(text, F.lit("")))
