"""A directory of named tables, models and reports."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardcast.sources.folders import Location
from wardcast.sources.reports import CsvReport
from wardcast.sources.schemas import SCHEMAS
from wardcast.sources.scratch import new_scratch_folder
from wardcast.sources.tables import StoredTable
from wardcast.sources.versions import VersionStore

# Directories that contain nested versioned outputs.
_GROUPS = ("reports", "progress", "lookups")


@dataclass(frozen=True)
class TableState:
    """A table's change-detection fingerprint and, if external, its latest file modification time."""

    fingerprint: str
    newest_file: int | None = None


class Warehouse:
    """The input or output directory of a job.

    A table is either external, delivered as ``<name>.parquet`` (a file or a directory of files),
    or stored by a job under ``<name>/``. The stored table takes precedence, so one job's output
    directory can be the next job's input directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.home = Location(spark, str(path).rstrip("/"))

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None) -> Warehouse:
        """Return a warehouse at ``path``, defaulting to a new scratch directory for the session."""
        return cls(spark, path or new_scratch_folder(spark, "output").path)

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        bucket_by: Sequence[str] = (),
    ) -> StoredTable:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return StoredTable(
            self.home / name, parsed_schema or SCHEMAS.get(name), bucket_by
        )

    def delivered(self, name: str) -> Location:
        return self.home / f"{name}.parquet"

    def report(self, name: str) -> CsvReport:
        return CsvReport(self.home / "reports" / name)

    def has(self, name: str) -> bool:
        return self.table(name).exists() or self.delivered(name).exists()

    def read(self, name: str, as_of: TableState | None = None) -> DataFrame:
        """Read a table's current rows, selecting exactly its declared columns if it has a schema.

        External files modified after the ``as_of`` state are excluded.
        """
        table = self.table(name)
        if name not in SCHEMAS:
            return table.read()
        if table.exists():
            return table.read().select(*SCHEMAS[name].names)
        df = self.read_delivered(name)
        return (
            df
            if as_of is None
            else df.filter(_file_modification_time() <= as_of.newest_file)
        )

    def read_delivered(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.delivered(name).path)

    def delivered_since(
        self,
        name: str,
        fingerprint: str | None,
        high_watermark: int | None,
        current_state: TableState,
    ) -> DataFrame | None:
        """Return rows added since an earlier state, or None unless new files are the only change."""
        if high_watermark is None or current_state.newest_file is None:
            return None
        previous_files = list_files(self.delivered(name)).filter(
            F.col("time") <= high_watermark
        )
        if compute_file_state(previous_files).first().fingerprint != fingerprint:
            return None
        is_new = _file_modification_time().between(
            high_watermark + 1, current_state.newest_file
        )
        return self.read_delivered(name).filter(is_new)

    def register_views(self, *names: str) -> None:
        """Register tables as temporary views for ``spark.sql``. Fails if any table is missing."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the external files at ``<name>.parquet`` as a stream, in arrival order."""
        if not self.delivered(name).exists():
            raise FileNotFoundError(self.delivered(name).path)
        # By default, the file source skips files more than a week older than the newest file.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file source requires a directory unless the path is a glob, hence the braces.
        return reader.parquet((self.home / f"{{{name}.parquet}}").path)

    def states(self, *names: str) -> dict[str, TableState]:
        fingerprints = {name: self.table(name).note("fingerprint") for name in names}
        states = {
            name: TableState(fingerprint) for name, fingerprint in fingerprints.items()
        }
        file_states = [
            compute_file_state(list_files(self.delivered(name))).withColumn(
                "name", F.lit(name)
            )
            for name in names
            if fingerprints[name] is None
        ]
        for *state, name in (
            reduce(DataFrame.union, file_states).collect() if file_states else []
        ):
            states[name] = TableState(*state)
        return states

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes when any of the tables is written or its files change."""
        return hashlib.sha256(repr(self.states(*names)).encode()).hexdigest()

    def origins(self, *names: str) -> dict[str, list[str]]:
        """Return each table's warehouse URI and fingerprint, as lineage for derived outputs."""
        states = self.states(*names)
        return {
            name: [self.home.uri(), state.fingerprint] for name, state in states.items()
        }

    def is_up_to_date(self, name: str) -> bool:
        """Return whether a table is stored with ``origins`` lineage and its sources are unchanged.

        Tables in this warehouse override the recorded sources. Missing sources count as unchanged.
        """
        lineage = self.table(name).note("origins") or {}
        paths = {
            t: self.home.path if self.has(t) else path
            for t, (path, _) in lineage.items()
        }
        for path in set(paths.values()):
            source = Warehouse(self.spark, path)
            states = source.states(
                *[t for t in paths if paths[t] == path and source.has(t)]
            )
            if any(
                state.fingerprint != lineage[table][1]
                for table, state in states.items()
            ):
                return False
        return bool(lineage)

    def unused(self) -> list[Location]:
        """List paths from earlier runs that no current table, model or report references."""

        def find_unused(location: Location, recursive: bool) -> list[Location]:
            if VersionStore(location).exists():
                return VersionStore(location).unused()
            children = location.names() if recursive and location.is_folder() else []
            return [
                path for name in children for path in find_unused(location / name, True)
            ]

        names = [name for name in self.home.names() if not name.endswith(".parquet")]
        return [
            path
            for name in names
            for path in find_unused(self.home / name, name in _GROUPS)
        ]


def list_files(location: Location) -> DataFrame:
    """List the ``path``, ``length`` and ``time`` of files at a path or glob without opening them."""
    files = location.spark.read.load(
        location.path, "binaryFile", recursiveFileLookup=True
    )
    return files.select(
        "path", "length", F.unix_micros("modificationTime").alias("time")
    )


def compute_file_state(files: DataFrame) -> DataFrame:
    digest = F.coalesce(F.bit_xor(F.xxhash64("path", "length", "time")), F.lit(0))
    return files.agg(
        F.hex(digest).alias("fingerprint"), F.max("time").alias("newest_file")
    )


def _file_modification_time() -> Column:
    return F.unix_micros("_metadata.file_modification_time")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
