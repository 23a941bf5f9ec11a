"""Human-readable, spreadsheet-compatible CSV reports."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardcast.sources.folders import Location
from wardcast.sources.versions import VersionStore

# Standard CSV: quotes escaped by doubling, whitespace preserved, ISO 8601 timestamps in UTC.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
}
# Override nullValue, otherwise the reader also parses quoted empty strings as null.
_STRICT_READ_OPTIONS = {"multiLine": True, "mode": "FAILFAST", "nullValue": "\0"}
_PUBLISHED_PART_PATTERN = re.compile(r"part-\d+\.csv")


class CsvReport:
    """A versioned CSV report that is replaced on each run.

    Large reports are written in parallel as part files, each with a header. Reading the files in
    name order preserves any sort order. For downstream consumers, ``<name>.manifest`` next to the
    report folder always lists the current files, one per line.
    """

    def __init__(self, root: Location):
        self._spark = root.spark
        self._versions = VersionStore(root)

    def replace(self, df: DataFrame, is_summary: bool = False) -> None:
        """Publish a new version. Bounded-size summaries are also copied to ``<name>.csv``."""
        with self._versions.publishing(schema=df.schema.jsonValue()) as folder:
            (df.coalesce(1) if is_summary else df).write.options(**CSV_FORMAT).csv(
                folder.path
            )
        root_path = self._versions.home.path
        uri = folder.uri()
        part_names = [name for name in folder.names() if name.endswith(".csv")]
        manifest = "".join(f"{uri}/{name}\n" for name in part_names)
        Location(self._spark, f"{root_path}.manifest").write(manifest.encode())
        if is_summary:
            Location(self._spark, f"{root_path}.csv").write(
                (folder / part_names[0]).read()
            )

    def folder(self) -> str:
        """Return the folder path of the current version."""
        return self._versions.current().folder.path

    def read(self) -> DataFrame:
        current = self._versions.current()
        schema = StructType.fromJson(current.details["schema"])
        return read_report(current.folder, schema)


def publish_report_files(
    staging: Location, destination: Location, columns: Sequence[str]
) -> None:
    """Move staged report files into ``destination``, overwriting the published part files.

    Files have fixed names and are replaced one at a time, so the folder stays available to
    readers. The file count never shrinks: leftover parts are overwritten with header-only files.
    """
    part_names = [name for name in staging.names() if name.endswith(".csv")]
    old_count = sum(
        bool(_PUBLISHED_PART_PATTERN.fullmatch(name)) for name in destination.names()
    )
    destination.make_folder()
    for index in range(max(len(part_names), old_count)):
        target = destination / f"part-{index:05d}.csv"
        if index < len(part_names):
            (staging / part_names[index]).move_onto(target)
        else:
            target.write(f"{','.join(columns)}\n".encode())


def read_report(folder: Location, schema: StructType) -> DataFrame:
    return folder.spark.read.options(**CSV_FORMAT, **_STRICT_READ_OPTIONS).csv(
        folder.path, schema
    )
