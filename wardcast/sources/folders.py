"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on HDFS, an object store or local disk, accessed with the session's Hadoop config."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._open()
        return fs.isDirectory(path)

    def uri(self) -> str:
        """Return the fully qualified URI, using Spark's default scheme and working directory."""
        fs, path = self._open()
        return fs.makeQualified(path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self._open()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        if len(statuses) == 0:
            return []
        # Fetch all paths as a single "{a,b}" string to avoid a slow Py4J call per entry.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def read(self) -> bytes:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def first_line(self) -> str | None:
        """Return the first non-empty line of a UTF-8 file, decompressing ``.gz`` files."""
        (fs, path), java = self._open(), self.spark._jvm.java
        stream = fs.open(path)
        try:
            if self.path.endswith(".gz"):
                stream = java.util.zip.GZIPInputStream(stream)
            reader = java.io.BufferedReader(java.io.InputStreamReader(stream, "UTF-8"))
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next(filter(None, lines), None)
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read())

    def write(self, content: bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        fs, path = self._open()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a file atomically. The file must not already exist."""
        fs, path = self._open()
        if fs.exists(path):
            raise FileExistsError(self.path)
        temp_suffix = f".{uuid.uuid4().hex}.draft"
        Location(self.spark, self.path + temp_suffix).write(content)
        if not fs.rename(path.suffix(temp_suffix), path):
            raise OSError(f"could not create {self.path}")

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content, indent=4).encode())

    def make_folder(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    def move_onto(self, target: Location) -> None:
        """Move this file to ``target``, overwriting it. Atomic if the file system supports it."""
        (fs, path), hadoop = self._open(), self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(path, target._open()[1], options)

    def claim(self) -> Callable[[], None]:
        """Check that this path is unused and return a callback that deletes it recursively."""
        fs, path = self._open()
        if fs.exists(path):
            raise FileExistsError(self.path)
        return lambda: fs.delete(path, True)

    def create_folder_for_this_run(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._create_unique_folder(prefix)
        fs, path = folder._open()
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        folder = self._create_unique_folder(prefix)
        try:
            yield folder
        finally:
            fs, path = folder._open()
            fs.delete(path, True)

    def _create_unique_folder(self, prefix: str) -> Location:
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        return folder

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
