"""Helpers for running this package's NumPy code in Spark tasks on size-bounded slices."""

import io
import posixpath
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import wardcast
from wardcast.llm.arrays import lengths_to_offsets, run_offsets
from wardcast.session import settings
from wardcast.sources.scratch import materialize, get_scratch_root

# A worker's temporary arrays use about 30 to 60 times the memory of the texts being processed.
SLICE_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors, unless it is already deployed as an archive."""
    package_dir = Path(wardcast.__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_location = get_scratch_root(spark) / f"wardcast-{uuid.uuid4().hex}.zip"
        zip_location.create(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.uri())
        _shipped_app_ids.add(app_id)


def whole_text(text: Column | str) -> Column:
    """Sanitize text for all operators: replace invalid UTF-8 and map null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices whose total size, excluding the last row, is under ``limit``."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), limit):
        yield texts[row_slice]


def apply_text_kernel(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to size-bounded batches of full texts, returning a ``return_type`` column."""
    ship_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_text_slices(batch, slice_bytes))

    return apply_to_texts(whole_text(text))


def materialize_and_clean_shuffles(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, step_name)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, so that retries never expose a partial file."""
    file_system, path = fs.FileSystem.from_uri(uri)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
