"""Scratch space for intermediate results, on shared storage that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardcast.sources.folders import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()
_scoped_scratch: ContextVar[Location | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_scratch_root(spark: SparkSession) -> Location:
    """Return this application's scratch root in the shared folder. It is deleted on exit."""
    shared_dir = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    with _roots_lock:
        if key not in _roots:
            _roots[key] = (
                Location(spark, shared_dir).create_folder_for_this_run("wardcast").path
            )
        return Location(spark, _roots[key])


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique, unused path in the scratch space."""
    return (
        _scoped_scratch.get() or get_scratch_root(spark)
    ) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, since streaming applications never finish."""
    with get_scratch_root(spark).temporary_folder("step") as folder:
        token = _scoped_scratch.set(folder)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


def materialize(
    df: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    reader: SparkSession | None = None,
    **options: str | int,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, to avoid recomputing a reused result.

    Unlike a cache, the table survives executor loss. Downstream queries also get column pruning
    and accurate size statistics for join planning. ``reader`` is the session used to read it back
    and defaults to ``df.sparkSession``. ``options`` are passed to the Parquet writer.
    """
    spark = reader or df.sparkSession
    path = new_scratch_folder(spark, prefix).path
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, for ``checkpoint()`` and iterative ML algorithms."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            (get_scratch_root(spark) / "checkpoints").path
        )


def _get_shared_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
