"""Key-based deduplication and change detection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` with nulls first.

    Uses an aggregation rather than a window, so each task reduces a skewed key to one row
    before the shuffle. This also works on streaming DataFrames.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. See :func:`get_first_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def get_newer_records(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key, unless the existing row is at least as recent."""
    existing_versions = existing.select(*keys, F.struct(*order_by).alias("_stored"))
    return (
        get_last_per_key(incoming, keys, order_by)
        .join(existing_versions, list(keys), "left")
        .filter(F.col("_stored").isNull() | (F.struct(*order_by) > F.col("_stored")))
        .select(*incoming.columns)
    )


def compute_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes (flagged ``removed``) from ``old`` to ``new``."""
    payload = F.struct(*[name for name in new.columns if name not in keys])
    return (
        new.select(*keys, payload.alias("_new"))
        .join(old.select(*keys, payload.alias("_old")), list(keys), "full")
        .filter(~F.col("_new").eqNullSafe(F.col("_old")))
        .select(*keys, "_new.*", F.isnull("_new").alias("removed"))
        .select(*new.columns, "removed")
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)
