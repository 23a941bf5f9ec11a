"""Exact isotonic regression of a binary label on a score, for any number of groups at once."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.ordered import SlicedWindow, max_before
from wardcast.operators.ranking import count_labels_by_score
from wardcast.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_isotonic_fit(scored: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the non-decreasing least-squares fit of ``label`` on ``score`` as ``output_col``.

    ``scored`` must also have a unique, non-null ``row_id`` and a non-null ``key``. The fit is a
    monotonic step function, so each row takes the highest step starting at or below its score.
    """
    scored = materialize(scored, "scored")
    positive_rate = F.col("positives") / (F.col("positives") + F.col("negatives"))
    steps = _fit_isotonic_steps(scored, key).select(
        key, "score", positive_rate.alias("_step")
    )
    window = SlicedWindow.fit(scored, [key], ["score", "row_id"])
    combined = scored.unionByName(materialize(steps, "steps"), allowMissingColumns=True)
    fitted = window.scan(combined, **{output_col: max_before("_step")})
    return fitted.where(F.isnotnull("row_id")).drop("_step")


def pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks, sorted by score, until the positive rate is strictly increasing."""
    block_starts = np.arange(len(blocks))
    positives = blocks["positives"].to_numpy()
    negatives = blocks["negatives"].to_numpy()
    while True:
        positive_rate = positives / (positives + negatives)
        pool_starts = np.flatnonzero(
            np.r_[True, positive_rate[1:] > positive_rate[:-1]]
        )
        if len(pool_starts) == len(block_starts):
            return blocks.iloc[block_starts].assign(
                positives=positives, negatives=negatives
            )
        block_starts = block_starts[pool_starts]
        positives = np.add.reduceat(positives, pool_starts)
        negatives = np.add.reduceat(negatives, pool_starts)


def _fit_isotonic_steps(scored: DataFrame, key: str) -> DataFrame:
    """Return the steps of the isotonic fit, each with its minimum score and label counts.

    Violators can be pooled in any order, so each range partition is pooled independently and only
    the resulting steps are shuffled to one task per group. Steps have distinct positive rates,
    which bounds a partition of n rows to O(n^(2/3)) steps; in practice there are dozens.
    """

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending_group: list[pd.DataFrame] = []
        for batch in batches:
            groups = pd.concat([*pending_group, batch]).groupby(key, sort=False)
            pooled = [pool_adjacent_violators(blocks) for _, blocks in groups]
            yield from pooled[:-1]
            pending_group = pooled[-1:]
        yield from pending_group

    def pool_group(blocks: pd.DataFrame) -> pd.DataFrame:
        return pool_adjacent_violators(blocks.sort_values("score"))

    counts = count_labels_by_score(scored, [key])
    return (
        counts.orderBy(key, "score")
        .mapInPandas(pool_partition, counts.schema)
        .groupBy(key)
        .applyInPandas(pool_group, counts.schema)
    )
