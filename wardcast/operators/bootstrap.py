"""Cluster bootstrap confidence intervals for ROC-AUC, e.g. resampling by patient."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.ranking import count_concordant_pairs, sweep_thresholds

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_SCHEMA = (
    "resample int, score double, positives long, negatives long, lead double"
)
_ORIGINAL_SAMPLE_ID = 0


def bootstrap_roc_auc_interval(
    scored: DataFrame,
    key: str,
    cluster_col: str,
    resamples: int,
    confidence: float,
    seed: int,
) -> DataFrame:
    """Compute the exact ``roc_auc`` and its percentile interval for each group with both classes.

    ``scored`` must have ``score``, ``label``, a unique ``row_id`` and a non-null string ``key``.

    Uses the Poisson bootstrap: a cluster's weight in each resample is derived from its hash, so
    rows are weighted in place rather than replicated. After a single sort by score, each Arrow
    batch is reduced to at most three segments per group and resample, which Spark aggregates into
    each resample's exact AUC.
    """

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, group in batch.groupby(key, sort=False):
                yield _aggregate_score_segments(group, resamples).assign(**{key: name})

    segments = (
        scored.withColumn("hash", F.xxhash64(cluster_col, F.lit(seed)))
        .select(key, "score", "label", "row_id", "hash")
        .orderBy(key, F.desc("score"), "row_id")
        .mapInPandas(aggregate_batches, f"{key} string, {_SEGMENT_SCHEMA}")
        .groupBy(key, "resample", "score")
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "lead")])
    )
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    aucs = (
        sweep_thresholds(segments, [key, "resample"])
        .groupBy(key, "resample")
        .agg(
            F.try_divide(
                F.sum(count_concordant_pairs() + F.col("lead")), num_pairs
            ).alias("area")
        )
    )
    is_original = F.col("resample") == _ORIGINAL_SAMPLE_ID
    resampled_auc = F.when(~is_original, F.col("area"))
    tail_prob = (1 - confidence) / 2
    return (
        aucs.groupBy(key)
        .agg(
            F.max(F.when(is_original, F.col("area"))).alias("roc_auc"),
            F.percentile(resampled_auc, tail_prob).alias("lower_bound"),
            F.percentile(resampled_auc, 1 - tail_prob).alias("upper_bound"),
        )
        .where(F.isnotnull("roc_auc"))
    )


def draw_poisson_weights(hashes: np.ndarray, resamples: int) -> np.ndarray:
    """Return a Poisson(1) weight for each cluster hash and resample.

    The draws are balanced: every cluster uses a permutation of the same quantiles, with the offset
    and stride determined by its hash. This stops a dominant cluster from distorting the interval
    through a few extreme draws. A prime number of resamples gives the most valid strides.
    """
    indices = np.arange(resamples)
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    quantiles = np.searchsorted(cdf, (indices + 0.5) / resamples).astype(np.int8)

    strides = indices[np.gcd(indices, resamples) == 1]
    stride_idx, offset = np.divmod(hashes, resamples)
    permutations = (np.outer(strides, indices) % resamples).astype(np.int32)
    return np.tile(quantiles, 2)[
        permutations[stride_idx % len(strides)] + offset.astype(np.int32)[:, None]
    ]


def _aggregate_score_segments(pdf: pd.DataFrame, resamples: int) -> pd.DataFrame:
    """Aggregate rows sorted by descending score, for the original sample and each resample.

    The first and last scores may span batch boundaries, so each gets its own segment. Interior
    scores are merged as if tied; ``lead`` corrects for this by recording the concordant pairs
    within the segment minus the credit that a tie would receive.
    """
    scores = pdf["score"].to_numpy()
    labels = pdf["label"].to_numpy(np.int8)
    poisson_weights = draw_poisson_weights(pdf["hash"].to_numpy(), resamples)
    weights = np.vstack([np.ones_like(labels), poisson_weights.T])
    run_starts = np.flatnonzero(np.r_[True, scores[1:] != scores[:-1]])
    positives = np.add.reduceat(weights * labels, run_starts, axis=1, dtype=np.int64)
    negatives = np.add.reduceat(
        weights * (1 - labels), run_starts, axis=1, dtype=np.int64
    )

    bounds = sorted({0, 1, len(run_starts) - 1, len(run_starts)})
    segments = []
    for start, end in zip(bounds, bounds[1:]):
        pos_counts = positives[:, start:end]
        neg_counts = negatives[:, start:end]
        twice_concordant = (
            neg_counts * (2 * pos_counts.cumsum(axis=1) - pos_counts)
        ).sum(axis=1)
        segment = {
            "resample": np.arange(resamples + 1, dtype=np.int32),
            "score": scores[run_starts[start]],
            "positives": pos_counts.sum(axis=1),
            "negatives": neg_counts.sum(axis=1),
        }
        segment["lead"] = (
            twice_concordant - segment["positives"] * segment["negatives"]
        ) / 2
        segments.append(pd.DataFrame(segment))
    return pd.concat(segments)
