"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted tables.

In each tree a set has a path of eight labels, each a 16-bit MinHash value. Two sets with Jaccard
similarity s share the first d labels with probability at least s**d. Sorted by path, a tree acts
as a prefix trie: sets with a common prefix are adjacent. A path is packed into two integers,
``head`` and ``tail``, with earlier labels in the higher bits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import to_list_array, mix64, is_run_start, to_struct_array
from wardcast.llm.workers import materialize_and_clean_shuffles

LABELS_PER_PATH = 8
PATHS_SCHEMA = "array<struct<head: long, tail: long>>"

_LABEL_BITS = 16
_HEAD_LABELS = 4


@dataclass(frozen=True)
class LshForest:
    """Finds candidate pairs with the given ``recall`` at ``threshold``, and higher recall above it."""

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be in (0, 1], and the recall in (0, 1)"
            )
        if self.trees * self._evidence(1) < self._needed:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def paths(self, hashes: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Compute each set's path in each tree. Sets must be non-empty and their hashes well mixed."""
        values = (hashes >> 32).astype(np.uint32)
        multipliers = (
            mix64(np.arange(self.trees * LABELS_PER_PATH)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(values)
        minhashes = np.empty((len(bounds) - 1, len(multipliers)), np.uint32)
        for column, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            minhashes[:, column] = np.minimum.reduceat(permuted, bounds[:-1])
        packed_labels = mix64(minhashes).astype(np.uint16).view(np.int64).ravel()
        paths = to_struct_array(head=packed_labels[::2], tail=packed_labels[1::2])
        return to_list_array(paths, self.trees * np.arange(len(bounds)))

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Assign each ``node`` a ``bucket`` per tree. Nodes that share a bucket are candidate pairs.

        ``signatures`` must have ``node`` and ``paths`` columns. Most singleton buckets are omitted.
        """
        leaves = materialize_and_clean_shuffles(
            self._without_lone_leaves(signatures), "tries"
        )
        depths = F.lit(self.depths(self._pairs_by_depth(leaves)))
        bucket = F.xxhash64("tree", _hash_prefix(depths[F.col("tree")]))
        return leaves.select(bucket.alias("bucket"), "node")

    def depths(self, pair_counts: np.ndarray) -> list[int]:
        """Choose each tree's prefix length, given its candidate ``pair_counts`` at each depth.

        All trees start at full depth. Prefixes are shortened greedily until the target recall is
        reached, taking the step that adds the fewest pairs relative to the recall gained. A tree in
        which a common passage makes many texts collide therefore keeps a long prefix.
        """
        depths = [LABELS_PER_PATH] * self.trees
        min_depth = self._shallowest

        def marginal_cost(tree: int, depth: int) -> float:
            gain = self._evidence(depth) - self._evidence(depths[tree])
            return (
                pair_counts[tree, depth]
                - pair_counts[tree, depths[tree]]
                + 4 ** (LABELS_PER_PATH - depth)
            ) / gain

        while sum(map(self._evidence, depths)) < self._needed:
            steps = [
                (t, d) for t in range(self.trees) for d in range(min_depth, depths[t])
            ]
            tree, depth = min(steps, key=lambda step: marginal_cost(*step))
            depths[tree] = depth
        return depths

    @property
    def _needed(self) -> float:
        return -math.log1p(-self.recall)

    def _evidence(self, depth: int) -> float:
        """Return the negative log probability that one tree misses a pair at the threshold."""
        return -math.log1p(-(self.threshold**depth)) if self.threshold < 1 else math.inf

    @property
    def _shallowest(self) -> int:
        """The minimum depth: one less than the best uniform depth, so some trees can stay deeper."""
        depths = range(1, LABELS_PER_PATH + 1)
        return max(
            1, sum(self.trees * self._evidence(d) >= self._needed for d in depths) - 1
        )

    def _without_lone_leaves(self, signatures: DataFrame) -> DataFrame:
        """Sort the tries and drop leaves that would be singletons at every allowed prefix length.

        The node is part of the sort key, so even a heavily skewed prefix is spread across tasks.
        Leaves at batch boundaries are kept, since their neighbours may be in another batch.
        """
        shift = _LABEL_BITS * max(_HEAD_LABELS - self._shallowest, 0)

        def drop_singletons(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_new_prefix = is_run_start(batch["head"].to_numpy() >> shift)
                is_singleton = np.zeros(len(batch), bool)
                is_singleton[1:-1] = is_new_prefix[1:-1] & is_new_prefix[2:]
                yield batch.filter(~is_singleton)

        leaves = signatures.select(F.posexplode("paths").alias("tree", "path"), "node")
        leaves = leaves.select("tree", "path.*", "node")
        return leaves.orderBy(*leaves.columns).mapInArrow(
            drop_singletons, leaves.schema
        )

    def _pairs_by_depth(self, leaves: DataFrame) -> np.ndarray:
        depth = F.col("depth")
        size = F.col("count").cast("double")
        totals = (
            leaves.withColumn(
                "depth",
                F.explode(F.lit([*range(self._shallowest, LABELS_PER_PATH + 1)])),
            )
            .groupBy("tree", "depth", _hash_prefix(depth))
            .count()
            .groupBy("tree", "depth")
            .agg(F.sum(size * (size - 1) / 2))
        )
        pair_counts = np.zeros((self.trees, LABELS_PER_PATH + 1))
        for tree, prefix_length, total in totals.collect():
            pair_counts[tree, prefix_length] = total
        return pair_counts


def _hash_prefix(depth: Column) -> Column:
    """Hash the first ``depth`` labels of the path."""

    def truncate_labels(col_name: str, end: int) -> Column:
        n_dropped = F.greatest(end - depth, F.lit(0))
        prefix = F.call_function("shiftright", F.col(col_name), _LABEL_BITS * n_dropped)
        return F.when(n_dropped < _HEAD_LABELS, prefix)

    return F.xxhash64(
        truncate_labels("head", _HEAD_LABELS), truncate_labels("tail", LABELS_PER_PATH)
    )
