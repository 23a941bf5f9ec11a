"""Skew-tolerant joins against lookup tables that have one row per join key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators.ordered import get_min_slice_rows
from wardcast.operators.samples import get_cached_sample_result

# Only the most frequent keys are salted; any key beyond this limit has under 0.4% of the rows.
MAX_SALTED_KEYS = 256
_SAMPLES_PER_SKEWED_KEY = 32
# Maximum size of the ID bitmap in 64-bit words. IDs outside its range wrap around.
MAX_BITMAP_WORDS = 1 << 19


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of the join keys that have too many rows for one task, detected by sampling.

    Sampling only affects which keys are salted, never the join result.
    """

    hashes: frozenset[int]

    @classmethod
    def find(cls, rows: DataFrame, *keys: str) -> SkewedKeys:
        """Detect skewed keys by sampling ``rows``, which should be read directly from a table."""
        params = (keys, 2 * get_min_slice_rows(rows.sparkSession))
        return get_cached_sample_result(
            rows.select(*keys), params, lambda: cls._sample(rows, *params)
        )

    @classmethod
    def _sample(
        cls, rows: DataFrame, keys: Sequence[str], skew_threshold: int
    ) -> SkewedKeys:
        min_samples = min(_SAMPLES_PER_SKEWED_KEY, skew_threshold)
        counts = (
            rows.sample(fraction=min_samples / skew_threshold, seed=0)
            .select(F.explode(F.array(*map(F.xxhash64, keys))).alias("hash"))
            .groupBy("hash")
            .count()
        )
        skewed = counts.filter(F.col("count") >= min_samples).orderBy(
            F.desc("count"), "hash"
        )
        return cls(frozenset(row.hash for row in skewed.take(MAX_SALTED_KEYS)))

    def includes(self, key: str) -> Column:
        """Return whether the key is skewed. Null keys can be skewed; the result is never null."""
        return F.xxhash64(key).isin(sorted(self.hashes))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: str,
        how: str,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join. ``rows`` need not be the sampled DataFrame.

        Rows with a skewed key are distributed across all partitions by a hash of their
        ``spread_by`` columns, and the matching lookup row is replicated for each salt value.
        """
        if not self.hashes:
            return rows.join(lookup, key, how)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = F.when(self.includes(key), 2 * num_partitions).otherwise(1)
        salted = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Detect the :class:`SkewedKeys` of ``rows`` and join with those keys salted."""
    return SkewedKeys.find(rows, key).join(rows, lookup, key, how, spread_by)


def join_with_duplicates(
    rows: DataFrame, lookups: Mapping[str, DataFrame], how: str
) -> DataFrame:
    """Join a table that may contain duplicate rows to each lookup in turn, on that lookup's key.

    Salting cannot separate exact duplicates, but a heavily duplicated row is skewed on all its
    keys. Such rows skip the shuffle and are broadcast-joined to the lookup rows for the skewed keys
    (at most ``MAX_SALTED_KEYS``). All inputs may be scanned twice, so they should be materialized.
    """
    skewed = SkewedKeys.find(rows, *lookups)
    all_keys_skewed = reduce(and_, map(skewed.includes, lookups))
    unshuffled = rows.filter(all_keys_skewed)
    shuffled = rows.filter(~all_keys_skewed)
    for key, lookup in lookups.items():
        unshuffled = unshuffled.join(
            F.broadcast(lookup.filter(skewed.includes(key))), key, how
        )
        shuffled = skewed.join(shuffled, lookup, key, how, spread_by=rows.columns)
    return shuffled.unionByName(unshuffled) if skewed.hashes else shuffled


def split_by_candidates(
    rows: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by integer ``key`` into possible matches in ``ids`` and definite non-matches.

    A broadcast bitmap of bounded size avoids shuffling ``rows``. Only the candidates need an exact
    join afterwards, and there are few of them as long as the bitmap is sparse.
    """
    word_index = F.pmod(F.shiftright(key, 6), F.lit(MAX_BITMAP_WORDS)).alias("_word")
    bit_mask = F.expr(f"shiftleft(1L, int(`{key}` & 63))")
    bitmap = ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = rows.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).select(*rows.columns), joined.filter(~is_set).select(
        *rows.columns
    )


def splittable_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Join to an aggregate that is normally small enough for Spark to broadcast.

    If it is not, adaptive query execution must be able to split skewed partitions, which it cannot
    do when an upstream or downstream aggregation shares the join's partitioning. Adding the key's
    hash to the join keys gives the join its own partitioning without changing the result.
    """
    left, right = (df.withColumn("_hash", F.hash(key)) for df in (rows, lookup))
    return left.join(right, ["_hash", key], how).drop("_hash")
