"""Frequent itemset mining with a maximum itemset size and exact support counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.joins import splittable_join
from wardcast.sources.scratch import materialize


def frequent_sets(
    baskets: DataFrame,
    support: str,
    min_support: int,
    max_size: int,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` whose summed ``support`` is at least ``min_support``.

    ``baskets`` must have ``items``, a sorted array of distinct, individually frequent items. The
    result has the sorted ``members`` and the sums of ``support`` and ``totals`` over their baskets.

    Spark's FP-growth has no itemset size limit, so it would enumerate every subset of a few large
    overlapping baskets. Here each pass extends only frequent itemsets, by one item that is frequent
    with the same prefix. The cost of a large basket is therefore bounded by the number of
    candidates, and each task pre-aggregates its candidates before the shuffle.
    """
    agg_exprs = [F.sum(name).alias(name) for name in (support, *totals)]
    prefixes = _extend_itemsets(baskets.withColumn("members", F.slice("items", 1, 0)))
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(prefixes).groupBy("members").agg(*agg_exprs)
        frequent = materialize(
            candidates.filter(F.col(support) >= min_support), "frequent-sets"
        )
        itemsets_by_size.append(frequent)
        extensions = frequent.groupBy(
            F.slice("members", 1, size - 1).alias("members")
        ).agg(F.collect_list(F.element_at("members", size)).alias("_extensions"))
        extendable = splittable_join(prefixes, extensions, "members", "inner")
        prefixes = _extend_itemsets(
            extendable.withColumn("items", F.array_intersect("items", "_extensions"))
        ).drop("_extensions")
    return reduce(DataFrame.unionByName, itemsets_by_size)


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Explode ``items``, appending each to ``members`` and keeping only the items after it."""
    return (
        prefixes.select("*", F.posexplode("items").alias("_at", "_item"))
        .withColumns(
            {
                "members": F.concat("members", F.array("_item")),
                "items": F.slice("items", F.col("_at") + 2, F.size("items")),
            }
        )
        .drop("_at", "_item")
    )
