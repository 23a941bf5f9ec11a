"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.workers import materialize_and_clean_shuffles
from wardcast.operators.joins import splittable_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's root (the smallest node) as ``parent``.

    ``edges`` has a ``node`` and a smaller ``parent``, and should be materialized. In each iteration
    a node keeps only its minimum parent and advances to that parent's own (pointer jumping). Its
    other parents are linked to the minimum one. Path lengths halve until every component is a star.
    """
    node, parent, min_parent, grandparent = map(
        F.col, ("node", "parent", "least", "above")
    )
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        joined = splittable_join(edges, min_parents, "node", "inner")
        joined = splittable_join(
            joined, min_parents.toDF("parent", "above"), "parent", "left"
        )
        endpoints = F.when(parent == min_parent, node).otherwise(
            min_parent
        ), F.coalesce(grandparent, parent)
        new_edges = joined.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
        edges = materialize_and_clean_shuffles(
            new_edges.filter(node != parent).distinct(), "edges"
        )
    return edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every component is a star: each node's incident edges share one parent."""
    endpoints = edges.select(
        F.explode(F.array("node", "parent")).alias("end"), "parent"
    )
    conflicts = endpoints.groupBy("end").agg(
        (F.min("parent") != F.max("parent")).alias("is_torn")
    )
    return not conflicts.agg(F.bool_or("is_torn")).first()[0]
