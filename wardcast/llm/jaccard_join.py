"""Similarity self-join of a corpus, using the Jaccard similarity of word shingles.

Texts with identical shingle sets are first collapsed into one node, so exact duplicates add no
comparisons. An LSH forest then buckets similar nodes together. Buckets are never expanded into
pairs. Instead, each node is assigned to one size-bounded block, colocated with its candidates, and
two blocks that share a bucket form a tile. A task verifies a tile by computing exact similarities
from the texts. Each pair belongs to only one tile, however many trees find it, and a large cluster
of near-duplicates is split across many tiles. Texts that land in a large bucket only because they
share a passage are separated beforehand by prefix filtering on their rare shingles.

Shingles, shingle sets and rows are identified by 64-bit hashes.
"""

from collections.abc import Callable
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.arrays import to_list_array, row_sums, to_struct_array
from wardcast.llm.components import find_connected_components
from wardcast.llm.lsh_forest import PATHS_SCHEMA, LshForest
from wardcast.llm.shingles import compute_jaccard_matrix, build_shingle_sets
from wardcast.llm.workers import (
    apply_text_kernel,
    materialize_and_clean_shuffles,
    whole_text,
)
from wardcast.operators.joins import salted_join, splittable_join

# Above this many nodes, a bucket counts as large and a shingle counts as common.
_LARGE_BUCKET_THRESHOLD = 16
# Approximate maximum number of texts per block, regardless of their length.
_TEXTS_PER_BLOCK = 512
# Above this many nodes in a bucket, precomputing connected components is worth the extra pass.
_HUGE_BUCKET = 4 * _TEXTS_PER_BLOCK
# Small enough for a slice's shingles to stay in the CPU cache during the MinHash permutations.
_SLICE_BYTES = 512 << 10


class JaccardJoin:
    """Links every pair of rows whose full ``text`` meets the similarity threshold.

    There are no false positives, and the false negative probability is at most 1 - ``forest.recall``.
    Texts without words, including null and empty ones, are duplicates of each other. Rows with a null
    or duplicate ``doc_id`` are processed like any other. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        forest: LshForest = LshForest(),
        shingle_words: int = 5,
        block_bytes: int = 2 << 20,
    ):
        self._docs = docs
        self._forest = forest
        self._width = shingle_words
        self._block_bytes = block_bytes

    def classes(self) -> DataFrame:
        """Return the ``doc_id``, ``class_id`` and ``n_links`` of each row.

        A class is a connected component of linked rows, identified by its smallest ``doc_id``.
        ``n_links`` counts the other rows directly linked to the row, including exact duplicates.
        """
        node_classes = self._classified.selectExpr(
            "node", "keeper.doc_id as class_id", "n_links"
        )
        doc_nodes = self._rows.select("doc_id", "node")
        return salted_join(doc_nodes, node_classes, "node", "inner", ["doc_id"]).drop(
            "node"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to one unchanged row per class, keeping the smallest ``doc_id`` (nulls last).

        Ties between rows with the same id and text are broken arbitrarily. Texts already known to be
        connected are not compared, so on large clusters this is much cheaper than computing all links.
        """
        keyed_docs = self._docs.select(
            _row_key().alias("row_key"), F.struct("*").alias("row")
        )
        deduplicated = keyed_docs.dropDuplicates(["row_key"]).join(
            self._keepers, "row_key", "semi"
        )
        return deduplicated.select("row.*")

    def links(self) -> DataFrame:
        """Return the ``left_id``, ``right_id`` and ``similarity`` of each near-duplicate pair.

        Exact duplicates (see :meth:`copies`) are represented only by their smallest id.
        """
        schema = "left_id long, right_id long, similarity double"
        return self._verify(self._tiles(), _list_edges, schema)

    def copies(self) -> DataFrame:
        """Map each row's ``doc_id`` to ``original_id``, the smallest id with the same shingle set."""
        originals = self._nodes.select(
            "node", F.col("first.doc_id").alias("original_id")
        )
        doc_nodes = self._rows.select("doc_id", "node")
        return salted_join(doc_nodes, originals, "node", "inner", ["doc_id"]).drop(
            "node"
        )

    @cached_property
    def _rows(self) -> DataFrame:
        forest, width = self._forest, self._width

        def compute_signatures(texts: pa.Array) -> pa.StructArray:
            hashes, bounds = build_shingle_sets(texts, width)
            node = row_sums(hashes, bounds).view(np.int64)
            return to_struct_array(node=node, paths=forest.paths(hashes, bounds))

        signature = apply_text_kernel(
            "text", compute_signatures, f"node long, paths {PATHS_SCHEMA}", _SLICE_BYTES
        )
        signatures_df = self._docs.select(
            F.col("doc_id").cast("long"),
            _row_key().alias("row_key"),
            F.octet_length(whole_text("text")).alias("bytes"),
            signature["node"].alias("node"),
            signature["paths"].alias("paths"),
        )
        return materialize_and_clean_shuffles(signatures_df, "signatures")

    @cached_property
    def _nodes(self) -> DataFrame:
        sort_key = F.struct(
            F.isnull("doc_id").alias("is_nameless"), "doc_id", "row_key"
        )
        nodes = self._rows.groupBy("node").agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            F.first("paths").alias("paths"),
        )
        return materialize_and_clean_shuffles(nodes, "nodes")

    @cached_property
    def _members(self) -> DataFrame:
        return materialize_and_clean_shuffles(
            _find_candidate_buckets(self._forest.buckets(self._nodes)), "buckets"
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """The ``text``, smallest id and row count of each node that shares a bucket."""
        node_details = self._nodes.select(
            "node", "first.doc_id", "first.row_key", "copies"
        )
        candidate_nodes = node_details.join(
            self._members.select("node").distinct(), "node"
        )
        texts = self._docs.select(
            _row_key().alias("row_key"), whole_text("text").alias("text")
        )
        return materialize_and_clean_shuffles(
            texts.dropDuplicates(["row_key"]).join(candidate_nodes, "row_key"),
            "candidates",
        )

    def _without_false_crowds(self) -> DataFrame:
        """Return bucket memberships after prefix filtering the large buckets. No links are lost.

        Shingles of nodes in large buckets are ranked by ascending frequency among those nodes. Linked
        nodes differ in at most 1 - threshold of their shingles, so their prefixes must overlap. Rare
        prefix shingles become small buckets, and nodes with an all-rare prefix leave the large ones.
        """
        width = self._width
        is_large = F.col("size") > _LARGE_BUCKET_THRESHOLD

        def hash_shingles(texts: pa.Array) -> pa.ListArray:
            hashes, bounds = build_shingle_sets(texts, width)
            return to_list_array(hashes.view(np.int64), bounds)

        large_buckets = self._members.filter(is_large)
        texts = self._candidates.join(large_buckets, "node", "semi")
        shingles_col = apply_text_kernel("text", hash_shingles, "array<long>").alias(
            "set"
        )
        shingle_sets = materialize_and_clean_shuffles(
            texts.select("node", shingles_col), "sets"
        )
        prefix_length = F.ceil((1 - self._forest.threshold) * F.size("set")) + 1
        node_shingles = shingle_sets.select(
            "node", prefix_length.alias("last"), F.explode("set").alias("shingle")
        )
        # Shingles that occur in the same set of nodes map to the same bucket.
        bucket_aggs = F.count("*").alias("size"), F.bit_xor("node").alias("bucket")
        rare_shingles = (
            node_shingles.groupBy("shingle").agg(*bucket_aggs).filter(~is_large)
        )
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy("size", "shingle")
        )
        prefix_buckets = materialize_and_clean_shuffles(
            splittable_join(node_shingles, rare_shingles, "shingle", "inner")
            .withColumn("place", rank)
            .filter(F.col("place") <= F.col("last"))
            .groupBy("node", "bucket")
            .agg(F.bool_or(F.col("place") == F.col("last")).alias("can_leave")),
            "rare-shingles",
        )
        remaining_members = large_buckets.join(
            prefix_buckets.filter("can_leave"), "node", "anti"
        )
        member_dfs = self._members.filter(~is_large), remaining_members, prefix_buckets
        return reduce(
            DataFrame.union, [df.select("bucket", "node") for df in member_dfs]
        )

    @cached_property
    def _thinned(self) -> DataFrame:
        return materialize_and_clean_shuffles(
            _find_candidate_buckets(self._without_false_crowds()), "buckets"
        )

    def _in_blocks(self, node_groups: DataFrame) -> DataFrame:
        """Add a ``block`` column that hash-partitions each ``home`` group by text size and count."""
        load = F.greatest(
            F.col("bytes") / self._block_bytes, F.lit(1 / _TEXTS_PER_BLOCK)
        )
        node_loads = node_groups.join(
            self._nodes.select("node", load.alias("load")), "node"
        )
        block_counts = node_loads.groupBy("home").agg(
            F.ceil(F.sum("load")).alias("blocks")
        )
        block = F.xxhash64("home", F.pmod(F.xxhash64("home", "node"), "blocks"))
        return splittable_join(node_loads, block_counts, "home", "inner").withColumn(
            "block", block
        )

    def _tiles(self, components: DataFrame | None = None) -> DataFrame:
        """Return each candidate ``node``, its ``block``, and the blocks to compare with (``others``).

        Each of the precomputed ``components`` gets dedicated blocks, which are compared with blocks
        outside the component but not with each other.
        """
        members, component = self._thinned, F.col("core")
        # Almost all near-duplicates of a text share a bucket with the smallest node among them.
        node_groups = members.groupBy("node").agg(F.min("lead").alias("home"))
        if components is None:
            node_groups = node_groups.withColumn("core", F.lit(None).cast("long"))
        else:
            node_groups = node_groups.join(
                components.toDF("node", "core"), "node", "left"
            )
            node_groups = node_groups.withColumn(
                "home", F.nvl2(component, F.xxhash64(component), "home")
            )
        blocks = self._in_blocks(node_groups).select("node", "block", "core")
        assignments = materialize_and_clean_shuffles(
            members.select("bucket", "node").join(blocks, "node"), "blocks"
        )

        # Bucket members in the same component (or in none) are all compared with the same blocks.
        join_key = F.xxhash64("bucket", component).alias("party")
        blocks_to_compare = F.filter(
            "present", lambda x: component.isNull() | ~component.eqNullSafe(x["core"])
        )
        bucket_targets = (
            assignments.groupBy("bucket")
            .agg(
                F.sort_array(F.collect_set(F.struct("block", "core"))).alias("present")
            )
            .withColumn("core", F.explode(F.array_distinct("present.core")))
            .select(join_key, blocks_to_compare["block"].alias("others"))
        )
        node_targets = splittable_join(
            assignments.select(join_key, "node", "block"),
            bucket_targets,
            "party",
            "inner",
        )
        target_blocks = F.array_distinct(F.flatten(F.collect_set("others"))).alias(
            "others"
        )
        return node_targets.groupBy("node", "block").agg(target_blocks)

    def _cores(self) -> DataFrame | None:
        """Precompute partial connected components as star graphs, or return None if no bucket is huge.

        Each node is compared with one random block in each of its two largest buckets. The two
        partitionings overlap, so a cluster of near-duplicates ends up in a single component.
        """
        huge_buckets = self._thinned.filter(F.col("size") > _HUGE_BUCKET)
        if huge_buckets.isEmpty():
            return None
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("size"), "bucket")
        )
        node_groups = huge_buckets.select(
            "node", F.col("bucket").alias("home"), rank.alias("place")
        )
        blocks = self._in_blocks(node_groups.filter(F.col("place") <= 2))
        summaries = self._summaries(
            blocks.select("node", "block", F.array("block").alias("others"))
        )
        return materialize_and_clean_shuffles(
            find_connected_components(_edges(summaries)), "cores"
        )

    def _verify(
        self,
        tiles: DataFrame,
        build_result: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``build_result`` to each tile's rows (sorted by node) and thresholded similarities."""
        threshold = self._forest.threshold
        width = self._width

        def verify_tile(tile_key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("node")
            similarity = compute_jaccard_matrix(
                *build_shingle_sets(rows["text"].combine_chunks(), width)
            )
            similarity[similarity < threshold] = 0
            if tile_key[0] != tile_key[1]:
                similarity[np.equal.outer(*[rows["block"].to_numpy()] * 2)] = 0
            return build_result(rows, similarity)

        tile_cols = {
            "low": F.least("block", "other"),
            "high": F.greatest("block", "other"),
        }
        return (
            self._candidates.join(tiles, "node")
            .select(
                "node",
                "doc_id",
                "copies",
                "text",
                "block",
                F.explode("others").alias("other"),
            )
            .withColumns(tile_cols)
            .groupBy(*tile_cols)
            .applyInArrow(verify_tile, schema)
        )

    def _summaries(self, tiles: DataFrame) -> DataFrame:
        summaries = self._verify(
            tiles, _summarise_edges, "node long, parent long, links long"
        )
        return materialize_and_clean_shuffles(summaries, "links")

    def _rooted(self, edges: DataFrame) -> DataFrame:
        """Return each node with the ``root`` of its connected component."""
        nodes = self._nodes.drop("paths").join(
            find_connected_components(edges), "node", "left"
        )
        return nodes.withColumn("root", F.coalesce("parent", "node"))

    @cached_property
    def _keepers(self) -> DataFrame:
        """The ``row_key`` of each class's representative row, the one with the smallest id."""
        components = self._cores()
        edges = _edges(self._summaries(self._tiles(components)))
        nodes = self._rooted(edges if components is None else edges.union(components))
        representatives = nodes.groupBy("root").agg(F.min("first").alias("keeper"))
        return materialize_and_clean_shuffles(
            representatives.select("keeper.row_key"), "keepers"
        )

    @cached_property
    def _classified(self) -> DataFrame:
        """Each ``node`` with its class representative (``keeper``) and per-row ``n_links``."""
        summaries = self._summaries(self._tiles())
        link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = self._rooted(_edges(summaries)).join(link_counts, "node", "left")
        representatives = nodes.groupBy("root").agg(F.min("first").alias("keeper"))
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        classified = splittable_join(nodes, representatives, "root", "inner")
        return materialize_and_clean_shuffles(
            classified.select("node", "keeper", n_links.alias("n_links")), "classes"
        )


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's ``size`` and smallest node."""
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("lead")
    )
    return splittable_join(
        members, bucket_stats.filter(F.col("size") > 1), "bucket", "inner"
    )


def _edges(summaries: DataFrame) -> DataFrame:
    return summaries.filter(F.col("node") != F.col("parent")).select("node", "parent")


def _row_key() -> Column:
    return F.xxhash64("doc_id", whole_text("text"))


def _list_edges(rows: pa.Table, similarity: np.ndarray) -> pa.Table:
    id_order = np.argsort(rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy())
    left, right = (
        id_order[indices]
        for indices in np.nonzero(np.triu(similarity[np.ix_(id_order, id_order)]))
    )
    endpoints = {
        "left_id": rows["doc_id"].take(left),
        "right_id": rows["doc_id"].take(right),
    }
    return pa.table(endpoints | {"similarity": similarity[left, right]})


def _summarise_edges(rows: pa.Table, similarity: np.ndarray) -> pa.Table:
    """Return each linked node's linked row count and the smallest node reachable within the tile."""
    is_linked = similarity > 0
    nodes = rows["node"].to_numpy()
    parents = np.arange(len(nodes))
    prev_parents = None
    while not np.array_equal(parents, prev_parents):
        prev_parents = parents
        parents = np.where(is_linked, parents, parents[:, None]).min(axis=1)
        parents = parents[parents]
    link_counts = is_linked @ rows["copies"].to_numpy()
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "parent": nodes[parents[has_links]],
            "links": link_counts[has_links],
        }
    )
