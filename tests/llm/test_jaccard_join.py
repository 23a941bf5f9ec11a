import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, documents, generate_text
from tests.support import collect_by_key, table, collect_tuples
from wardcast.llm.arrays import mix64
from wardcast.llm.components import find_connected_components
from wardcast.llm.jaccard_join import JaccardJoin
from wardcast.llm.lsh_forest import LABELS_PER_PATH, LshForest


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def brute_force_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    tokenized = [WORD_PATTERN.findall((text or "").lower()) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    overlaps = {
        (i, j): len(shingles[i] & shingles[j])
        for i, j in combinations(range(len(shingles)), 2)
    }
    similarities = {
        (i, j): n / (len(shingles[i]) + len(shingles[j]) - n)
        for (i, j), n in overlaps.items()
    }
    return {pair: value for pair, value in similarities.items() if value >= 0.8}


def reference_component_labels(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    words = generate_text(5, 400, longest_word=5).split()
    passage = generate_text(6, 60)
    corpus = [
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 300, seed=0),
        # A large, partially connected cluster, and a text with many exact duplicates.
        *[
            apply_random_edits(generate_text(7, 150), 1 + seed % 3, seed)
            for seed in range(90)
        ],
        *[generate_text(8, 50)] * 100,
        generate_text(8, 50).upper().replace(" ", "\t "),
        # A transitive chain with disjoint endpoints, and pairs at and just below the threshold.
        *[" ".join(words[start : start + 100]) for start in range(0, 200, 8)],
        *[" ".join(words[300:end]) for end in (354, 344)],
        *[" ".join(words[:start:-1]) for start in (345, 356)],
        # Texts that share a passage and little else.
        *[f"{passage} {generate_text(seed, 30)}" for seed in range(100, 160)],
        *[f"{passage} {generate_text(seed, 30)} and more" for seed in range(100, 130)],
        *[f"{passage} {generate_text(seed, seed % 12)}" for seed in range(200, 240)],
    ]
    Random(0).shuffle(corpus)
    return corpus


def test_pairs_clusters_and_deduplication_match_brute_force(
    spark, as_at_scale, texts, monkeypatch
):
    docs = documents(spark, texts)
    edges = brute_force_similar_pairs(texts)
    join = JaccardJoin(docs, block_bytes=20_000)
    cluster_ids = reference_component_labels(len(texts), edges)
    degrees = Counter(node for pair in edges for node in pair)
    assert sorted(collect_tuples(join.classes())) == [
        (i, c, degrees[i]) for i, c in enumerate(cluster_ids)
    ]

    canonical_ids = reference_component_labels(
        len(texts), [pair for pair in edges if edges[pair] == 1]
    )
    assert collect_by_key(join.copies(), "doc_id", "original_id") == dict(
        enumerate(canonical_ids)
    )
    canonical_edges = [
        (*pair, edges[pair]) for pair in edges if set(pair) <= set(canonical_ids)
    ]
    assert sorted(collect_tuples(join.links())) == canonical_edges
    assert 0.8 in edges.values()

    deduplicated = join.survivors()
    assert deduplicated.dtypes == docs.dtypes
    assert collect_by_key(deduplicated, "doc_id", "text") == {
        doc_id: texts[doc_id] for doc_id in cluster_ids
    }

    monkeypatch.setattr("wardcast.llm.jaccard_join._HUGE_BUCKET", 3)
    del join._keepers
    assert set(collect_by_key(join.survivors(), "doc_id", "text")) == set(cluster_ids)


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    texts = [
        apply_random_edits(generate_text(1, 200, longest_word=6), 1, seed)
        for seed in range(4_000)
    ]
    # Two longer texts: one matches a single near duplicate at the threshold, the other matches none.
    texts += [
        f"{texts[9]} {generate_text(2, 49, 'ru', 6)}",
        f"{texts[9]} {generate_text(3, 50, 'de', 6)}",
    ]
    original_verify = JaccardJoin._verify
    candidate_counts = []

    def verify_spy(join, tiles, *args):
        candidate_counts.append(tiles.selectExpr("sum(size(others))").first()[0])
        return original_verify(join, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    deduplicated = JaccardJoin(documents(spark, texts), block_bytes=200_000).survivors()
    assert set(collect_by_key(deduplicated, "doc_id", "text")) == {0, 4_001}
    assert sum(candidate_counts) < 4 * len(texts)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark):
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, 40, longest_word=6)}"
        for seed in range(1, 3_001)
    ]
    join = JaccardJoin(documents(spark, [*texts, f"{texts[7]} again"]))
    assert collect_tuples(join.links().select("left_id", "right_id")) == [(7, 3_000)]
    assert not join._members.filter("size > 500").isEmpty()
    pair_counts = join._verify(
        join._tiles(),
        lambda rows, _: pa.table({"pairs": [len(rows) ** 2]}),
        "pairs long",
    )
    assert sum(count for count, in collect_tuples(pair_counts)) < 10 * len(texts)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (None, text_a),
        (7, apply_random_edits(text_a, 1, 0)),
        (7, text_b),
        (7, text_b),
        (None, "alone"),
    ]
    join = JaccardJoin(table(spark, "doc_id long, text string", *rows))
    expected = [(None, 7, 1), (7, 7, 1), (7, 7, 1), (7, 7, 1), (None, None, 0)]
    assert Counter(collect_tuples(join.classes())) == Counter(expected)
    assert Counter(collect_tuples(join.survivors())) == Counter(
        [rows[1], rows[2], rows[4]]
    )

    empty_join = JaccardJoin(documents(spark, []))
    assert empty_join.classes().isEmpty() and empty_join.survivors().isEmpty()


def test_prefix_depths_meet_target_recall_and_stay_deepest_in_high_collision_trees():
    forest = LshForest(recall=0.999)
    pair_counts = np.zeros((32, LABELS_PER_PATH + 1))
    pair_counts[:5, :LABELS_PER_PATH] = 1e9
    depths = forest.depths(pair_counts)
    miss_probability = math.prod(1 - 0.8**depth for depth in depths)
    assert 0.0005 < miss_probability <= 0.001
    assert depths[:5] == [LABELS_PER_PATH] * 5 and min(depths) < LABELS_PER_PATH
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=4)


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_meets_target_recall_for_pairs_at_threshold(recall):
    forest = LshForest(recall=recall, trees=8)
    num_pairs = 4_000
    hashes = mix64(np.arange(num_pairs * 50)).reshape(num_pairs, 50)

    def compute_labels(hash_sets: np.ndarray) -> np.ndarray:
        path_halves = (
            forest.paths(hash_sets.ravel(), 45 * np.arange(num_pairs + 1))
            .flatten()
            .flatten()
        )
        return (
            np.column_stack(path_halves)
            .astype(">i8")
            .view(">u2")
            .reshape(num_pairs, 8, LABELS_PER_PATH)
        )

    is_ignored = (
        np.arange(LABELS_PER_PATH)
        >= np.c_[forest.depths(np.zeros((8, LABELS_PER_PATH + 1)))]
    )
    matches = (
        compute_labels(hashes[:, :45]) == compute_labels(hashes[:, 5:])
    ) | is_ignored
    observed_recall = matches.all(axis=2).any(axis=1).mean()
    assert observed_recall > recall - 3 * math.sqrt(recall * (1 - recall) / num_pairs)


def test_connected_components_maps_long_shuffled_chains_to_min_node(spark):
    nodes = Random(0).sample(range(200), 200)
    pairs = [pair for index, pair in enumerate(zip(nodes, nodes[1:])) if index % 70]
    edges = table(
        spark, "node long, parent long", *[(max(pair), min(pair)) for pair in pairs]
    )
    expected = {
        node: root
        for node, root in enumerate(reference_component_labels(200, pairs))
        if node != root
    }
    assert (
        collect_by_key(find_connected_components(edges), "node", "parent") == expected
    )
