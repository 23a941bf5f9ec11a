import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_by_key, table, collect_tuples
from wardcast.llm.phrase_fingerprints import (
    NUM_HASHES,
    fingerprint,
    fingerprint_columns,
    estimate_jaccard,
    extract_phrases,
)


def estimate_similarities(spark, pairs: list[tuple]) -> list[float]:
    fingerprints = fingerprint_columns("one", "other")
    df = table(spark, "one string, other string", *pairs)
    return [
        value
        for value, in collect_tuples(
            df.select(estimate_jaccard(fingerprints[0], fingerprints[1]))
        )
    ]


def exact_jaccard(left: str, right: str) -> float:
    return len(extract_phrases(left) & extract_phrases(right)) / len(
        extract_phrases(left) | extract_phrases(right)
    )


def test_extracts_shortest_unseen_phrases():
    assert extract_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}
    assert extract_phrases("ééééééé") == {"é", "éé", "ééé"}


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    long_text = generate_text(1, 5_000)
    short_pairs = [
        ("abab", "abba"),
        ("abc", "xyz"),
        (generate_text(1, 40), generate_text(1, 30)),
    ]
    long_pairs = [
        (long_text, long_text[:-500]),
        (long_text, generate_text(2, 5_000)),
        (long_text, generate_text(2, 5_000, "ru")),
    ]
    assert estimate_similarities(spark, short_pairs) == [
        exact_jaccard(*pair) for pair in short_pairs
    ]
    estimates = estimate_similarities(spark, long_pairs)
    assert estimates == pytest.approx(
        [exact_jaccard(*pair) for pair in long_pairs], abs=0.08
    )
    assert estimates == sorted(estimates, reverse=True)


def test_null_and_empty_texts_match_only_each_other(spark):
    assert estimate_similarities(spark, [(None, ""), (None, "a"), ("a", "")]) == [
        1,
        0,
        0,
    ]
    assert estimate_similarities(spark, []) == []


def test_fingerprint_depends_only_on_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + generate_text(3, 3_000, "de")]
    columns = {
        "alone": fingerprint("text"),
        "beside": fingerprint_columns(F.lit("other"), "text")[1],
    }
    actual = collect_by_key(
        documents(spark, texts).withColumns(columns), "doc_id", *columns
    )
    assert all(
        single == batched and len(single) <= 4 * NUM_HASHES
        for single, batched in actual.values()
    )
    text_fingerprints = {
        (texts[doc_id] or "", single) for doc_id, (single, _) in actual.items()
    }
    assert (
        len(text_fingerprints)
        == len(dict(text_fingerprints))
        == len(set(dict(text_fingerprints).values()))
    )
