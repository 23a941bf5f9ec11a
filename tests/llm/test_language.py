import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import collect_by_key, collect_tuples
from wardcast.llm.language import (
    Landmarks,
    hash_distinct_ngrams,
    filter_by_language_score,
    train_language_model,
)
from wardcast.llm.queries import predicted_languages

LANGUAGES = list(SYLLABLES) * 40


def make_labelled_docs(
    spark, texts: list[str | None], languages: list[str | None]
) -> DataFrame:
    labels = F.lit(languages).cast("array<string>")
    return documents(spark, texts).withColumn(
        "lang", labels[F.col("doc_id").cast("int")]
    )


def predictions(spark, model, texts: list[str | None]) -> list[tuple[str, float]]:
    df = documents(spark, texts).select("doc_id", model.predict("text").alias("found"))
    return [row[1:] for row in sorted(collect_tuples(df.select("doc_id", "found.*")))]


@pytest.fixture(scope="module")
def training(spark) -> DataFrame:
    texts = [
        generate_text(seed, 20 + seed, lang) for seed, lang in enumerate(LANGUAGES)
    ]
    edge_cases = [
        (None, "xx"),
        ("12 34", "xx"),
        ("unlabelled", None),
        *[(texts[0], "en")] * 200,
    ]
    return make_labelled_docs(
        spark,
        texts + [text for text, _ in edge_cases],
        LANGUAGES + [lang for _, lang in edge_cases],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, texts_per_language=30, landmarks=40)


def test_kernel_matches_ngram_cosine_similarity_and_folded_weights_preserve_scores():
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        }

    landmark_texts = [
        generate_text(seed, 10, lang) for seed, lang in enumerate(LANGUAGES[:11])
    ]
    texts = [
        "a",
        "語",
        *[generate_text(seed, 8, lang) for seed, lang in enumerate(LANGUAGES[:70], 50)],
    ]
    landmarks = Landmarks([hash_distinct_ngrams(text, 3) for text in landmark_texts], 3)
    expected = [
        [
            len(a & b) / math.sqrt(len(a) * len(b))
            for b in map(extract_ngrams, landmark_texts)
        ]
        for a in map(extract_ngrams, texts)
    ]
    kernel = landmarks.kernel(pa.array(texts))
    # About one n-gram pair in four million has a hash collision, which adds one shared n-gram.
    assert np.isclose(kernel, expected).mean() > 0.99
    np.testing.assert_allclose(kernel, expected, atol=0.02)
    np.testing.assert_allclose(
        landmarks.own_kernel(), landmarks.kernel(pa.array(landmark_texts))
    )

    coefficients = np.random.default_rng(0).normal(size=(len(landmark_texts), 3))
    weights = landmarks.fold(coefficients)
    batches = landmarks.spectrum.presence(pa.array(texts))
    folded_scores = np.concatenate(
        [matrix @ weights[feature_ids] for feature_ids, matrix in batches]
    )
    np.testing.assert_allclose(folded_scores, kernel @ coefficients)


def test_classifies_short_unseen_texts(spark, model):
    texts = [
        generate_text(seed, 8, lang).upper()
        for seed, lang in enumerate(LANGUAGES, start=1_000)
    ]
    assert [lang for lang, _ in predictions(spark, model, texts)] == LANGUAGES


def test_non_alphabetic_texts_are_undetermined_and_unknown_scripts_have_low_confidence(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "12 + 34 😀", "ไม่มีในชุดข้อมูล"]
    for text, (lang, score) in zip(
        texts, predictions(spark, model, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0.25 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)
    docs = documents(spark, texts[-4:])
    assert filter_by_language_score(docs, model).schema == docs.schema
    assert collect_by_key(
        filter_by_language_score(docs, model), "doc_id", "text"
    ).keys() == {0, 1}


def test_model_is_invariant_to_duplicates_and_partitioning(training, model):
    deduplicated = training.select("text", "lang").distinct().repartition(5)
    retrained = train_language_model(deduplicated, texts_per_language=30, landmarks=40)
    np.testing.assert_allclose(retrained.weights, model.weights, atol=1e-9)


def test_predicts_undetermined_without_training_labels(spark):
    model = train_language_model(make_labelled_docs(spark, [], []))
    assert predictions(spark, model, ["some words"]) == [("und", 0)]


def test_job_ignores_held_out_labels(spark, tmp_path):
    held_out = [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in range(len(LANGUAGES))]
    texts = [generate_text(seed, 40, lang) for seed, lang in enumerate(LANGUAGES)]
    labels = [
        "wrong" if is_held_out else lang
        for is_held_out, lang in zip(held_out, LANGUAGES)
    ]
    make_labelled_docs(spark, texts, labels).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_key(
        predicted_languages(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    assert actual == dict(enumerate(zip(held_out, LANGUAGES)))
