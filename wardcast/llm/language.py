"""Language identification by kernel ridge regression over a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share, and
is normalised so that self-similarity is 1. Using the Nyström approximation, each text is compared
only with a fixed set of landmark texts. A one-vs-rest regression per language is fitted on those
kernel values, with a target of 1 for texts in that language and 0 for the rest.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast.llm.arrays import is_run_start, to_struct_array
from wardcast.llm.workers import (
    apply_text_kernel,
    materialize_and_clean_shuffles,
    whole_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_LETTER = r"\p{L}"
_NGRAM_HASH_BITS = 22
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATMUL_BATCH_SIZE = 64
_TRAINING_BUNDLES = 16
# Scales the regression outputs before the softmax: a margin of 0.25 gives odds of 20 to 1.
_LOGIT_SCALE = 12.0


def hash_distinct_ngrams(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the distinct n-gram hashes of the full text, lowercased and space-padded at both ends."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    rolling_hashes = [code_points * _NGRAM_HASH_MULTIPLIER]
    for length in range(1, max_ngram_length):
        rolling_hashes.append(
            (rolling_hashes[-1][:-1] + code_points[length:]) * _NGRAM_HASH_MULTIPLIER
        )
    hashes = np.sort(np.concatenate(rolling_hashes) >> 32 - _NGRAM_HASH_BITS)
    return np.compress(is_run_start(hashes), hashes)


@dataclass(frozen=True)
class NgramVocabulary:
    """Sorted hashes of the n-grams found in any landmark. Only these contribute to the kernel."""

    longest: int
    grams: np.ndarray

    @cached_property
    def _column_of(self) -> np.ndarray:
        columns = np.full(1 << _NGRAM_HASH_BITS, len(self.grams), np.int32)
        columns[self.grams] = np.arange(len(self.grams))
        return columns

    def presence(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's n-gram indices and normalised presence matrix, with one row per text."""
        for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            batch = texts[start : start + _MATMUL_BATCH_SIZE].to_pylist()
            ngram_sets = [hash_distinct_ngrams(text, self.longest) for text in batch]
            columns = self._column_of[np.concatenate(ngram_sets)].astype(np.intp)
            is_used = np.zeros(len(self.grams) + 1, bool)
            is_used[columns] = is_used[-1] = True
            indices = np.flatnonzero(is_used)
            sizes = np.array([len(ngrams) for ngrams in ngram_sets])
            flat_indices = np.repeat(np.arange(len(ngram_sets)) * len(indices), sizes)
            flat_indices += (np.cumsum(is_used) - 1)[columns]
            matrix = np.zeros((len(ngram_sets), len(indices)))
            matrix.ravel()[flat_indices] = np.repeat(sizes**-0.5, sizes)
            yield indices[:-1], matrix[:, :-1]


class Landmarks:
    """The kernel's reference texts, stored as a packed bit matrix of n-grams by landmarks."""

    def __init__(self, ngram_sets: Sequence[np.ndarray], max_ngram_length: int):
        self.spectrum = NgramVocabulary(
            max_ngram_length, np.unique(np.concatenate(ngram_sets))
        )
        self._rows = [
            self.spectrum.grams.searchsorted(ngrams).astype(np.int32)
            for ngrams in ngram_sets
        ]
        self._scales = np.array([len(ngrams) for ngrams in ngram_sets]) ** -0.5
        self._bits = np.zeros(
            (len(self.spectrum.grams), -(-len(ngram_sets) // 8)), np.uint8
        )
        for landmark, indices in enumerate(self._rows):
            self._bits[indices, landmark // 8] |= 0x80 >> landmark % 8

    def kernel(self, texts: pa.Array) -> np.ndarray:
        overlaps = [
            matrix @ self._having(indices)
            for indices, matrix in self.spectrum.presence(texts)
        ]
        return np.concatenate(overlaps) * self._scales

    def own_kernel(self) -> np.ndarray:
        overlaps = np.array(
            [self._having(indices).sum(axis=0) for indices in self._rows]
        )
        return overlaps * np.outer(self._scales, self._scales)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the weights that map presence rows directly to ``kernel(texts) @ coefficients``."""
        weights = np.zeros((len(self.spectrum.grams), coefficients.shape[1]))
        for indices, scale, coefficient in zip(self._rows, self._scales, coefficients):
            weights[indices] += scale * coefficient
        return weights

    def _having(self, indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[indices], axis=1, count=len(self._rows))


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    spectrum: NgramVocabulary
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the full text's most likely language, ``lang_pred``, and its ``score``.

        The score is the softmax of the regression outputs, from 0 to 1. Ties are broken
        alphabetically. The result is ``und`` with a score of 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        schema = "struct<lang_pred: string, score: double>"
        return apply_text_kernel(
            text, lambda texts: broadcast_model.value._predict(texts), schema
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
        if len(valid_rows) and self.languages:
            batches = self.spectrum.presence(texts.take(valid_rows))
            outputs = np.concatenate(
                [matrix @ self.weights[indices] for indices, matrix in batches]
            )
            odds = np.exp(_LOGIT_SCALE * (outputs - outputs.max(axis=1, keepdims=True)))
            predictions[valid_rows], score[valid_rows] = outputs.argmax(
                axis=1
            ), 1 / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=labels.take(predictions), score=score)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows whose ``text`` scores at least ``min_score`` for a known language."""
    prediction = model.predict("text")
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = 4000,
    landmarks: int = 512,
    max_ngram_length: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit the model on a bounded sample of the rows that have a ``lang`` and a letter in ``text``.

    Up to ``texts_per_language`` distinct texts per language are sampled by hash, so duplicates
    count once and row order does not matter. The ``landmarks`` are split evenly across languages.
    Executors accumulate the normal equations, and the driver only combines and solves them.
    """
    languages, sample = _sample(docs, texts_per_language)
    if not languages:
        return LanguageModel(
            [],
            NgramVocabulary(max_ngram_length, np.zeros(0, np.uint32)),
            np.zeros((0, 0)),
        )

    def encode_ngram_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_distinct_ngrams(text, max_ngram_length).tobytes()
                for text in texts.to_pylist()
            ]
        )

    landmark_df = sample.filter(F.col("place") <= max(landmarks // len(languages), 1))
    landmark_rows = landmark_df.select(
        "lang", "place", apply_text_kernel("text", encode_ngram_sets, "binary")
    ).collect()
    landmark_set = Landmarks(
        [np.frombuffer(row[2], np.uint32) for row in sorted(landmark_rows)],
        max_ngram_length,
    )
    products = _build_normal_equations(sample, landmark_set, languages).reshape(
        len(landmark_rows), -1
    )
    covariance, correlation = np.hsplit(products, [len(landmark_rows)])
    coefficients, *_ = np.linalg.lstsq(
        covariance + ridge * landmark_set.own_kernel(), correlation
    )
    return LanguageModel(
        languages, landmark_set.spectrum, landmark_set.fold(coefficients)
    )


def _sample(docs: DataFrame, size: int) -> tuple[list[str], DataFrame]:
    """Return the languages and the ``size`` lowest-hash texts of each, ranked from 1 in ``place``."""
    labelled = (
        docs.select(F.col("lang").cast("string"), whole_text("text").alias("text"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53)
    )
    distinct_counts = labelled.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts = dict(distinct_counts.take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return [], labelled
    # Prefilter to about 1.5 times the sample size to avoid sorting all of a language's texts.
    fractions = F.lit([(1.5 * size + 50) / count for count in counts.values()])
    fraction = F.map_from_arrays(F.lit(list(counts)), fractions)[F.col("lang")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    ranked = (
        labelled.filter(F.col("draw") < fraction).distinct().withColumn("place", rank)
    )
    return sorted(counts), materialize_and_clean_shuffles(
        ranked.filter(F.col("place") <= size), "language-sample"
    )


def _build_normal_equations(
    sample: DataFrame, landmark_set: Landmarks, languages: list[str]
) -> np.ndarray:
    """Return [K'K | K'Y], flattened, for the sample's kernel matrix K and targets Y."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmark_set)

    def compute_partial_products(group_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lang", "ascending"), ("place", "ascending")])
        kernel = broadcast_landmarks.value.kernel(rows["text"])
        targets = np.equal.outer(rows["lang"].to_numpy(), languages)
        products = kernel.T @ np.hstack([kernel, targets])
        return pa.table(
            {"bundle": [group_key[0].as_py()], "products": [products.tobytes()]}
        )

    keyed_sample = sample.withColumn("bundle", F.col("place") % _TRAINING_BUNDLES)
    grouped = keyed_sample.repartition(_TRAINING_BUNDLES, "bundle").groupBy("bundle")
    partials = sorted(
        grouped.applyInArrow(
            compute_partial_products, "bundle long, products binary"
        ).collect()
    )
    return sum(np.frombuffer(row.products) for row in partials)
