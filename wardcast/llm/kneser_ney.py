"""Text scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Each text is ASCII-lowercased, split into words, and wrapped in start and end tokens. The model
stores counts and converts them to probabilities at scoring time::

    p(w | h) = (count(h w) - discount(count(h w)) + backoff_mass(h) * p(w | shorter h)) / total(h)

``backoff_mass(h)`` is the sum of the discounts over all continuations of h. An unseen context h
backs off to the shorter one. The base case is a uniform distribution over the known tokens plus one
unknown token.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from wardcast.llm.arrays import mix64, to_struct_array
from wardcast.llm.hash_arrays import ShardedHashTable, MappedHashTable
from wardcast.llm.words import split_words
from wardcast.llm.workers import apply_text_kernel
from wardcast.sources.folders import Location

UNKNOWN_ID, START_ID, FIRST_WORD_ID = range(3)
END_HASH = np.uint64(0)
SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)

# The baseline's additive smoothing constant, and the discounts used when data is too sparse.
_BASELINE_PRIOR = 0.1
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_METADATA_FILE = "model.json"
# Small enough for the lookup arrays to stay in the CPU cache.
_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one order, with their total count and counts-of-counts.

    ``table`` maps each n-gram to its count. Below the highest order, it also stores statistics on
    the n-gram's continuations: their total count, and how many have a count of 1, 2, and 3 or more.
    """

    table: ShardedHashTable
    total: int
    distinct: int
    with_count_1_to_4: Sequence[int]

    @property
    def discounts(self) -> tuple[float, float, float]:
        """The discounts for counts of 1, 2, and 3 or more."""
        n = (0, *self.with_count_1_to_4)
        if not all(n[1:]):
            return _FALLBACK_DISCOUNTS
        scale = n[1] / (n[1] + 2 * n[2])
        estimates = tuple(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))
        return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNeyModel:
    """An n-gram model. ``vocabulary`` maps words to ids and counts; ``levels`` starts at unigrams."""

    vocabulary: ShardedHashTable
    levels: Sequence[NgramLevel]
    train_tokens: int
    stored_bytes: int

    def scores(self, text: Column | str) -> Column:
        """Return a struct of scores for the full text. Null or empty text is just the end token.

        ``n_tokens`` counts the words plus the end token, and ``n_known`` those seen in training.
        ``score`` is their log10 probability, ``perplexity`` the inverse probability per token, and
        ``base_score`` the log10 probability under a unigram model with add-0.1 smoothing. A model
        trained on an empty corpus has only the unknown token, so it scores every text 0.

        Every worker memory-maps the full model. ``score_documents`` checks the model size first.
        """
        for table in (self.vocabulary, *(level.table for level in self.levels)):
            table.share(SparkSession.active())
        return apply_text_kernel(text, _Scorer(self), SCORE_SCHEMA, _SLICE_BYTES)

    def gram_keys(self, ids: np.ndarray) -> np.ndarray:
        """Hash the n-gram ending at each token, for each n-gram order.

        N-grams that extend back past a start token were never counted, so their lookups will miss.
        """
        keys = [mix64(ids)]
        for _ in self.levels[1:]:
            keys.append(mix64(np.roll(keys[-1], 1) + ids.view(np.uint64)))
        return np.stack(keys)

    def combine(
        self, ids: np.ndarray, counts: np.ndarray, ngram_stats: Iterable
    ) -> pa.StructArray:
        """Score a batch of texts from the vocabulary and n-gram lookup results for their tokens."""
        unigrams = self.levels[0]
        vocab_size = self.levels[0].distinct + 1
        n1, n2, *_ = unigrams.with_count_1_to_4
        context = unigrams.total, n1, n2, unigrams.distinct - n1 - n2
        probability = np.full(len(ids), 1 / vocab_size)
        for level, (count, *context_stats) in zip(self.levels, ngram_stats):
            total, *counts_of_counts = context
            backoff_mass = sum(
                discount * n for discount, n in zip(level.discounts, counts_of_counts)
            )
            discounted_count = (
                count - np.array([0, *level.discounts])[np.minimum(count, 3)]
            )
            np.divide(
                discounted_count + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            context = [np.roll(column, 1) for column in context_stats]

        baseline = (counts + _BASELINE_PRIOR) / (
            self.train_tokens + _BASELINE_PRIOR * vocab_size
        )
        log_probs = np.log10([baseline, probability])
        starts = np.flatnonzero(ids == START_ID)
        log_probs[:, starts] = 0
        base_score, score = np.add.reduceat(log_probs, starts, axis=1)
        n_tokens = np.diff(starts, append=len(ids)) - 1
        return to_struct_array(
            n_tokens=n_tokens,
            n_known=np.add.reduceat(counts > 0, starts, dtype=np.int64),
            base_score=base_score,
            score=score,
            perplexity=10 ** (-score / n_tokens),
        )

    def save(self, folder: Location) -> None:
        (folder / _METADATA_FILE).create_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        metadata = (Location(spark, folder) / _METADATA_FILE).read_json()
        levels = [
            NgramLevel(**level | {"table": ShardedHashTable(**level["table"])})
            for level in metadata["levels"]
        ]
        return cls(
            **metadata
            | {
                "vocabulary": ShardedHashTable(**metadata["vocabulary"]),
                "levels": levels,
            }
        )


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of each text's words and end token, and each text's start offset."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.insert(words.hashes, words.bounds[1:], END_HASH)
    return hashes, words.bounds[:-1] + np.arange(len(texts))


def look_up_tokens(
    texts: pa.Array, vocabulary: MappedHashTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and training count of every token, with a start token prepended to each text."""
    hashes, starts = hash_tokens(texts)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    ids, counts = vocabulary.find(unique_hashes)
    return np.insert(ids[inverse], starts, START_ID), np.insert(
        counts[inverse], starts, 0
    )


class _Scorer:
    def __init__(self, model: KneserNeyModel):
        self._model = model

    @cached_property
    def _vocabulary(self) -> MappedHashTable:
        return MappedHashTable(self._model.vocabulary)

    @cached_property
    def _tables(self) -> list[MappedHashTable]:
        return [MappedHashTable(level.table) for level in self._model.levels]

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        ids, counts = look_up_tokens(texts, self._vocabulary)
        ngram_stats = map(
            MappedHashTable.find, self._tables, self._model.gram_keys(ids)
        )
        return self._model.combine(ids, counts, ngram_stats)
