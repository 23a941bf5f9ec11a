import math
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, documents, generate_text
from tests.support import collect_by_key, collect_tuples
from wardcast.llm.hash_arrays import ShardedHashTable, MappedHashTable
from wardcast.llm.kneser_ney import KneserNeyModel
from wardcast.llm.ngram_counts import train_kneser_ney
from wardcast.llm.packed_rows import pack_column, unpack_column
from wardcast.llm.queries import language_model_scores
from wardcast.llm.routed_scores import score_documents

START, END = "\tstart", "\tend"
TRAINING_TEXTS = [
    generate_text(seed, 40 + seed, longest_word=1 + seed % 3) for seed in range(90)
]
TRAINING_TEXTS += EDGE_CASE_TEXTS[:-1]


def tokens(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [START, *WORD_PATTERN.findall(lowered), END]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        ngram_counts = Counter(
            tuple(words[start : start + length])
            for words in map(tokens, texts)
            for length in range(1, order + 1)
            for start in range(len(words) - length + 1)
        )
        del ngram_counts[START,]
        self.unigrams = Counter(
            {ngram[0]: n for ngram, n in ngram_counts.items() if len(ngram) == 1}
        )
        continuation_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.followers = defaultdict(dict)
        self.having = Counter()
        for ngram, raw_count in ngram_counts.items():
            count = (
                raw_count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            self.having[len(ngram), count] += 1

    def discounts(self, length: int) -> list[float]:
        n1, n2, n3, n4 = (self.having[length, count] for count in (1, 2, 3, 4))
        if 0 in (n1, n2, n3, n4):
            return [0, 0.5, 1, 1.5]
        y = n1 / (n1 + 2 * n2)
        return [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]

    def probability(self, word: str, context: tuple[str, ...]) -> float:
        backoff_prob = (
            self.probability(word, context[1:])
            if context
            else 1 / (len(self.unigrams) + 1)
        )
        if not (counts := self.followers.get(context)):
            return backoff_prob
        discounts = self.discounts(len(context) + 1)
        count = counts.get(word, 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def scores(self, text: str | None) -> tuple:
        words = tokens(text)
        total = self.unigrams.total() + 0.1 * (len(self.unigrams) + 1)
        contexts = [
            tuple(words[max(end - self.order + 1, 0) : end])
            for end in range(1, len(words))
        ]
        log_prob = sum(map(math.log10, map(self.probability, words[1:], contexts)))
        unigram_log_prob = sum(
            math.log10((self.unigrams[word] + 0.1) / total) for word in words[1:]
        )
        num_known = sum(word in self.unigrams for word in words[1:])
        return (
            len(contexts),
            num_known,
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(contexts)),
        )


def scored(
    spark, model: KneserNeyModel, texts: list[str | None], **kwargs: int
) -> np.ndarray:
    return np.array(
        sorted(
            collect_tuples(score_documents(documents(spark, texts), model, **kwargs))
        )
    )[:, 1:]


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 10**6), (2, 10**6), (3, 3_000), (4, 2**15)]
)
def test_scores_match_reference_model(spark, tmp_path, order, shard_bytes):
    train_kneser_ney(
        documents(spark, TRAINING_TEXTS), str(tmp_path), order, shard_bytes
    )
    texts = [
        *TRAINING_TEXTS[80:],
        generate_text(500, 200).upper(),
        "th unheard-of er an",
    ]
    expected = list(map(ReferenceKneserNeyModel(TRAINING_TEXTS, order).scores, texts))
    model = KneserNeyModel.load(spark, str(tmp_path))
    np.testing.assert_allclose(scored(spark, model, texts), expected, rtol=1e-11)
    routed_scores = scored(spark, model, texts, max_mapped_bytes=0)
    np.testing.assert_allclose(routed_scores, expected, rtol=1e-11)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    for context in [
        (START,),
        (START, "th"),
        ("er", "an"),
        ("spam", "spam"),
        ("never", "seen"),
    ]:
        vocabulary = [*model.unigrams, "\tunknown"]
        assert sum(
            model.probability(word, context) for word in vocabulary
        ) == pytest.approx(1)


def test_trains_on_empty_corpus_and_with_fallback_discounts(spark, tmp_path):
    empty_model = train_kneser_ney(documents(spark, []), str(tmp_path / "blank"))
    assert scored(spark, empty_model, ["a b"]).tolist() == [[3, 0, 0, 0, 1]]
    tiny_model = train_kneser_ney(
        documents(spark, ["a"]), str(tmp_path / "tiny"), 2, shard_bytes=1
    )
    unigram_prob = (0.5 + 1 / 3) / 2
    assert scored(spark, tiny_model, ["A"])[0, 3] == pytest.approx(
        2 * math.log10(0.5 + 0.5 * unigram_prob)
    )


def test_job_excludes_held_out_docs_from_training(spark, tmp_path):
    texts = [f"word{doc_id} " * 3 for doc_id in range(40)] + [
        EDGE_CASE_TEXTS[-1],
        "without an id",
    ]
    documents(spark, texts, [*range(41), None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = language_model_scores(spark, str(tmp_path))

    held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in range(41)
    } | {None: True}
    lengths = dict(zip(held_out, (len(tokens(text)) - 1 for text in texts)))
    train_tokens = sum(
        length for doc_id, length in lengths.items() if not held_out[doc_id]
    )
    assert collect_by_key(
        result, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    ) == {
        doc_id: (
            held_out[doc_id],
            length,
            1 if held_out[doc_id] else length,
            train_tokens,
        )
        for doc_id, length in lengths.items()
    }


@pytest.mark.parametrize(
    ("size", "shard_bits"), [(0, 1), (3, 4), (50_000, 0), (50_000, 3)]
)
def test_mapped_hash_table_finds_only_stored_keys(tmp_path, size, shard_bits):
    rng = np.random.default_rng(0)
    keys, missing_keys = np.sort(rng.integers(0, 2**64, (2, size), np.uint64))
    codes = rng.integers(0, 300, size)
    values = [rng.integers(0, 2**62, 300), np.zeros(300, int)]
    table = ShardedHashTable(tmp_path.as_uri(), shard_bits, columns=2)
    for shard in range(1 << shard_bits):
        in_shard = table.shard_of(keys) == shard
        table.write_shard(shard, keys[in_shard], codes[in_shard], values)

    mapped = MappedHashTable(table)
    assert np.array_equal(mapped.find(keys), [column[codes] for column in values])
    assert not np.any(
        mapped.find(np.append(missing_keys, np.array([0, 2**64 - 1], np.uint64)))
    )


def test_packed_integers_round_trip_and_small_values_use_one_byte():
    values = np.array([0, 127, 128, 2**14, 2**32, 2**63 - 1, 5])
    offsets = np.array([0, 2, 2, 7])
    blocks = pack_column(values, offsets)
    assert list(map(len, blocks.to_pylist())) == [2, 0, 20]
    assert [part.tolist() for part in unpack_column(blocks)] == [
        values.tolist(),
        offsets.tolist(),
    ]
