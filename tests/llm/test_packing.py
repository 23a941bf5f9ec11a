from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, unpacked
from tests.support import LARGE_SCALE_CONF, table, collect_tuples
from wardcast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from wardcast.llm.token_ids import resolve_tokenizer_file
from wardcast.session import settings


def make_pieces_df(spark, lengths) -> DataFrame:
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return table(spark, "doc_id long, piece int, length long", *rows)


def validate_and_get_sequence_lengths(packed: DataFrame, capacity: int) -> list[int]:
    """Assert that pieces are contiguous and within capacity, and return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    placements = packed.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(collect_tuples(placements)):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def best_fit_decreasing(lengths, capacity: int) -> list[int]:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return sorted(capacity - remaining for remaining in free_space)


def generate_skewed_lengths(count: int, capacity: int) -> list[int]:
    samples = np.random.default_rng(0).lognormal(np.log(capacity / 7), 1, count)
    return (samples.astype(int) % capacity + 1).tolist()


def test_single_range_packing_matches_best_fit_decreasing(spark):
    lengths = generate_skewed_lengths(500, 100)
    packed = pack_pieces(make_pieces_df(spark, lengths), 100)
    assert validate_and_get_sequence_lengths(packed, 100) == best_fit_decreasing(
        lengths, 100
    )


def test_multi_range_packing_is_close_to_best_fit_and_invariant_to_partitioning(spark):
    lengths = generate_skewed_lengths(6_000, 128) + [1] * 3_000
    pieces = make_pieces_df(spark, lengths)
    packed = pack_pieces(pieces, 128, range_rows=300)
    assert sorted(collect_tuples(packed.select("doc_id", "length"))) == list(
        enumerate(lengths)
    )
    assert len(validate_and_get_sequence_lengths(packed, 128)) <= 1.005 * len(
        best_fit_decreasing(lengths, 128)
    )
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": 3}):
        repacked = pack_pieces(pieces.repartition(5), 128, range_rows=300)
        assert sorted(collect_tuples(repacked)) == sorted(collect_tuples(packed))


def test_later_rounds_fill_remaining_capacity(spark):
    lengths = [7, 3] * 40 + [6, 2, 2] * 40
    assert (
        validate_and_get_sequence_lengths(
            pack_pieces(make_pieces_df(spark, lengths), 10, range_rows=20), 10
        )
        == [10] * 80
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    columns = ["row", "rank", "size", "range", "part", "sequence_id", "offset"]
    pieces = make_pieces_df(spark, [4]).withColumns(
        dict.fromkeys(columns, F.lit("mine"))
    )
    assert collect_tuples(pack_pieces(pieces, 10).select(*columns)) == [
        (*["mine"] * 5, 0, 0)
    ]


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(make_pieces_df(spark, [5, length]), 10)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "none"])
def test_preserves_all_tokens_and_splits_only_long_docs(spark, texts):
    tokenizer_file = resolve_tokenizer_file("word_bpe_49k.json")
    capacity = 401
    ids = [None, 1, 2, 3, 4, 5, 5, *range(7, len(texts))][: len(texts)]
    packed = pack_pieces(
        tokenize_and_split(documents(spark, texts, ids), tokenizer_file, 1, capacity),
        capacity,
    )

    tokenizer, expected = Tokenizer.from_file(str(tokenizer_file)), []
    for doc_id, text in zip(ids, texts):
        tokens = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        starts = enumerate(range(0, len(tokens), capacity))
        expected += [
            (doc_id, piece, start, tokens[start : start + capacity])
            for piece, start in starts
        ]
    actual = collect_tuples(packed.select("doc_id", "piece", "start", "ids"))
    assert Counter((*row[:3], tuple(unpacked(row[3]))) for row in actual) == Counter(
        expected
    )

    assembled = Counter()
    for _, tokens, doc_ids, lengths in collect_tuples(assemble_sequences(packed)):
        pieces = np.split(unpacked(tokens), np.cumsum(lengths)[:-1])
        assembled.update(zip(doc_ids, map(tuple, pieces), strict=True))
    assert assembled == Counter((row[0], row[3]) for row in expected)
    assert validate_and_get_sequence_lengths(packed, capacity) == best_fit_decreasing(
        (len(r[3]) for r in expected), capacity
    )
