"""Train a Kneser-Ney language model in Spark, counting all n-grams without pruning.

The vocabulary is built first, with smaller ids assigned to more frequent words. Each n-gram order
then takes one shuffle, from highest to lowest. N-grams are pre-aggregated map-side and partitioned
by the hash of the full n-gram, so frequent words and contexts cannot cause shard skew.

Kneser-Ney needs the number of distinct words before and after each n-gram. If no higher-order
n-gram were repeated, both would equal the n-gram's raw count. Only repeated n-grams, a small
minority, therefore emit count corrections to the next lower order.
"""

import uuid
from collections.abc import Callable, Iterator
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardcast.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    hash_rows,
    to_list_array,
    parent_indices,
    row_sums,
    run_offsets,
)
from wardcast.llm.hash_arrays import ShardedHashTable, MappedHashTable
from wardcast.llm.kneser_ney import (
    END_HASH,
    FIRST_WORD_ID,
    START_ID,
    KneserNeyModel,
    NgramLevel,
    look_up_tokens,
    hash_tokens,
)
from wardcast.llm.packed_rows import pack_column, unpack_column
from wardcast.llm.workers import (
    materialize_and_clean_shuffles,
    ship_package,
    iter_text_slices,
    whole_text,
)
from wardcast.sources.folders import Location

# A block holds n-grams for one shard, each with an increment for one of its sums (see _SumKind).
# Rows with a null shard instead hold the count statistics of a completed shard.
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "sum": pa.int64(),
        "tokens": pa.list_(pa.binary()),
        "amounts": pa.binary(),
        "tallies": pa.list_(pa.int64()),
    }
)
_NUM_COUNT_STATS = 6


class _SumKind(IntEnum):
    OCCURRENCES = 0
    # Occurrences beyond the first for each distinct preceding word.
    REPEATS = 1
    # Over the n-grams that extend this one: the sum of raw minus adjusted counts, the number with
    # adjusted count 2, the number with adjusted count above 2, and the total count of the latter.
    SHORTFALL = 2
    TWICE = 3
    OFTEN = 4
    OFTEN_TOTAL = 5


def train_kneser_ney(
    docs: DataFrame, output_dir: str, order: int = 3, shard_bytes: int = 8 << 20
) -> KneserNeyModel:
    """Count all n-grams up to ``order`` in each full ``text`` and save the model to ``output_dir``.

    Null or empty text counts as a single end token, and rows are not deduplicated. Empty input
    produces an empty model. ``shard_bytes`` is the maximum amount of input text per shard; it
    bounds task memory and does not affect the model.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model_dir = Location(spark, output_dir)
    texts = docs.select(whole_text("text").alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shard_bits = (total_bytes // shard_bytes).bit_length()

    def create_table(name: str, **options: int) -> ShardedHashTable:
        return ShardedHashTable(
            (model_dir / f"{name}-{uuid.uuid4().hex}").uri(), shard_bits, **options
        )

    def map_texts(count_fn: Callable) -> DataFrame:
        return texts.mapInArrow(count_fn, from_arrow_schema(_BLOCK_SCHEMA))

    vocabulary = create_table("words", columns=2, check_bytes=6)
    word_counts = map_texts(partial(_count_words, vocabulary))
    unigrams, (train_tokens, *_) = _write_shards(
        word_counts, vocabulary, _write_vocabulary_shard
    )
    vocabulary.share(spark)
    corrections, levels = unigrams.limit(0), []
    for length in range(order, 0, -1):
        table = create_table(f"{length}-grams", columns=1 if length == order else 5)
        ngrams = (
            map_texts(partial(_count_ngrams, vocabulary, length))
            if length > 1
            else unigrams
        )
        corrections, (total, distinct, *counts_of_counts) = _write_shards(
            ngrams.union(corrections), table, partial(_write_ngram_shard, length)
        )
        levels.insert(0, NgramLevel(table, total, distinct, counts_of_counts))
    model = KneserNeyModel(vocabulary, levels, train_tokens, model_dir.size())
    model.save(model_dir)
    return model


def _write_shards(
    blocks: DataFrame,
    table: ShardedHashTable,
    write_fn: Callable[..., Iterator[pa.RecordBatch]],
) -> tuple[DataFrame, list[int]]:
    """Write all shards, including empty ones. Return their output blocks and count statistics."""

    def write_shard(key: tuple, rows: pa.Table) -> pa.Table:
        data_rows = rows.filter(rows["amounts"].is_valid())
        return pa.Table.from_batches(
            write_fn(table, key[0].as_py(), data_rows), _BLOCK_SCHEMA
        )

    shards = blocks.sparkSession.range(1 << table.shard_bits).toDF("shard")
    by_shard = blocks.unionByName(shards, allowMissingColumns=True).groupBy("shard")
    output = materialize_and_clean_shuffles(
        by_shard.applyInArrow(write_shard, blocks.schema), "grams"
    )
    stat_sums = [
        F.coalesce(F.sum(F.col("tallies")[i]), F.lit(0))
        for i in range(_NUM_COUNT_STATS)
    ]
    return output.where(F.col("shard").isNotNull()), list(
        output.agg(*stat_sums).first()
    )


def _count_words(
    table: ShardedHashTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            hashes, counts = np.unique(hash_tokens(texts)[0], return_counts=True)
            shards = table.shard_of(hashes)
            offsets = run_offsets(shards)
            tokens = [to_binary_array(hashes, offsets).cast(pa.binary())]
            increments = pack_column(counts, offsets)
            yield _build_block_batch(
                shards[offsets[:-1]], _SumKind.OCCURRENCES, tokens, increments
            )


def _write_vocabulary_shard(
    table: ShardedHashTable, shard: int, blocks: pa.Table
) -> Iterator[pa.RecordBatch]:
    hashes = get_bytes_and_offsets(blocks["tokens"].combine_chunks().flatten())[0].view(
        np.uint64
    )
    unique_idx, counts = _sum_by_key(
        hashes, unpack_column(blocks["amounts"].combine_chunks())[0]
    )
    by_count = np.argsort(-counts, kind="stable")
    ranks = np.argsort(by_count)
    ids = FIRST_WORD_ID + (ranks << table.shard_bits) + shard
    table.write_shard(
        shard, hashes[unique_idx], ranks, [ids[by_count], counts[by_count]]
    )
    yield _build_count_stats_batch(counts)
    yield _build_ngram_blocks(table, _SumKind.OCCURRENCES, [ids], counts)
    n_texts = counts[hashes[unique_idx] == END_HASH]
    yield _build_ngram_blocks(
        table, _SumKind.OCCURRENCES, [np.full_like(n_texts, START_ID)], n_texts
    )


def _count_ngrams(
    vocabulary: ShardedHashTable, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    mapped_vocabulary = MappedHashTable(vocabulary)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            ids, _ = look_up_tokens(texts, mapped_vocabulary)
            text_idx = np.cumsum(ids == START_ID)
            starts = np.flatnonzero(text_idx[length - 1 :] == text_idx[: 1 - length])
            ngrams = [ids[starts + i] for i in range(length)]
            yield _build_ngram_blocks(
                vocabulary, _SumKind.OCCURRENCES, ngrams, np.ones_like(starts)
            )


def _write_ngram_shard(
    length: int, table: ShardedHashTable, shard: int, blocks: pa.Table
) -> Iterator[pa.RecordBatch]:
    keys, ngrams, sums = _merge_blocks(
        blocks, length, len(_SumKind) if table.columns > 1 else 2
    )
    raw_counts = sums[_SumKind.OCCURRENCES]
    # Highest-order n-grams and those beginning with a start token have no left extensions, so they
    # keep their raw counts.
    adjusted_counts = raw_counts - sums[_SumKind.REPEATS]
    values = [adjusted_counts]
    if table.columns > 1:
        total = raw_counts - sums[_SumKind.SHORTFALL]
        n_singletons = total - 2 * sums[_SumKind.TWICE] - sums[_SumKind.OFTEN_TOTAL]
        values += [total, n_singletons, sums[_SumKind.TWICE], sums[_SumKind.OFTEN]]
    encoded = pa.array(hash_rows(values)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_by_code = np.empty(len(encoded.dictionary), np.int64)
    row_by_code[codes] = np.arange(len(codes))
    table.write_shard(shard, keys, codes, [column[row_by_code] for column in values])
    yield _build_count_stats_batch(adjusted_counts[ngrams[-1] != START_ID])
    if length > 1:
        repeated = np.flatnonzero(raw_counts > 1)
        ngrams = [column[repeated] for column in ngrams]
        yield from _emit_count_corrections(
            table, ngrams, raw_counts[repeated], adjusted_counts[repeated]
        )


def _merge_blocks(
    blocks: pa.Table, length: int, n_sums: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Aggregate a shard's blocks by n-gram. Return sorted hashes, tokens by position, and sums."""
    tokens = blocks["tokens"].combine_chunks().flatten()
    ngrams = [unpack_column(tokens[i::length])[0] for i in range(length)]
    increments, offsets = unpack_column(blocks["amounts"].combine_chunks())
    keys = hash_rows(ngrams)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    unique_idx = order[runs[:-1]]
    kinds = np.repeat(blocks["sum"].to_numpy(), np.diff(offsets))
    sums = np.zeros((n_sums, len(unique_idx)), np.int64)
    np.add.at(
        sums.ravel(),
        kinds[order] * len(unique_idx) + parent_indices(runs),
        increments[order],
    )
    return keys[unique_idx], [column[unique_idx] for column in ngrams], sums


def _emit_count_corrections(
    table: ShardedHashTable,
    ngrams: list[np.ndarray],
    raw_counts: np.ndarray,
    adjusted_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for kind, lower_order, increments in (
        (_SumKind.REPEATS, ngrams[1:], raw_counts - 1),
        (_SumKind.SHORTFALL, ngrams[:-1], raw_counts - adjusted_counts),
        (_SumKind.TWICE, ngrams[:-1], adjusted_counts == 2),
        (_SumKind.OFTEN, ngrams[:-1], adjusted_counts > 2),
        (_SumKind.OFTEN_TOTAL, ngrams[:-1], adjusted_counts * (adjusted_counts > 2)),
    ):
        nonzero = np.flatnonzero(increments)
        yield _build_ngram_blocks(
            table,
            kind,
            [column[nonzero] for column in lower_order],
            increments[nonzero],
        )


def _build_ngram_blocks(
    table: ShardedHashTable,
    kind: _SumKind,
    ngrams: list[np.ndarray],
    increments: np.ndarray,
) -> pa.RecordBatch:
    keys = hash_rows(ngrams)
    unique_idx, sums = _sum_by_key(keys, increments)
    shards = table.shard_of(keys[unique_idx])
    offsets = run_offsets(shards)
    tokens = [pack_column(column[unique_idx], offsets) for column in ngrams]
    return _build_block_batch(
        shards[offsets[:-1]], kind, tokens, pack_column(sums, offsets)
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the sum of values per key, in ascending key order."""
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    return order[runs[:-1]], row_sums(values[order], runs)


def _build_block_batch(
    shards: np.ndarray, kind: _SumKind, tokens: list[pa.Array], increments: pa.Array
) -> pa.RecordBatch:
    n_rows, length = len(shards), len(tokens)
    by_row = pa.concat_arrays(tokens).take(
        np.arange(n_rows * length).reshape(length, n_rows).T.ravel()
    )
    token_lists = to_list_array(by_row, length * np.arange(n_rows + 1))
    null_stats = pa.nulls(n_rows, _BLOCK_SCHEMA.field("tallies").type)
    columns = [shards, np.full(n_rows, int(kind)), token_lists, increments, null_stats]
    return pa.record_batch(columns, schema=_BLOCK_SCHEMA)


def _build_count_stats_batch(counts: np.ndarray) -> pa.RecordBatch:
    counts_of_counts = [
        int(np.count_nonzero(counts == count))
        for count in range(1, _NUM_COUNT_STATS - 1)
    ]
    return pa.RecordBatch.from_pylist(
        [{"tallies": [counts.sum(), len(counts), *counts_of_counts]}], _BLOCK_SCHEMA
    )
