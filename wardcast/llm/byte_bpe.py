"""Vectorized byte-level BPE that applies each merge step to thousands of words at once."""

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.arrays import (
    ODD_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    expand_ranges,
)
from wardcast.llm.spans import SpanCache, cut_spans, concat_rows, uncut
from wardcast.llm.workers import apply_text_kernel, ship_package, slice_by_size

# GPT-2's pre-tokenization pattern: contractions, letters, digits, other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix widths for bucketing pieces by length. A row of n bytes takes up to n iterations of n
# steps, so the rare longer pieces use a heap instead, which applies merges in the same order.
_PADDED_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
_NO_RANK = np.iinfo(np.int32).max
_SPAN_CACHE_SIZE = 100_000
_SLICE_BYTES = 512 << 10
_IDS_PER_SLICE = 1 << 17


def bpe_encode(
    text: Column | str, ranks_file: Path | str, pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode the full text as an array of token IDs, matching tiktoken without special tokens.

    ``ranks_file`` has one line per token, with its base64-encoded bytes and its rank. Each match of
    ``pattern`` is encoded independently. Null or empty text gives an empty array.
    """
    encoder = SparkSession.active().sparkContext.broadcast(
        ByteBpe(read_ranks(ranks_file), pattern)
    )
    return apply_text_kernel(
        text, lambda texts: encoder.value.encode(texts), "array<int>", _SLICE_BYTES
    )


def bpe_decode(ids: Column | str, ranks_file: Path | str) -> Column:
    """Decode token IDs to bytes. A null array gives empty bytes; unknown IDs raise an error."""
    spark = SparkSession.active()
    ship_package(spark)
    tokens_by_rank = {rank: token for token, rank in read_ranks(ranks_file).items()}
    vocab = pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
    )
    broadcast_vocab = spark.sparkContext.broadcast(vocab)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_size(lengths, _IDS_PER_SLICE):
                tokens = broadcast_vocab.value.take(batch[row_slice].flatten())
                if tokens.null_count:
                    raise ValueError("an id is null or stands for no token")
                yield concat_rows(tokens, lengths_to_offsets(lengths[row_slice]))

    return decode(ids)


def read_ranks(ranks_file: Path | str) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PairRankTable:
    """An open-addressing hash table mapping a pair of token IDs to the merged token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        keys = np.array(list(pairs), np.int64)
        values = np.array(list(pairs.values()), np.int32)
        self._bits = len(pairs).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = self._next(slots[pending])
        return self._ranks[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * ODD_MULTIPLIER >> 64 - self._bits).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


def apply_bpe_merges(ids: np.ndarray, pair_ranks: PairRankTable) -> np.ndarray:
    """Apply all BPE merges to a matrix of token IDs, right-padded with ``_NO_RANK``.

    Each iteration merges the leftmost lowest-ranked pair in every row and shifts the remaining
    tokens left, shrinking the matrix by one column. Only the two pairs adjacent to a merge are
    looked up again. Rows with no remaining merges are removed from the working matrix.
    """
    result = np.full_like(ids, _NO_RANK)
    row_ids = np.arange(len(ids))
    # Pad both sides so that every merge has two neighbours.
    ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_NO_RANK)
    ranks = pair_ranks.find(ids[:, :-1], ids[:, 1:])
    while len(ids):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(ids)), pos]
        done = merged == _NO_RANK
        if done.any():
            result[row_ids[done], : ids.shape[1] - 2] = ids[done, 1:-1]
            ids, ranks, row_ids, pos, merged = (
                a[~done] for a in (ids, ranks, row_ids, pos, merged)
            )
        is_prefix = np.arange(ids.shape[1] - 1) <= pos[:, None]
        ids = np.where(is_prefix, ids[:, :-1], ids[:, 1:])
        ranks = np.where(is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(ids))
        ids[rows, pos] = merged
        ranks[rows, pos - 1] = pair_ranks.find(ids[rows, pos - 1], merged)
        ranks[rows, pos] = pair_ranks.find(merged, ids[rows, pos + 1])
    return result


class ByteBpe:
    """Batch BPE encoder. Token IDs equal ranks, and the vocabulary must include all 256 bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = regex.compile(pattern)
        self._memo = SpanCache[bytes](pa.large_binary(), _SPAN_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._pattern.pattern == SPLIT_PATTERN:
            spans, row_offsets = cut_spans(texts)
            packed_ids = self._memo.values(spans, self._encode_spans)
        else:
            spans, row_offsets = uncut(texts)
            packed_ids = pa.array(self._encode_spans(spans.tolist()), pa.large_binary())
        data, byte_offsets = get_bytes_and_offsets(packed_ids)
        return to_list_array(data.view(np.int32), byte_offsets[row_offsets] // 4)

    @cached_property
    def _pairs(self) -> PairRankTable:
        return PairRankTable(self._ranks)

    def _encode_spans(self, spans: list[str]) -> np.ndarray:
        matches = list(map(self._pattern.findall, spans))
        ids, offsets = self._encode_pieces(
            list(map(str.encode, chain.from_iterable(matches)))
        )
        span_offsets = offsets[
            lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
        ]
        return to_binary_array(ids, span_offsets).to_numpy(zero_copy_only=False)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-piece offsets. Pieces in the vocabulary skip merging."""
        lengths = np.fromiter(map(len, pieces), np.int64)
        offsets = lengths_to_offsets(lengths)
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in pieces], np.int32
        )
        # Allocate one slot per byte; each piece's token IDs fill its leading slots.
        slots = np.full(len(byte_ids), _NO_RANK, np.int32)
        slots[offsets[:-1][piece_ranks != _NO_RANK]] = piece_ranks[
            piece_ranks != _NO_RANK
        ]
        buckets = np.where(
            piece_ranks == _NO_RANK, np.searchsorted(_PADDED_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_PADDED_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            mask = np.arange(width) < lengths[piece_indices, None]
            positions = expand_ranges(offsets[piece_indices], lengths[piece_indices])
            matrix = np.full(mask.shape, _NO_RANK, np.int32)
            matrix[mask] = byte_ids[positions]
            slots[positions] = apply_bpe_merges(matrix, self._pairs)[mask]
        for piece_index in np.flatnonzero(buckets == len(_PADDED_WIDTHS)):
            ids = self._merge_long(pieces[piece_index])
            slots[offsets[piece_index] : offsets[piece_index] + len(ids)] = ids
        is_used = slots != _NO_RANK
        return slots[is_used], lengths_to_offsets(is_used)[offsets]

    def _merge_long(self, piece: bytes) -> list[int]:
        size = len(piece)
        # Map token start offsets to end offsets (-1 if no token starts there), and vice versa.
        end_of = [*range(1, size + 1), -1]
        start_of = list(range(-1, size))
        merge_heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and end_of[start] < size:
                end = end_of[end_of[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(merge_heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            if end_of[middle := end_of[start]] == end:
                end_of[start], end_of[middle], start_of[end] = end, -1, start
                push_candidate(start_of[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(end_of)
            if end >= 0
        ]
