"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

Best-fit decreasing assigns each piece, longest first, to the smallest gap (free space in a
sequence) that fits it. This runs in bulk-synchronous rounds, one per band of lengths:

1. Pieces are range-sorted by length, and open gaps are range-sorted by size.
2. Each range of pieces is assigned the best-fitting gaps it needs. When ranges compete for gaps,
   the range with longer pieces gets the lower-ranked ones. This only requires counts by size.
3. Each range packs its pieces into its assigned gaps, opening new sequences when no gap fits.
4. Remaining gaps are combined with the unassigned ones for the next round.

The number of rounds depends on the capacity, never on the number of documents.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import lengths_to_offsets
from wardcast.llm.token_ids import ID_TYPE, encode_token_ids
from wardcast.llm.workers import materialize_and_clean_shuffles, ship_package
from wardcast.session import create_small_dataframe

# Ranges grow beyond their target size rather than exceed this count, which bounds gap assignments.
MAX_RANGES = 100_000
# The shortest piece in a length band exceeds this fraction of the longest.
_LENGTH_BAND_RATIO = 0.5
_UNASSIGNED = -1
# monotonically_increasing_id stores the row position in this many low bits, the partition id above.
_POSITION_BITS = 33


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: Path | str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces every ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its
    ``length`` and its packed ``ids``. Null or empty text produces one piece of length 1. Each row
    is split independently, even if its id is null or duplicated.
    """
    ids = F.col("ids")
    piece_bytes = capacity * ID_TYPE.itemsize
    starts = F.sequence(F.lit(1), F.length(ids), F.lit(piece_bytes))
    pieces = F.transform(starts, lambda start: F.substring(ids, start, piece_bytes))
    return (
        docs.select(
            "doc_id", encode_token_ids("text", tokenizer_file, end_id).alias("ids")
        )
        .select("doc_id", F.posexplode(pieces).alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            (F.length(ids) / ID_TYPE.itemsize).cast("long").alias("length"),
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    order_by: Sequence[str] = ("doc_id", "piece"),
    range_rows: int = 20_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Every ``length`` must be between 1 and ``capacity``. Ties in length are broken by ``order_by``,
    so the result is independent of input partitioning. Existing ``sequence_id`` and ``offset``
    columns are overwritten and all others are preserved. Empty input produces no rows.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    row = F.col("row")
    wrapped = materialize_and_clean_shuffles(
        pieces.select(F.struct("*").alias("row")), "pieces"
    )
    tiebreakers = [*(row[name] for name in order_by), F.xxhash64(row.cast("string"))]
    sort_keys = [row["length"].desc(), *tiebreakers]
    ranked, counts = _range_sort(
        wrapped.withColumn("size", row["length"]), sort_keys, capacity
    )
    range_rows = max(range_rows, math.ceil(counts.sum() / MAX_RANGES))
    min_length = int(np.argmax(counts > 0))

    placements = create_small_dataframe(
        spark, [], "rank long, sequence_id long, offset long"
    )
    gaps = create_small_dataframe(spark, [], "size long, sequence_id long, rank long")
    gap_counts = np.zeros_like(counts)
    for start_rank, round_counts in _plan_rounds(counts, range_rows):
        if start_rank > 0:
            gaps, gap_counts = _range_sort(gaps, ["size", "sequence_id"], capacity)
        piece_ranges, gap_ranges = _compute_range_boundaries(
            start_rank, round_counts, gap_counts, range_rows
        )
        gaps = gaps.select(_range_id_for_rank(gap_ranges), "size", "sequence_id")
        is_assigned = F.col("range") != _UNASSIGNED
        pieces_and_gaps = (
            ranked.filter(
                F.col("rank").between(
                    start_rank, start_rank + int(round_counts.sum()) - 1
                )
            )
            .select(_range_id_for_rank(piece_ranges), "size", "rank")
            .unionByName(gaps.filter(is_assigned), allowMissingColumns=True)
            .repartitionById(len(piece_ranges), "range")
        )
        packed = materialize_and_clean_shuffles(
            _pack_ranges(pieces_and_gaps, capacity), "sweep"
        )
        is_piece = F.col("rank").isNotNull()
        placements = placements.unionByName(packed.filter(is_piece))
        remaining_gaps = packed.filter(~is_piece).selectExpr(
            f"{capacity} - offset as size", "sequence_id"
        )
        gaps = (
            gaps.filter(~is_assigned)
            .drop("range")
            .union(remaining_gaps.filter(F.col("size") >= min_length))
        )

    output_row = row.withField("sequence_id", F.col("sequence_id")).withField(
        "offset", F.col("offset")
    )
    return (
        ranked.join(placements, "rank").select(output_row.alias("row")).select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's packed ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _range_sort(
    df: DataFrame, sort_keys: Sequence[Column | str], capacity: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the rows with a global zero-based ``rank``, and the row counts by ``size``."""
    numbered = df.orderBy(*sort_keys).withColumns(
        {"size": F.col("size").cast("long"), "rank": F.monotonically_increasing_id()}
    )
    materialized = materialize_and_clean_shuffles(numbered, "sorted").withColumn(
        "part", F.shiftright("rank", _POSITION_BITS)
    )
    size_counts = np.zeros(capacity + 1, np.int64)
    partition_counts = {}
    group_counts = materialized.groupingSets(
        [["part"], ["size"]], "part", "size"
    ).count()
    for partition, size, count in group_counts.collect():
        if partition is not None:
            partition_counts[partition] = count
        elif size is not None and 0 < size <= capacity:
            size_counts[size] = count
        else:
            raise ValueError(f"a piece of length {size} fits no sequence of {capacity}")
    partitions = sorted(partition_counts)
    start_ranks = lengths_to_offsets(
        np.array([partition_counts[p] for p in partitions], np.int64)
    ).tolist()
    shifts = [
        (p, start - (p << _POSITION_BITS)) for p, start in zip(partitions, start_ranks)
    ]
    shifts = F.broadcast(
        create_small_dataframe(df.sparkSession, shifts, "part long, shift long")
    )
    ranked = materialized.join(shifts, "part").withColumn(
        "rank", F.col("rank") + F.col("shift")
    )
    return ranked.drop("part", "shift"), size_counts


def _plan_rounds(
    counts: np.ndarray, range_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each round's start rank and piece counts by length.

    A round covers one length band or one full range, whichever is larger.
    """
    n_longer = counts.sum() - np.cumsum(counts)
    start = 0
    while start < counts.sum():
        max_length = np.argmax(n_longer <= start)
        end = max(
            int(n_longer[int(max_length * _LENGTH_BAND_RATIO)]), start + range_rows
        )
        yield start, np.clip(n_longer + counts, start, end) - np.clip(
            n_longer, start, end
        )
        start = end


def _compute_range_boundaries(
    start_rank: int, round_counts: np.ndarray, gap_counts: np.ndarray, range_rows: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Return mappings from start rank to range id for the round's pieces and for the gaps.

    Ranges are roughly equal in size. Each ends where a gap or a new sequence is full, so packing
    them independently wastes little space.
    """
    target_rows = math.ceil(
        round_counts.sum() / math.ceil(round_counts.sum() / range_rows)
    )
    gap_offsets = lengths_to_offsets(gap_counts).tolist()
    capacity = len(round_counts) - 1
    next_free = gap_offsets[:-1]
    gap_sizes = np.flatnonzero(gap_counts).tolist()
    piece_ranges = {}
    gap_ranges = dict.fromkeys(gap_offsets, _UNASSIGNED)
    rank, remaining_rows = start_rank, 0
    for length in reversed(np.flatnonzero(round_counts).tolist()):
        end = rank + int(round_counts[length])
        while rank < end:
            if remaining_rows <= 0:
                piece_ranges[rank], remaining_rows = len(piece_ranges), target_rows
            idx = bisect_left(gap_sizes, length)
            size = gap_sizes[idx] if idx < len(gap_sizes) else capacity
            n_gaps = math.ceil(min(remaining_rows, end - rank) / (size // length))
            if size < capacity:
                n_gaps = min(n_gaps, gap_offsets[size + 1] - next_free[size])
                gap_ranges[next_free[size]] = len(piece_ranges) - 1
                next_free[size] += n_gaps
                gap_ranges.setdefault(next_free[size], _UNASSIGNED)
                if next_free[size] == gap_offsets[size + 1]:
                    del gap_sizes[idx]
            n_pieces = min(n_gaps * (size // length), end - rank)
            rank = rank + n_pieces
            remaining_rows = remaining_rows - n_pieces
    return piece_ranges, gap_ranges


def _range_id_for_rank(range_by_start_rank: dict[int, int]) -> Column:
    start_ranks, range_ids = np.array(sorted(range_by_start_rank.items())).T

    @F.arrow_udf("int")
    def look_up_range(ranks: pa.Array) -> pa.Array:
        return pa.array(
            range_ids[np.searchsorted(start_ranks, ranks.to_numpy(), "right") - 1],
            pa.int32(),
        )

    return look_up_range("rank").alias("range")


def _pack_ranges(pieces_and_gaps: DataFrame, capacity: int) -> DataFrame:
    """Pack each range's pieces (rows with a ``rank``) into its gaps (rows with a ``sequence_id``).

    Returns the ``sequence_id`` and ``offset`` of each piece and each remaining gap; gaps have a
    null rank. A new sequence uses the rank of its first piece as its id.
    """
    schema = pa.schema(
        {"rank": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
    )

    def pack_best_fit(rows: pa.Table) -> pa.Table:
        gap_sizes = []
        sequences_by_gap = defaultdict(list)
        placements = []

        def add_gap(size: int, sequence_id: int) -> None:
            if not sequences_by_gap[size]:
                insort(gap_sizes, size)
            sequences_by_gap[size].append(sequence_id)

        rows = rows.sort_by([("sequence_id", "descending"), ("rank", "ascending")])
        columns = (rows[name].to_pylist() for name in ("size", "rank", "sequence_id"))
        for size, rank, sequence_id in zip(*columns):
            if rank is None:
                add_gap(size, sequence_id)
                continue
            gap, sequence_id = capacity, rank
            if (idx := bisect_left(gap_sizes, size)) < len(gap_sizes):
                gap = gap_sizes[idx]
                sequence_id = sequences_by_gap[gap].pop()
                if not sequences_by_gap[gap]:
                    del gap_sizes[idx]
            placements.append((rank, sequence_id, capacity - gap))
            if gap > size:
                add_gap(gap - size, sequence_id)
        remaining_gaps = [
            (None, sequence_id, capacity - gap)
            for gap in gap_sizes
            for sequence_id in sequences_by_gap[gap]
        ]
        return pa.table(list(map(list, zip(*placements, *remaining_gaps))), schema)

    return pieces_and_gaps.groupBy("range").applyInArrow(
        pack_best_fit, "rank long, sequence_id long, offset long"
    )
