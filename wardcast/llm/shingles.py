"""Build word shingle sets and compute exact Jaccard similarity for a bounded number of sets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardcast.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_offsets,
    mix64,
    parent_indices,
    run_offsets,
    expand_ranges,
    is_run_start,
)
from wardcast.llm.words import split_words

# Shingles in at most this many sets are counted pairwise; the rest use matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 8
_COLUMNS_PER_PRODUCT = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, and their offsets.

    Words are lowercased. A text with fewer than ``width`` words, even none, yields one shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    padded_bounds = lengths_to_offsets(np.maximum(word_counts, width))
    padded_hashes = np.zeros(padded_bounds[-1] + width, np.uint64)
    padded_hashes[expand_ranges(padded_bounds[:-1], word_counts)] = words.hashes
    rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
    for i in range(width):
        rolling_hashes *= ODD_MULTIPLIER
        rolling_hashes += padded_hashes[i : i - width]
    shingle_counts = np.diff(padded_bounds) - width + 1
    hashes = mix64(rolling_hashes[expand_ranges(padded_bounds[:-1], shingle_counts)])
    bounds = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = is_run_start(hashes)
    is_first[bounds[:-1]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[bounds]


def compute_jaccard_matrix(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity matrix, with zeros on the diagonal."""
    set_sizes = np.diff(bounds)
    sort_order = np.argsort(hashes)
    n_sets = len(set_sizes)
    set_ids = parent_indices(bounds)[sort_order]
    run_bounds = run_offsets(hashes[sort_order])
    run_starts = run_bounds[:-1]
    doc_freqs = np.diff(run_bounds)
    intersections = np.zeros((n_sets, n_sets))
    for freq in range(2, min(_RARE_SHINGLE_THRESHOLD, n_sets) + 1):
        groups = set_ids[run_starts[doc_freqs == freq, None] + np.arange(freq)]
        np.add.at(
            intersections.ravel(),
            (groups[:, :, None] * n_sets + groups[:, None, :]).ravel(),
            1.0,
        )
    frequent_shingles = np.flatnonzero(doc_freqs > _RARE_SHINGLE_THRESHOLD)
    for start in range(0, len(frequent_shingles), _COLUMNS_PER_PRODUCT):
        chunk = frequent_shingles[start : start + _COLUMNS_PER_PRODUCT]
        incidence = np.zeros((n_sets, len(chunk)), np.float32)
        incidence[
            set_ids[expand_ranges(run_starts[chunk], doc_freqs[chunk])],
            parent_indices(lengths_to_offsets(doc_freqs[chunk])),
        ] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return intersections / (np.add.outer(set_sizes, set_sizes) - intersections)
