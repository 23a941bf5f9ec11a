"""Vectorized word splitting for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import get_bytes_and_offsets, hash_ranges


@dataclass(frozen=True)
class Words:
    """The byte range and hash of each word, plus each text's offsets into those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    data, bounds = get_bytes_and_offsets(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(
        starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, bounds)
    )
