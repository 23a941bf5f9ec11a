"""Split texts at boundaries no token can cross, so each distinct span is tokenized only once.

A text is split before a space that follows a non-whitespace character, and before a punctuation
mark that follows an ASCII letter. Most spans are therefore one word with its leading space.
"""

import string
from collections.abc import Callable, Sequence
from itertools import islice
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import to_binary_array, get_bytes_and_offsets

Value = TypeVar("Value")


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_PUNCTUATION = b".,;:!?"
_SPACE_OR_PUNCTUATION = _build_byte_mask(b" " + _PUNCTUATION)
_LETTER = _build_byte_mask(string.ascii_letters.encode())
_ASCII_WHITESPACE = _build_byte_mask(b"\t\n\v\f\r\x1c\x1d\x1e\x1f ")
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_WHITESPACE_BYTES = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")


def cut_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all spans in order, and each text's offsets into them. An empty text has no spans."""
    data, bounds = get_bytes_and_offsets(texts)
    candidates = np.flatnonzero(_SPACE_OR_PUNCTUATION[data])
    prev_byte = data.take(candidates - 1, mode="clip")
    second_prev_byte = data.take(candidates - 2, mode="clip")
    follows_whitespace = _ASCII_WHITESPACE[prev_byte] | (
        (prev_byte >= 0x80) & _UNICODE_WHITESPACE_BYTES[second_prev_byte]
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[candidates] = np.where(
        data[candidates] == 0x20, ~follows_whitespace, _LETTER[prev_byte]
    )
    is_split_point[bounds] = True
    split_points = np.flatnonzero(is_split_point)
    return to_binary_array(data, split_points).view(pa.large_string()), np.searchsorted(
        split_points, bounds
    )


def uncut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each text as a single span, for vocabularies whose tokens cross split points."""
    return texts, np.arange(len(texts) + 1)


def has_split_points(strings: Sequence[str]) -> bool:
    _, bounds = cut_spans(pa.array(strings, pa.string()))
    return bool((np.diff(bounds) > 1).any())


def concat_rows(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive offsets in ``bounds``."""
    data, offsets = get_bytes_and_offsets(parts)
    return to_binary_array(data, offsets[bounds])


class SpanCache(Generic[Value]):
    """Bounded cache of per-span values, using about 150 bytes per entry.

    When full, it evicts the newest entries, since frequent words tend to be seen early.
    """

    def __init__(self, value_type: pa.DataType, capacity: int):
        self._value_type = value_type
        self._capacity = capacity
        self._known: dict[str, Value] = {}

    def values(
        self, spans: pa.Array, compute: Callable[[list[str]], Sequence[Value]]
    ) -> pa.Array:
        """Return the value for each span, calling ``compute`` on the distinct cache misses."""
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity * 3 // 4))
        encoded = spans.dictionary_encode()
        distinct_spans = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct_spans))
        if miss_indices := [i for i, value in enumerate(results) if value is None]:
            uncached_spans = [distinct_spans[i] for i in miss_indices]
            for i, span, value in zip(
                miss_indices, uncached_spans, compute(uncached_spans), strict=True
            ):
                results[i] = self._known[span] = value
        return pa.array(results, self._value_type).take(encoded.indices)
