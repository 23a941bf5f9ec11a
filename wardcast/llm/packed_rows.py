"""Varint encoding of small-integer rows, packed by shard to reduce shuffle size.

A shard's rows are shuffled as one Spark row with one binary value per column. Integers use unsigned
LEB128: seven bits per byte, least significant first, with the high bit as a continuation flag.
"""

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import to_binary_array, get_bytes_and_offsets


def pack_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode non-negative integers into one binary value per pair of adjacent ``bounds``."""
    max_value = int(values.max(initial=1))
    remaining = values.astype(np.min_scalar_type(max_value))
    encoded = np.empty((len(values), -(-max_value.bit_length() // 7)), np.uint8)
    is_used = np.ones(encoded.shape, bool)
    for i in range(encoded.shape[1]):
        if i:
            remaining >>= 7
            is_used[:, i] = remaining > 0
        encoded[:, i] = (
            remaining.astype(np.uint8) & 0x7F | (remaining > 0x7F).view(np.uint8) << 7
        )
    packed = np.compress(is_used.ravel(), encoded.ravel())
    byte_offsets = np.append(0, np.flatnonzero(packed < 0x80) + 1)
    return to_binary_array(packed, byte_offsets[bounds]).cast(pa.binary())


def unpack_column(blocks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint blocks into a flat integer array and the block offsets within it."""
    packed, byte_offsets = get_bytes_and_offsets(blocks)
    last_byte_idx = np.flatnonzero(packed < 0x80)
    sizes = np.diff(last_byte_idx, prepend=-1)
    values = packed[last_byte_idx].astype(np.int64)
    for i in range(1, sizes.max(initial=1)):
        pending = np.flatnonzero(sizes > i)
        values[pending] = (
            values[pending] << 7 | packed[last_byte_idx[pending] - i] & 0x7F
        )
    return values, np.searchsorted(last_byte_idx, byte_offsets)
