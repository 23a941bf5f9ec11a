"""Lookup tables from 64-bit hashes to integers, written by tasks and memory-mapped by workers.

A hash is split into three parts. The leading bits select a shard, which is one file. The next bits
select a bucket of four to eight entries, located through the file's bucket directory. Only the
following ``check_bytes`` (the fingerprint) are stored, in sorted order, so the false positive rate
does not grow with the table. Values are dictionary-encoded: each entry has a code that indexes the
shard's distinct value rows.

The file header holds the number of bucket bits, then the offset and byte width of each array:
the directory, the fingerprints, the codes, and one array per value column.
"""

import os
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from wardcast.llm.arrays import lengths_to_offsets
from wardcast.llm.workers import new_file, open_file

_DIRECTORY, _CHECKS, _CODES, _VALUES = range(4)


@dataclass(frozen=True)
class ShardedHashTable:
    """A table's location and layout. Its folder name must be unique in the Spark application."""

    uri: str
    shard_bits: int
    columns: int
    check_bytes: int = 4

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 64 - self.shard_bits).view(np.int64)

    def write_shard(
        self,
        shard: int,
        keys: np.ndarray,
        codes: np.ndarray,
        values: Sequence[np.ndarray],
    ) -> None:
        """Write a shard of ascending ``keys``, whose ``codes`` index the rows of ``values``."""
        bucket_bits = max(len(keys).bit_length() - 3, 0)
        buckets, fingerprints = self.split(keys, bucket_bits)
        directory = lengths_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits))
        # Reserve code 0 and a row of zeros for missing keys.
        arrays = [
            directory,
            fingerprints,
            codes + 1,
            *(np.append(0, column) for column in values),
        ]
        widths = [-(-int(array.max(initial=0)).bit_length() // 8) for array in arrays]
        widths[_CHECKS] = self.check_bytes
        sizes = [
            8 + 16 * len(arrays),
            *(len(array) * w for array, w in zip(arrays, widths)),
        ]
        header = np.append(
            bucket_bits, np.column_stack([np.cumsum(sizes[:-1]), widths])
        )
        with new_file(f"{self.uri}/{_shard_file_name(shard)}") as file:
            file.write(header.astype("<i8").tobytes())
            for array, width in zip(arrays, widths):
                file.write(
                    array.astype("<u8")
                    .view(np.uint8)
                    .reshape(-1, 8)[:, :width]
                    .tobytes()
                )
            file.write(bytes(8))

    def split(
        self, keys: np.ndarray, bucket_bits: int | np.ndarray
    ) -> tuple[np.ndarray, ...]:
        remaining_bits = keys << self.shard_bits
        buckets = (remaining_bits >> 64 - bucket_bits).view(np.int64)
        return buckets, remaining_bits << bucket_bits >> 64 - 8 * self.check_bytes

    @property
    def is_mounted(self) -> bool:
        return urlparse(self.uri).scheme == "file"

    def share(self, spark: SparkSession) -> None:
        """Distribute the shard files to executors, unless they are on a mounted filesystem."""
        if not self.is_mounted:
            spark.sparkContext.addFile(self.uri, recursive=True)

    def shard_bytes(self, shard: int, is_shared: bool) -> np.ndarray:
        """Memory-map a shard from a mount or SparkFiles copy, or read it from remote storage."""
        folder = unquote(urlparse(self.uri).path)
        name = _shard_file_name(shard)
        if not self.is_mounted:
            if not is_shared:
                with open_file(f"{self.uri}/{name}") as remote:
                    return np.frombuffer(remote.read_buffer(), np.uint8)
            folder = SparkFiles.get(posixpath.basename(folder))
        # Arrow memory maps outlive the file handle; Python's mmap would keep thousands open.
        with pa.memory_map(os.path.join(folder, name)) as file:
            return np.frombuffer(file.read_buffer(), np.uint8)


class MappedHashTable:
    """A memory-mapped table, or a single ``shard`` of it, shared by workers on the same host.

    All shards are read through a single view of the address space, so the number of NumPy calls
    per batch of keys is small and independent of the number of shards.
    """

    def __init__(self, table: ShardedHashTable, shard: int | None = None):
        shards = range(1 << table.shard_bits) if shard is None else [shard]
        self._table, self._first_shard = table, shards[0]
        self._maps = [
            table.shard_bytes(shard_id, is_shared=shard is None) for shard_id in shards
        ]
        addresses = np.array([buffer.ctypes.data for buffer in self._maps])
        bases = addresses - addresses.min()
        span = (
            int(max(base + len(buffer) for base, buffer in zip(bases, self._maps))) - 7
        )
        base_view = self._maps[addresses.argmin()][:8].view("<u8")
        self._memory = as_strided(
            base_view, shape=(span,), strides=(1,), writeable=False
        )
        header_bytes = 8 + 16 * (_VALUES + table.columns)
        headers = np.stack(
            [buffer[:header_bytes].view("<i8") for buffer in self._maps], axis=1
        )
        self._bucket_bits = headers[0].astype(np.uint64)
        self._starts = headers[1::2] + bases
        self._widths = headers[2::2]
        self._masks = ~(~np.uint64(0) << 8 * self._widths.astype(np.uint64))

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """Look up the keys and return one array per value column, with zeros for missing keys."""
        shards = self._table.shard_of(keys) - self._first_shard
        buckets, fingerprints = self._table.split(keys, self._bucket_bits[shards])
        first = self._read(_DIRECTORY, shards, buckets)
        bucket_sizes = self._read(_DIRECTORY, shards, buckets + 1) - first
        width = self._table.check_bytes
        mask = self._masks[_CHECKS, 0]
        start = self._starts[_CHECKS][shards]
        # Hashes are uniform, so interpolate each key's position in its bucket and scan from there.
        positions = first + (
            bucket_sizes * (fingerprints >> 8 * width - 16).view(np.int64) >> 16
        )
        stored = self._memory[start + positions * width] & mask
        step = np.where(stored < fingerprints, 1, -1)
        last = np.where(stored < fingerprints, first + bucket_sizes - 1, first)
        is_found = (stored == fingerprints) & (bucket_sizes > 0)
        pending = np.flatnonzero(
            (stored != fingerprints) & (bucket_sizes > 0) & (positions != last)
        )
        while len(pending):
            positions[pending] = probes = positions[pending] + step[pending]
            is_hit = (
                self._memory[start[pending] + probes * width] & mask
                == fingerprints[pending]
            )
            is_found[pending] = is_hit
            pending = np.compress(~is_hit & (probes != last[pending]), pending)
        # Most keys share a few value rows, so deduplicate the rows and read each only once.
        rows = (
            self._read(_CODES, shards, positions) * is_found * len(self._maps) + shards
        )
        encoded = pa.array(rows).dictionary_encode()
        codes, shards = np.divmod(encoded.dictionary.to_numpy(), len(self._maps))
        indices = encoded.indices.to_numpy().astype(np.intp)
        columns = range(_VALUES, len(self._starts))
        return [self._read(column, shards, codes)[indices] for column in columns]

    def _read(
        self, array_id: int, shards: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        addresses = (
            self._starts[array_id][shards] + positions * self._widths[array_id][shards]
        )
        return (self._memory[addresses] & self._masks[array_id][shards]).view(np.int64)


def _shard_file_name(shard: int) -> str:
    return f"{shard:08d}.hashes"
