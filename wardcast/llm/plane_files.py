"""Token id file format: blocks are transposed into separately compressed bit or byte planes.

The high bytes or bits of token ids are far more predictable than the low ones, so separating them
improves compression. A file contains, in order:

1. the chunks: for each block of ids, one zstandard frame per plane, least significant first;
2. the chunk index: each frame's start offset and the last frame's end offset, as 64-bit integers;
3. the documents: an Arrow stream of ``doc_id`` and ``n_tokens``, in token storage order;
4. the trailer: the layout and the offsets of sections 2 and 3.

All numbers are little-endian. Every block except the last is full, so any range of ids can be
located without a search.
"""

import struct
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

from wardcast.llm.token_ids import ID_TYPE

_MAGIC = b"PLANES01"
# Bits per id, bits per plane, ids per block, total ids, index offset, documents offset, magic bytes.
_TRAILER = struct.Struct("<BBIQQQ8s")


@dataclass(frozen=True)
class BitPlaneLayout:
    id_bits: int
    plane_bits: int
    block_ids: int

    def __post_init__(self):
        if (
            self.plane_bits not in (1, 8)
            or not 0 < self.id_bits <= 32
            or self.block_ids < 1
        ):
            raise ValueError(
                f"planes have 1 or 8 bits, ids up to 32, and blocks some ids: {self}"
            )

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        ids = np.zeros(count, ID_TYPE)
        for shift, plane in zip(self.shifts, planes, strict=True):
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            )
            ids |= values.astype(ID_TYPE) << shift
        return ids


class BitPlaneWriter:
    """Streams token ids to a file, buffering less than one block between calls."""

    def __init__(self, stream: pa.NativeFile, layout: BitPlaneLayout):
        self.n_tokens = 0
        self._stream = stream
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._frame_bounds = [0]
        self._waiting = np.zeros(0, ID_TYPE)

    def add(self, ids: np.ndarray) -> None:
        if int(ids.max(initial=0)).bit_length() > self._layout.id_bits:
            raise ValueError(
                f"id {ids.max()} does not fit in {self._layout.id_bits} bits"
            )
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_chunk()

    def finish(self, documents: pa.Table) -> None:
        if len(self._waiting):
            self._write_chunk()
        index_offset = self._frame_bounds[-1]
        documents_offset = index_offset + self._stream.write(
            np.array(self._frame_bounds, "<i8").tobytes()
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
            writer.write_table(documents.combine_chunks())
        self._stream.write(sink.getvalue())
        trailer = (
            *astuple(self._layout),
            self.n_tokens,
            index_offset,
            documents_offset,
            _MAGIC,
        )
        self._stream.write(_TRAILER.pack(*trailer))

    def _write_chunk(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            bytes_written = self._stream.write(self._compressor.compress(plane))
            self._frame_bounds.append(self._frame_bounds[-1] + bytes_written)


class BitPlaneReader:
    """Reads any range of token ids from a file without Spark. Corrupt chunks raise an error."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._trailer_at = max(file.size() - _TRAILER.size, 0)
        trailer = self._between(self._trailer_at, file.size())
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("not a whole file of token planes")
        *layout, self.n_tokens, index_offset, self._documents_at, _ = _TRAILER.unpack(
            trailer
        )
        self.layout = BitPlaneLayout(*layout)
        self._frame_bounds = np.frombuffer(
            self._between(index_offset, self._documents_at), "<i8"
        )
        self._decompressor = zstandard.ZstdDecompressor()

    def documents(self) -> pa.Table:
        return pa.ipc.open_stream(
            self._between(self._documents_at, self._trailer_at)
        ).read_all()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the ids in ``[start, end)``, reading only the chunks that contain them."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"no ids {start} to {end} among {self.n_tokens}")
        block_size = self.layout.block_ids
        blocks = [
            self._block(chunk)
            for chunk in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *blocks])[start % block_size :][
            : end - start
        ]

    def _block(self, chunk: int) -> np.ndarray:
        n_planes = len(self.layout.shifts)
        block_size = self.layout.block_ids
        offsets = self._frame_bounds[chunk * n_planes : (chunk + 1) * n_planes + 1]
        compressed = np.frombuffer(self._between(offsets[0], offsets[-1]), np.uint8)
        frames = np.split(compressed, offsets[1:-1] - offsets[0])
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return self.layout.from_planes(
            planes, min(block_size, self.n_tokens - chunk * block_size)
        )

    def _between(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)
