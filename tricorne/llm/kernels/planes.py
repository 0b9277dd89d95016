"""Token shard file format: fixed-size chunks of token IDs, each transposed into separately compressed planes.

A plane holds the same byte or bit position of every ID in a chunk. The high planes of token IDs are nearly constant or
all zero, so they compress much better when separated from the low planes. All integers are little-endian::

    planes   one zstandard frame per plane, least significant first, for each chunk in order
    index    uint64 offset of each frame, followed by the end offset of the last frame
    footer   uint64 total ID count, uint32 IDs per chunk, uint32 bits per plane, 8 magic bytes
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

PLANE_BITS = (1, 8)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAGIC = b"IDPLANE1"
_FOOTER_FORMAT = "<QII8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


class ShardWriter:
    """Appends token IDs to a shard, buffering at most one partial chunk."""

    def __init__(self, file: BinaryIO, chunk_ids: int, plane_bits: int):
        self.size = 0
        self._file = file
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.empty(0, _TOKEN_ID_DTYPE)
        self._offsets = [0]

    def append(self, token_ids: np.ndarray) -> None:
        self.size += len(token_ids)
        self._waiting = np.concatenate(
            [self._waiting, token_ids], dtype=_TOKEN_ID_DTYPE
        )
        while len(self._waiting) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        self._file.write(np.array(self._offsets, "<u8").tobytes())
        self._file.write(
            struct.pack(
                _FOOTER_FORMAT, self.size, self._chunk_ids, self._plane_bits, _MAGIC
            )
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._chunk_ids])
        for plane in _to_planes(chunk, self._plane_bits):
            frame = self._compressor.compress(plane.tobytes())
            self._file.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class ShardReader:
    """Reads arbitrary ranges of token IDs from a shard, fetching only the chunks that overlap the range."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - _FOOTER_BYTES
        if footer_start < 0 or not (
            footer := file.read_at(_FOOTER_BYTES, footer_start)
        ).endswith(_MAGIC):
            raise ValueError("the file is no token shard, or is cut short")
        self.size, self._chunk_ids, self._plane_bits, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._file, self._planes = file, 32 // self._plane_bits
        index_bytes = 8 * (-(-self.size // self._chunk_ids) * self._planes + 1)
        self._offsets = np.frombuffer(
            file.read_at(index_bytes, footer_start - index_bytes), "<i8"
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest = (-1, np.empty(0, _TOKEN_ID_DTYPE))

    def read(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start < stop <= self.size:
            raise IndexError(
                f"ids {start} to {stop} are not among the {self.size} of the shard"
            )
        chunk_starts = range(start - start % self._chunk_ids, stop, self._chunk_ids)
        return np.concatenate(
            [
                self._chunk_from(chunk_start)[
                    max(start - chunk_start, 0) : stop - chunk_start
                ]
                for chunk_start in chunk_starts
            ]
        )

    def _chunk_from(self, chunk_start: int) -> np.ndarray:
        if self._latest[0] != chunk_start:
            offsets = self._offsets[chunk_start // self._chunk_ids * self._planes :][
                : self._planes + 1
            ]
            compressed = np.frombuffer(
                self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
            )
            frames = np.split(compressed, offsets[1:-1] - offsets[0])
            planes = [
                np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                for frame in frames
            ]
            self._latest = (
                chunk_start,
                _from_planes(planes, self._plane_bits)[: self._chunk_ids],
            )
        return self._latest[1]


def _to_planes(token_ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    byte_planes = [(token_ids >> shift).astype(np.uint8) for shift in range(0, 32, 8)]
    if plane_bits == 8:
        return byte_planes
    return [
        np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)
    ]


def _from_planes(planes: list[np.ndarray], plane_bits: int) -> np.ndarray:
    token_ids = np.zeros(len(planes[0]) * 8 // plane_bits, _TOKEN_ID_DTYPE)
    for plane_index, plane in enumerate(planes):
        if plane.any():
            token_ids |= (plane if plane_bits == 8 else np.unpackbits(plane)).astype(
                _TOKEN_ID_DTYPE
            ) << (plane_index * plane_bits)
    return token_ids
