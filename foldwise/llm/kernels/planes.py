"""Random-access file format for token ids, compressed by byte plane or bit plane.

The ids are split into fixed-size chunks. Each chunk is transposed into planes, each holding the same byte or bit of
every id, and each plane is stored as one zstandard frame with a checksum. The high-order planes of token ids are nearly
constant and compress to almost nothing. All integers are little-endian::

    frames       chunk 0 plane 0, chunk 0 plane 1, ..., chunk 1 plane 0, ...; least significant plane first
    chunk index  uint64 file offset of each frame, followed by the end offset of the last frame
    trailer      uint64 id count, uint32 ids per chunk, uint8 bits per plane (1 or 8), 8-byte magic 'IDPLANE1'
"""

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from foldwise.llm.kernels.tokens import ID_TYPE

MAGIC = b"IDPLANE1"
_TRAILER = struct.Struct("<QIB8s")
_OFFSET_TYPE = np.dtype("<u8")


@dataclass(frozen=True)
class PlaneLayout:
    """Chunking and compression settings.

    ``plane_bits`` is 8 for byte planes and 1 for bit planes. ``level`` is the zstandard compression level and only
    affects writing.
    """

    chunk_ids: int = 2**16
    plane_bits: int = 8
    level: int = 1

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError("planes have 1 or 8 bits, and chunks at least one id")

    @property
    def planes(self) -> int:
        return 8 * ID_TYPE.itemsize // self.plane_bits

    def split(self, ids: np.ndarray) -> np.ndarray:
        """Transpose ``ids`` into one row of bytes per plane."""
        planes = (
            np.ascontiguousarray(ids, ID_TYPE).view(np.uint8).reshape(len(ids), -1).T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"),
                axis=1,
                bitorder="little",
            )
        return np.ascontiguousarray(planes)

    def join(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reassemble ``count`` ids from their planes. This is the inverse of ``split``."""
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(planes, axis=1).view(ID_TYPE).ravel()


class PlaneWriter:
    """Appends ids to a stream, buffering any partial chunk. Call ``finish`` to flush it and finalize the file."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self.stream = stream
        self.layout = layout
        self.count = 0
        self._compressor = zstandard.ZstdCompressor(
            level=layout.level, write_checksum=True
        )
        self._offsets = [0]
        self._waiting = np.empty(0, ID_TYPE)

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        buffered = np.concatenate([self._waiting, ids])
        chunk_size = self.layout.chunk_ids
        flush_end = len(buffered) - len(buffered) % chunk_size
        for start in range(0, flush_end, chunk_size):
            self._write_chunk(buffered[start : start + chunk_size])
        self._waiting = buffered[flush_end:].copy()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self.stream.write(np.array(self._offsets, _OFFSET_TYPE).tobytes())
        self.stream.write(
            _TRAILER.pack(
                self.count, self.layout.chunk_ids, self.layout.plane_bits, MAGIC
            )
        )

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in self.layout.split(ids):
            frame = self._compressor.compress(plane)
            self.stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads ranges of ids, decompressing only the overlapping chunks and caching the most recent one."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER.size
        if (
            trailer_offset < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("not a complete file of id planes")
        self.count, chunk_size, plane_bits, _ = _TRAILER.unpack(
            file.read_at(_TRAILER.size, trailer_offset)
        )
        self.file = file
        self.layout = PlaneLayout(chunk_size, plane_bits)
        index_bytes = (
            -(-self.count // chunk_size) * self.layout.planes + 1
        ) * _OFFSET_TYPE.itemsize
        self._offsets = np.frombuffer(
            file.read_at(index_bytes, trailer_offset - index_bytes), _OFFSET_TYPE
        ).tolist()
        self._number, self._ids = None, None

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"ids {start} to {start + count} lie outside a file of {self.count}"
            )
        chunk_size = self.layout.chunk_ids
        end = start + count
        chunk_starts = range(start - start % chunk_size, end, chunk_size)
        parts = [
            self._chunk(base // chunk_size)[max(start - base, 0) : end - base]
            for base in chunk_starts
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *parts])

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if chunk_index != self._number:
            chunk_size = self.layout.chunk_ids
            first_frame = chunk_index * self.layout.planes
            offsets = self._offsets[first_frame : first_frame + self.layout.planes + 1]
            data = self.file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                data[start - offsets[0] : end - offsets[0]]
                for start, end in pairwise(offsets)
            )
            planes = np.array(
                [
                    np.frombuffer(zstandard.decompress(frame), np.uint8)
                    for frame in frames
                ]
            )
            self._number, self._ids = chunk_index, self.layout.join(
                planes, min(chunk_size, self.count - chunk_index * chunk_size)
            )
        return self._ids
