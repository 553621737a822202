"""Shard file format for token ids, with support for random-access range reads.

The ids are split into fixed-size chunks. Each chunk is transposed into byte or bit planes, least significant first,
and each plane is stored as a Zstandard frame with a checksum. Frequent tokens have small ids, so the high-order
planes account for most of the compression. All integers are little-endian.

    planes       the planes of chunk 0, then those of chunk 1, ...
    chunk index  the start offset of every plane and the end offset of the last, as unsigned 64-bit integers
    documents    an Arrow stream with each document's ``id`` and ``n_tokens``, in token stream order
    footer       see ``_FOOTER``
"""

import os
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"TOKPLANE"
# Token count, chunk index offset, documents offset, ``ShardLayout`` fields and magic bytes.
_FOOTER = "<QQQIBB8s"


class ShardLayout(NamedTuple):
    """Shard encoding parameters: ids per chunk, bits per id and bits per plane (1 or 8)."""

    chunk_ids: int
    id_bits: int
    plane_bits: int

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> Iterator[bytes]:
        for shift in self.shifts:
            plane = (ids >> shift).astype(np.uint8)
            yield (
                plane
                if self.plane_bits == 8
                else np.packbits(plane & 1, bitorder="little")
            ).tobytes()

    def from_planes(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        ids = np.zeros(n_ids, np.uint32)
        for shift, content in zip(self.shifts, planes, strict=True):
            plane = np.frombuffer(content, np.uint8)
            plane = (
                plane
                if self.plane_bits == 8
                else np.unpackbits(plane, count=n_ids, bitorder="little")
            )
            ids |= plane.astype(np.uint32) << shift
        return ids


class ShardWriter:
    """Writes documents to a stream incrementally, buffering less than one chunk of token ids."""

    def __init__(self, stream: BinaryIO, layout: ShardLayout, level: int = 1):
        self._stream, self._layout = stream, layout
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._waiting = np.zeros(0, np.uint32)
        self._offsets = [0]
        self._documents = []
        self.n_documents = self.n_ids = 0

    def add(self, doc_ids: pa.Array, n_tokens: np.ndarray, ids: np.ndarray) -> None:
        """Append documents. ``ids`` holds their token ids, concatenated in document order."""
        # Copy the document ids, since a slice would keep its entire source batch in memory.
        self._documents.append(
            pa.record_batch({"id": pa.concat_arrays([doc_ids]), "n_tokens": n_tokens})
        )
        self.n_documents, self.n_ids = self.n_documents + len(
            doc_ids
        ), self.n_ids + len(ids)
        ids = np.append(self._waiting, ids)
        chunk_size = self._layout.chunk_ids
        *chunks, self._waiting = np.split(
            ids, range(chunk_size, len(ids) + 1, chunk_size)
        )
        for chunk in chunks:
            self._write_chunk(chunk)

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk(self._waiting)
        index = np.array(self._offsets, "<u8").tobytes()
        documents = pa.BufferOutputStream()
        table = pa.Table.from_batches(self._documents).combine_chunks()
        with pa.ipc.new_stream(
            documents, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(table)
        index_offset = self._offsets[-1]
        footer = struct.pack(
            _FOOTER,
            self.n_ids,
            index_offset,
            index_offset + len(index),
            *self._layout,
            _MAGIC,
        )
        self._stream.write(index + documents.getvalue().to_pybytes() + footer)

    def _write_chunk(self, ids: np.ndarray) -> None:
        for frame in map(self._compress, self._layout.to_planes(ids)):
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class ShardReader:
    """Reads a shard from a seekable file. It does not depend on Spark, so training data loaders can use it too."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file_size = file.seek(0, os.SEEK_END)
        self._footer_at = file_size - struct.calcsize(_FOOTER)
        footer = (
            self._bytes(self._footer_at, file_size) if self._footer_at >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("This is no token shard, or it is cut off.")
        self.n_ids, index_offset, self._documents_at, *layout, _ = struct.unpack(
            _FOOTER, footer
        )
        self.layout = ShardLayout(*layout)
        self._offsets = np.frombuffer(
            self._bytes(index_offset, self._documents_at), "<u8"
        ).tolist()

    def documents(self) -> pa.Table:
        """Return each document's ``id`` and ``n_tokens``."""
        return pa.ipc.open_stream(
            self._bytes(self._documents_at, self._footer_at)
        ).read_all()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the shard-relative range ``[start, end)``, fetching only the required chunks."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"The shard has {self.n_ids} ids, so none from {start} to {end}."
            )
        chunk_size = self.layout.chunk_ids
        n_planes = len(self.layout.shifts)
        chunk_range = range(start // chunk_size, -(-end // chunk_size))
        offsets = self._offsets[
            chunk_range.start * n_planes : chunk_range.stop * n_planes + 1
        ]
        frames = memoryview(self._bytes(offsets[0], offsets[-1]))
        planes = (
            zstandard.decompress(frames[a - offsets[0] : b - offsets[0]])
            for a, b in zip(offsets, offsets[1:])
        )
        chunks = [
            self.layout.from_planes(
                [next(planes) for _ in range(n_planes)],
                min(chunk_size, self.n_ids - i * chunk_size),
            )
            for i in chunk_range
        ]
        return np.concatenate([np.zeros(0, np.uint32), *chunks])[start % chunk_size :][
            : end - start
        ]

    def _bytes(self, start: int, end: int) -> bytes:
        self._file.seek(start)
        return self._file.read(end - start)
