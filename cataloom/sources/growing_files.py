"""A streaming source that tails append-only files. Spark's built-in file source reads each file only once, in full.

A stream offset maps each file to its size. A micro-batch covers the bytes between two offsets, divided into splits at
arbitrary byte positions, and each split emits the lines whose line feeds it contains. Every line is therefore emitted
exactly once, in the batch that completes it, and planning a batch requires only a directory listing.
"""

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from cataloom.functions.sql import with_columns
from cataloom.session import register_pickle_by_value
from cataloom.sources import filesystem

_LINE_COLUMN_TYPES = {
    "file_path": "string",
    "split": "bigint",
    "place": "bigint",
    "end_byte": "bigint",
    "line": "binary",
}
_BLOCK_BYTES = 4 << 20
_STEP_BACK_BYTES = 16 << 10
_MIN_SPLIT_BYTES = 1 << 20


def stream_lines(
    spark: SparkSession, folder: str, split_bytes: int = 64 << 20
) -> DataFrame:
    """Stream each complete ``line`` of the UTF-8 files under ``folder``, replacing invalid bytes with U+FFFD.

    ``file_path`` is relative to the folder. ``start_byte`` and ``end_byte`` span the line, including its line feed.
    ``split`` is the start offset of the input split, and ``place`` is the zero-based line index within it. Line feed
    is the only delimiter, and a trailing partial line is deferred until it is complete. Files and folders whose names
    start with ``_`` or ``.`` are ignored.

    Files must be append-only, but may be deleted once they have been read. A truncated file fails the stream until it
    is restored or deleted.
    """
    register_pickle_by_value()
    spark.dataSource.register(_GrowingFilesDataSource)
    options = {
        "split_bytes": split_bytes,
        "n_cores": spark.sparkContext.defaultParallelism,
    }
    lines = spark.readStream.load(
        filesystem.qualify_path(spark, folder),
        _GrowingFilesDataSource.name(),
        **options,
    )
    return with_columns(
        lines,
        start_byte="end_byte - length(line) - 1",
        line="make_valid_utf8(string(line))",
    )


class _GrowingFilesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in _LINE_COLUMN_TYPES.items()
        )

    def streamReader(self, schema) -> "LineReader":
        return LineReader(
            self.options["path"],
            int(self.options["split_bytes"]),
            int(self.options["n_cores"]),
        )


class LineReader(DataSourceStreamReader):
    """Plans and reads the micro-batches for ``stream_lines``."""

    def __init__(self, folder: str, split_bytes: int, n_cores: int = 1):
        self._folder = folder
        self._split_bytes = split_bytes
        self._n_cores = n_cores

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        fs, root = filesystem.resolve_path_on_executor(self._folder)
        entries = fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
        sizes = sorted(
            (entry.path.removeprefix(root).lstrip("/"), entry.size)
            for entry in entries
            if entry.is_file
        )
        return {
            name: size
            for name, size in sizes
            if "/_" not in f"/{name}" and "/." not in f"/{name}"
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Divide the new bytes into evenly sized partitions, splitting large files and packing small ones together."""
        n_bytes = sum(max(size - start.get(name, 0), 0) for name, size in end.items())
        partition_bytes = min(
            self._split_bytes, max(-(-n_bytes // self._n_cores), _MIN_SPLIT_BYTES)
        )
        partition_splits = [[]]
        free_bytes = partition_bytes
        for name, size in end.items():
            if (position := start.get(name, 0)) > size:
                # Add an empty split so that a task checks whether the file is still truncated.
                partition_splits[-1].append((name, position, position))
            while position < size:
                if not free_bytes:
                    partition_splits.append([])
                    free_bytes = partition_bytes
                length = min(free_bytes, size - position)
                partition_splits[-1].append((name, position, position + length))
                position = position + length
                free_bytes = free_bytes - length
        return [InputPartition(splits) for splits in partition_splits]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem.resolve_path_on_executor(self._folder)
        for name, start, end in partition.value:
            if start == end and not fs.get_file_info(f"{root}/{name}").is_file:
                continue
            with fs.open_input_file(f"{root}/{name}") as file:
                if file.size() < end:
                    raise ValueError(
                        f"{name} had {end} bytes and has only {file.size()} now. Restore or remove it."
                    )
                n_lines = 0
                for end_offsets, lines in _read_complete_lines(file, start, end):
                    metadata = (
                        pa.repeat(name, len(lines)),
                        np.full(len(lines), start),
                        n_lines + np.arange(len(lines)),
                    )
                    yield pa.record_batch(
                        [*metadata, end_offsets, lines], names=list(_LINE_COLUMN_TYPES)
                    )
                    n_lines += len(lines)


def _read_complete_lines(
    file: BinaryIO, start: int, end: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(end_offsets, lines)`` per block for the lines whose line feeds fall in ``[start, end)``."""
    for position in range(start, end, _BLOCK_BYTES):
        file.seek(position)
        block = file.read(min(_BLOCK_BYTES, end - position))
        ends = np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n")) + 1
        if len(ends):
            prefix = _read_partial_line(file, position)
            buffers = (
                None,
                pa.py_buffer(np.append(0, len(prefix) + ends).astype(np.int32)),
                pa.py_buffer(prefix + block),
            )
            yield position + ends, pc.binary_slice(
                pa.Array.from_buffers(pa.binary(), len(ends), buffers), 0, -1
            )


def _read_partial_line(file: BinaryIO, position: int) -> bytes:
    """Scan backwards and return the bytes between the previous line feed and ``position``."""
    chunks, line_feed = [], b""
    while position and not line_feed:
        length = min(position, _STEP_BACK_BYTES)
        position = file.seek(position - length)
        _, line_feed, chunk = file.read(length).rpartition(b"\n")
        chunks.append(chunk)
    return b"".join(reversed(chunks))
