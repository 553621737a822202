"""Locate WARC records in parallel by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. It therefore only
lists the candidates in its split, each with the offset where its successor would start. The real records are
those reachable through these pointers from the start of the file. Pointer jumping finds them in a logarithmic
number of steps, using arrays within each split and joins across splits.
"""

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cataloom.session import register_pickle_by_value
from cataloom.sources.filesystem import resolve_path_on_executor
from cataloom.workspace import materialize

# The zlib ``wbits`` value that selects the gzip format.
GZIP = 31
_GZIP_MAGIC, _WARC_MAGIC = b"\x1f\x8b\x08", b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_READ_CHUNK_BYTES = 4 << 10
_BATCH_BYTES = 8 << 20

_SPLIT_SCHEMA = "file string, size bigint, split bigint"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


def read_raw_records(spark: SparkSession, folder: str, split_bytes: int) -> DataFrame:
    """Read each record's location, headers and payload. A null header marks the unreadable remainder of a file."""
    register_pickle_by_value()
    files = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    ).load(folder, "binaryFile")
    splits = files.where("length > 0").selectExpr(
        "path AS file",
        "length AS size",
        f"explode(sequence(0, (length - 1) DIV {split_bytes})) AS split",
    )
    n_splits, last_split = splits.selectExpr(
        "count(*)", "coalesce(max(split), 0)"
    ).first()
    candidates = splits.repartitionByRange(
        max(1, n_splits), "file", "split"
    ).mapInArrow(
        partial(_list_candidates, split_bytes),
        f"{_SPLIT_SCHEMA}, offsets array<bigint>, successors array<bigint>, exits array<bigint>",
    )
    candidates = materialize(
        candidates.selectExpr("*", "spark_partition_id() AS task"), "record-candidates"
    )
    entries = _find_entry_offsets(candidates, split_bytes, last_split).selectExpr(
        "*", f"entry DIV {split_bytes} AS split"
    )
    joined = (
        candidates.drop("exits")
        .join(entries, ["file", "split"])
        .repartitionById(max(1, n_splits), "task")
    )
    return joined.mapInArrow(
        partial(_read_chains, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_entry_offsets(
    candidates: DataFrame, split_bytes: int, max_hops: int
) -> DataFrame:
    """Find the ``entry`` offset where the record chain of each ``file`` enters a split, omitting splits it skips."""
    reachable = candidates.where("split = 0").selectExpr("file", "0L AS entry")
    jumps = candidates.selectExpr(
        "file", "inline(arrays_zip(offsets, exits)) AS (entry, target)"
    )
    jumps = jumps.where(f"target DIV {split_bytes} > entry DIV {split_bytes}")
    # Prune most candidates: an entry must be the start of the file or the target of a jump from an earlier split.
    jumps = jumps.join(
        reachable.union(jumps.select("file", "target").distinct()),
        ["file", "entry"],
        "left_semi",
    )
    for _ in range(max_hops.bit_length()):
        jumps = materialize(jumps, "jumps")
        new_entries = reachable.join(jumps, ["file", "entry"]).select("file", "target")
        reachable = materialize(reachable.union(new_entries), "entries")
        next_jumps = jumps.toDF("file", "target", "final")
        jumps = jumps.join(next_jumps, ["file", "target"]).selectExpr(
            "file", "entry", "final AS target"
        )
    return reachable


class _Split:
    """A file split buffered in memory. Records that extend past the buffer are read from the file."""

    def __init__(self, source: pa.NativeFile, row: dict, split_bytes: int):
        self.size = row["size"]
        self.start = row["split"] * split_bytes
        self.end = min(self.start + split_bytes, self.size)
        self._source = source
        self._is_gzip = row["file"].endswith(".gz")
        self._held = source.read_at(
            self.end - self.start + _READ_CHUNK_BYTES, self.start
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each well-formed record that starts in this split."""
        magic, find_end = (
            (_GZIP_MAGIC, self._end_of_member)
            if self._is_gzip
            else (_WARC_MAGIC, self._end_of_record)
        )
        for match in re.compile(re.escape(magic)).finditer(
            self._held, 0, self.end - self.start + len(magic) - 1
        ):
            if successor := find_end(self.start + match.start()):
                yield self.start + match.start(), successor

    def record(self, offset: int, successor: int) -> bytes:
        raw = self._read(offset, successor - offset)
        return zlib.decompress(raw, GZIP) if self._is_gzip else raw

    def _read(self, offset: int, n_bytes: int) -> bytes:
        if self.start <= offset and min(
            offset + n_bytes, self.size
        ) <= self.start + len(self._held):
            return self._held[offset - self.start : offset - self.start + n_bytes]
        return self._source.read_at(n_bytes, offset) if offset < self.size else b""

    def _pieces(self, offset: int) -> Iterator[bytes]:
        n_bytes = _READ_CHUNK_BYTES
        while chunk := self._read(offset, n_bytes):
            yield chunk
            offset = offset + len(chunk)
            n_bytes = min(2 * n_bytes, 16 * _READ_CHUNK_BYTES)

    def _follows_blank_line(self, offset: int) -> bool:
        return (
            offset >= len(_BLANK_LINE)
            and self._read(offset - len(_BLANK_LINE), len(_BLANK_LINE)) == _BLANK_LINE
        )

    def _end_of_record(self, offset: int) -> int | None:
        """Return the end offset of the uncompressed record at ``offset``, or None if it is malformed.

        A record must follow the blank line that ends the previous one, so header scans never pass the next candidate.
        """
        if offset and not self._follows_blank_line(offset):
            return None
        n_bytes = _parse_record_size(self._pieces(offset))
        return (
            offset + n_bytes
            if n_bytes and self._follows_blank_line(offset + n_bytes)
            else None
        )

    def _end_of_member(self, offset: int) -> int | None:
        """Return the gzip member's end offset if it has a valid checksum and exactly one record, otherwise None."""
        inflater, n_consumed, n_inflated = zlib.decompressobj(GZIP), 0, 0

        def inflate() -> Iterator[bytes]:
            nonlocal n_consumed, n_inflated
            for chunk in self._pieces(offset):
                inflated = inflater.decompress(chunk)
                n_consumed, n_inflated = n_consumed + len(chunk) - len(
                    inflater.unused_data
                ), n_inflated + len(inflated)
                yield inflated
                if inflater.eof:
                    return

        try:
            if n_bytes := _parse_record_size(chunks := inflate()):
                for _ in chunks:
                    pass
        except zlib.error:
            return None
        return offset + n_consumed if inflater.eof and n_inflated == n_bytes else None


def _parse_record_size(chunks: Iterator[bytes]) -> int | None:
    """Compute the record size from the WARC header at the start of ``chunks``. Return None without a valid header."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if not _VERSION_LINE.match(buffer):
            return None
        if (header_end := buffer.find(_BLANK_LINE)) >= 0:
            length_match = _CONTENT_LENGTH.search(buffer, 0, header_end + 2)
            return length_match and header_end + int(length_match[1]) + 2 * len(
                _BLANK_LINE
            )
    return None


def _opened(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[dict, _Split]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        fs, path = resolve_path_on_executor(row["file"])
        with fs.open_input_file(path) as source:
            yield row, _Split(source, row, split_bytes)


def _get_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor, or its own index if the successor is not a candidate."""
    indices = np.searchsorted(offsets, successors)
    return np.where(
        np.r_[offsets, -1][indices] == successors, indices, np.arange(len(offsets))
    )


def _list_candidates(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per split. ``exits`` holds the offset where each candidate's chain leaves the split or breaks."""
    for row, split in _opened(batches, split_bytes):
        offsets, successors = np.fromiter(split.candidates(), (np.int64, 2)).T
        pointers = _get_successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        arrays = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[pointers],
        }
        columns = {
            name: pa.array([values.tolist()], pa.list_(pa.int64()))
            for name, values in arrays.items()
        }
        yield pa.record_batch({name: [value] for name, value in row.items()} | columns)


def _read_chains(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records reachable from each split's verified entry offset."""
    for row, split in _opened(batches, split_bytes):
        offsets = np.array(row["offsets"], np.int64)
        successors = np.array(row["successors"], np.int64)
        pointers = _get_successor_indices(offsets, successors)
        is_reachable = offsets == row["entry"]
        for _ in range(len(offsets).bit_length()):
            is_reachable[pointers[is_reachable]] = True
            pointers = pointers[pointers]

        records, buffered_bytes, end = [], 0, row["entry"]
        for offset, end in zip(
            offsets[is_reachable].tolist(), successors[is_reachable].tolist()
        ):
            record = split.record(offset, end)
            records.append(
                {"file": row["file"], "offset": offset, "n_bytes": end - offset}
                | _parse_record(record)
            )
            if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        if end < split.end:
            records.append(
                {"file": row["file"], "offset": end, "n_bytes": split.size - end}
            )
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    header, _, payload = record[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    if not _HTTP_CONTENT_TYPE.search(header):
        return {"header": header.decode(errors="replace"), "payload": payload}
    http_header, _, payload = payload.partition(_BLANK_LINE)
    return {
        "header": header.decode(errors="replace"),
        "http_header": http_header.decode("latin-1"),
        "payload": payload,
    }
