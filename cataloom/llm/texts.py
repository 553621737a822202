"""Utilities for processing texts in size-bounded chunks on Python workers and splitting them into words."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cataloom.session import register_pickle_by_value

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 256 << 10
_SPACE = ord(" ")

# Takes UTF-8 texts and returns one column of values per output field.
TextProcessor = Callable[[list[bytes]], Sequence]


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split ``texts`` into balanced chunks, each at most ``chunk_bytes`` plus its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    if total_bytes := int(sizes.sum()):
        chunk_idx = (
            (np.cumsum(sizes) - sizes) * -(-total_bytes // chunk_bytes) // total_bytes
        )
        bounds = np.flatnonzero(np.diff(chunk_idx, prepend=-1, append=-1)).tolist()
        yield from (slice(start, end) for start, end in pairwise(bounds))


def map_texts(
    text: Column | str,
    schema_ddl: str,
    processor_factory: Callable[[], TextProcessor],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each text to a struct matching ``schema_ddl`` using an Arrow UDF.

    ``processor_factory`` is called once per task. Only the text column is sent from the JVM to Python.
    """
    register_pickle_by_value()
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = processor_factory()
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                columns = zip(
                    process(texts[chunk].to_pylist()), arrow_fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(process_batches, schema)(utf8(text))


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
ASCII_PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
ASCII_NON_LETTER_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)


def slice_bytes(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``content`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words:
    """Lowercased words from a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        self._bytes = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        self._in_word = self._bytes != _SPACE
        self._origins = np.flatnonzero(self._in_word[1:] > self._in_word[:-1])
        self._text_origins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        # Index of each text's first word, followed by the total word count.
        self.first = np.searchsorted(self._origins, self._text_origins)
        self.counts = np.diff(self.first)

    @cached_property
    def joined(self) -> bytes:
        """All words joined by single spaces, with a leading and a trailing space."""
        return self._bytes[
            np.r_[True, self._in_word[1:] | self._in_word[:-1]]
        ].tobytes()

    @cached_property
    def starts(self) -> np.ndarray:
        """Start offset of each word in ``joined``, followed by ``len(joined)`` as a sentinel."""
        return np.flatnonzero(np.frombuffer(self.joined, np.uint8) == _SPACE) + 1

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the vocabulary."""
        encoded = slice_bytes(self.joined, self.starts).dictionary_encode()
        return encoded.indices.to_numpy(), pc.binary_slice(encoded.dictionary, 0, -1)

    def byte_range(
        self, text_idx: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Return the start and end byte offsets of a word span in its original text."""
        start, last_start = (
            self._origins[[first_word, last_word]] - self._text_origins[text_idx]
        )
        return int(start), int(
            last_start + self.starts[last_word + 1] - self.starts[last_word] - 1
        )
