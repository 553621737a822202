"""Exact token counting, with large documents distributed across tasks as overlapping chunks.

Adjacent chunks are spliced at the end of a unit that appears in both at the same offsets, well inside their
overlap (the ``seam``). A shared boundary alone does not guarantee an exact count, but a shared unit does:

- For a SentencePiece BPE model, the unit is a token. A token sequence is the encoding of its text if and only
  if every adjacent pair is the encoding of its own text (Berglund and van der Merwe, 2023). After splicing at
  a shared token, every adjacent pair comes from the encoding of a single chunk.
- For a ``tokenizers`` file, the unit is a pre-tokenizer word. Words are encoded independently, and
  pre-tokenization resumes at the end of each word with no lookbehind.

If any seam has no shared unit, the document is split again with a larger overlap.
"""

from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import aliased_columns
from cataloom.llm.packed import is_run_start
from cataloom.llm.texts import map_texts, utf8
from cataloom.workspace import materialize

# Ignore units this close to a chunk boundary, where a special token may be split or a prefix space added.
_MARGIN = 16
_GROWTH_FACTOR = 4
_BYTES_PER_TASK = 8 << 20


class _SentencePieceAdapter:
    margin = _MARGIN

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Only unigram models support n-best encoding. Their segmentation depends on the whole text,
        # so chunks cannot be spliced safely.
        with suppress(RuntimeError):
            if self._processor.nbest_encode_as_ids("a", 2):
                raise ValueError(
                    "A SentencePiece model must be of the BPE kind, not a unigram model."
                )

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]

    def encode(self, text: str) -> tuple[list[tuple[int, int]], range]:
        """Return each token's offsets and unit id. Every token is its own unit."""
        offsets = self._processor.encode_as_offset_mapping(text)["offsets"]
        return offsets, range(len(offsets))


class _HuggingFaceAdapter:
    def __init__(self, model: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = _MARGIN + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, texts: list[str]) -> list[int]:
        return [
            len(self._tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]

    def encode(self, text: str) -> tuple[list[tuple[int, int]], list[int]]:
        """Return each token's offsets and unit id. The units are pre-tokenizer words."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return encoding.offsets, encoding.word_ids


_ENCODERS = {".model": _SentencePieceAdapter, ".json": _HuggingFaceAdapter}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return each row's id, UTF-8 size (``n_bytes``) and exact token count for the full text (``n_tokens``).

    ``tokenizer_file`` is a SentencePiece BPE ``.model`` or a ``tokenizers`` ``.json`` file, and is only needed on the
    driver. No BOS/EOS tokens, truncation or padding are applied. Null text is treated as empty.
    ``n_chunks`` is the number of chunks the text was encoded in, which does not affect the counts. Ids are passed
    through and may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _ENCODERS or min(chunk_chars, overlap_chars) < 1:
        raise ValueError(
            f"The tokenizer must be one of {list(_ENCODERS)}, and chunks and overlaps not empty."
        )
    open_encoder = partial(_ENCODERS[path.suffix], path.read_bytes())
    # Validate the tokenizer on the driver to fail fast, before any task starts.
    open_encoder()

    def create_counter():
        encoder = open_encoder()
        return lambda texts: [
            encoder.count([text.decode(errors="replace") for text in texts])
        ]

    n_bytes = F.length(utf8(text_column)).cast("bigint").alias("n_bytes")
    texts = docs.select(
        F.col(id_column).alias("id"), n_bytes, F.col(text_column).alias("text")
    )
    is_large = F.col("n_bytes") > chunk_chars + overlap_chars
    n_tokens = map_texts("text", "n bigint", create_counter)["n"].alias("n_tokens")
    results = [
        texts.filter(~is_large).select(
            "id", "n_bytes", n_tokens, F.lit(1).alias("n_chunks")
        )
    ]

    large_docs = materialize(
        texts.filter(is_large).withColumn("row", F.monotonically_increasing_id()),
        "huge-texts",
    )
    while remaining_bytes := large_docs.agg(F.sum("n_bytes")).first()[0]:
        n_tasks = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            remaining_bytes // _BYTES_PER_TASK,
        )
        counts = _count_in_chunks(
            large_docs,
            open_encoder,
            max(chunk_chars, overlap_chars),
            overlap_chars,
            n_tasks,
        )
        counts = materialize(counts, "spliced")
        results.append(large_docs.join(counts, "row").select(*results[0].columns))
        large_docs = large_docs.join(counts, "row", "left_anti")
        overlap_chars = overlap_chars * _GROWTH_FACTOR
    return reduce(DataFrame.union, results).withColumnRenamed("id", id_column)


def _count_in_chunks(
    large_docs: DataFrame, open_encoder, stride: int, overlap: int, n_tasks: int
) -> DataFrame:
    """Return ``n_tokens`` and ``n_chunks`` per ``row``, omitting rows whose chunks cannot all be spliced."""
    chunks = large_docs.select("row", utf8("text").alias("text")).mapInArrow(
        partial(_split_into_chunks, stride, overlap),
        "row bigint, n_chunks bigint, chunk bigint, text string",
    )
    units = chunks.repartition(n_tasks, "row", "chunk").mapInArrow(
        partial(_encode_chunks, open_encoder, stride, overlap),
        "row bigint, n_chunks bigint, seam bigint, start bigint, end bigint, tokens bigint",
    )
    return (
        units.groupBy("row", "n_chunks", "seam", "start", "end")
        .agg(*aliased_columns(n_sides="count(*)", tokens="sum(tokens)"))
        .filter("n_sides = 2 OR seam = n_chunks")
        .groupBy("row", "n_chunks", "seam")
        .agg(*aliased_columns(tokens="min_by(tokens, end)"))
        .groupBy("row", "n_chunks")
        .agg(*aliased_columns(n_seams="count(*)", n_tokens="sum(tokens)"))
        .filter("n_seams = n_chunks")
        .selectExpr("row", "n_tokens", "int(n_chunks) AS n_chunks")
    )


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_id, raw_text in zip(batch["row"].to_pylist(), batch["text"]):
            text = raw_text.as_py().decode(errors="replace")
            chunks = [
                text[start : start + stride + overlap]
                for start in range(0, max(1, len(text) - overlap), stride)
            ]
            yield pa.RecordBatch.from_pylist(
                [
                    {"row": row_id, "n_chunks": len(chunks), "chunk": i, "text": chunk}
                    for i, chunk in enumerate(chunks)
                ]
            )


def _encode_chunks(
    open_encoder, stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each chunk and yield the units that are candidate splice points.

    Seam n precedes chunk n, and the final seam is the end of the text. ``tokens`` is the chunk's cumulative
    token count through the unit: positive at the trailing seam and negative at the leading seam, so summing
    over one unit per seam gives the document's token count.
    """
    encoder = open_encoder()
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        offsets, unit_ids = encoder.encode(chunk["text"])
        offsets = np.array(offsets, np.int64).reshape(-1, 2)
        bounds = np.r_[np.flatnonzero(is_run_start(np.array(unit_ids))), len(offsets)]
        starts, ends, cumulative_tokens = (
            offsets[bounds[:-1], 0],
            offsets[bounds[1:] - 1, 1],
            bounds[1:],
        )
        # One character may produce several units with the same offsets. Only the last is a valid splice point.
        is_complete = (starts < ends) & (
            ends <= np.r_[starts[1:], len(chunk["text"])][: len(ends)]
        )

        def get_splice_points(seam: int, origin: int, sign: int) -> np.ndarray:
            is_valid = (
                is_complete
                & (starts >= origin + encoder.margin)
                & (ends <= origin + overlap - encoder.margin)
            )
            units = np.c_[
                np.full(len(starts), seam),
                starts - origin,
                ends - origin,
                sign * cumulative_tokens,
            ]
            return units[is_valid]

        index = chunk["chunk"]
        n_chunks = chunk["n_chunks"]
        trailing = (
            get_splice_points(index + 1, stride, 1)
            if index + 1 < n_chunks
            else [[n_chunks, 0, 0, len(offsets)]]
        )
        units = np.vstack(
            [get_splice_points(index, 0, -1), trailing] if index else [trailing]
        )
        columns = [
            pa.repeat(chunk["row"], len(units)),
            pa.repeat(n_chunks, len(units)),
            *units.T,
        ]
        yield pa.record_batch(
            columns, names=["row", "n_chunks", "seam", "start", "end", "tokens"]
        )
