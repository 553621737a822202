"""HTML extraction in Spark tasks, implemented as a shuffle-free map over Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cataloom.functions.extractors import Extractor
from cataloom.functions.html_page import Page, PageParseCache
from cataloom.functions.sql import comma_join
from cataloom.session import register_pickle_by_value, limit_arrow_batch_size

# Parsed pages and their fields use many times the memory of the raw HTML, so limit how much is parsed at once.
_CHUNK_BYTES = 1 << 20


def read_markup(
    pages: DataFrame,
    extractors: Sequence[Extractor],
    thin: Callable[[pa.RecordBatch], Iterable[int]] | None = None,
) -> DataFrame:
    """Replace the ``html`` column with one column per extractor.

    Each batch is streamed in chunks of about 1 MB of HTML, with no state retained between chunks. Each distinct body
    is parsed once per chunk and shared across rows and extractors. A body does not leave the JVM if no extractor
    applies. ``thin`` is an optional filter that returns the indices of the rows to keep from each batch.

    The Arrow batch size is also capped, because a worker holds one batch while receiving the next. Otherwise its
    memory usage would grow with the number of consecutive large pages in a file.
    """
    register_pickle_by_value()
    limit_arrow_batch_size(pages.sparkSession)
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    passthrough_names = [field.name for field in passthrough_fields]
    extracted_schema = StructType.fromDDL(
        comma_join(f"{extractor.column} {extractor.type}" for extractor in extractors)
    )
    arrow_types = [to_arrow_type(field.dataType) for field in extracted_schema]

    def extract_page(
        parse_cache: PageParseCache, body: bytes | None, applies: tuple[bool, ...]
    ) -> list:
        if body is None:
            return [None] * len(extractors)
        page = Page(body.decode("utf-8", "replace"), parse_cache)
        return [
            extractor.read(page) if is_applicable else None
            for extractor, is_applicable in zip(extractors, applies)
        ]

    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        cached_extract = cache(partial(extract_page, PageParseCache()))
        applies = (
            chunk["applies"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(chunk), len(extractors))
        )
        rows = list(
            map(cached_extract, chunk["body"].to_pylist(), map(tuple, applies.tolist()))
        )
        result = chunk.select(passthrough_names)
        for index, (name, arrow_type) in enumerate(
            zip(extracted_schema.names, arrow_types)
        ):
            result = result.append_column(
                name, pa.array([row[index] for row in rows], arrow_type)
            )
        return result

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                process_chunk,
                _portions(batch, thin(batch) if thin else range(len(batch))),
            )

    return (
        pages.selectExpr(
            "*",
            f"array({comma_join(extractor.applies for extractor in extractors)}) AS applies",
        )
        .selectExpr(
            *passthrough_names,
            "applies",
            "if(array_contains(applies, true), binary(html), NULL) AS body",
        )
        .mapInArrow(
            process_batches, StructType([*passthrough_fields, *extracted_schema])
        )
    )


def _portions(batch: pa.RecordBatch, rows: Iterable[int]) -> Iterator[pa.RecordBatch]:
    """Yield the selected ``rows`` in chunks. A chunk ends once it reaches ``_CHUNK_BYTES``; pages are never split."""
    body_sizes = pc.binary_length(batch["body"]).to_pylist()
    chunk_indices = []
    n_bytes = 0
    for row_index in rows:
        chunk_indices.append(row_index)
        n_bytes += body_sizes[row_index] or 0
        if n_bytes >= _CHUNK_BYTES:
            yield batch.take(chunk_indices)
            chunk_indices, n_bytes = [], 0
    if chunk_indices:
        yield batch.take(chunk_indices)
