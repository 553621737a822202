"""Read and write a corpus as a single stream of token ids, in ascending document id order and split into shards.

A Parquet ``index`` table alongside the shards lists each ``file``, its ``n_documents`` and ``n_ids``, and its
``start`` offset in the stream. The index is written last and acts as the manifest: unlisted files are ignored.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.llm.packed import is_run_start
from cataloom.llm.texts import slice_bytes, chunk_slices, utf8
from cataloom.llm.token_files.encoder import Encoder
from cataloom.llm.token_files.shard import ShardLayout, ShardReader, ShardWriter
from cataloom.operators.ordering import scan_ordered, sum_before
from cataloom.session import register_pickle_by_value
from cataloom.sources import filesystem
from cataloom.workspace import materialize

_TEXT_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    shard_text_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id`` if set, write the ids to a new folder and return its index.

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` file, and is only needed on the driver. Null text is treated as
    empty, and invalid UTF-8 is replaced with U+FFFD. Null ids sort first, ties are broken by text hash, and duplicate
    rows are preserved. Other columns are ignored, and empty input produces an empty index. A task holds 2 MB of text
    or one full document in memory at a time, along with its token ids.

    Texts are shuffled once, range-partitioned by id into shards of about ``shard_text_bytes``. A shard is renamed to
    its final path only when complete, so task retries are idempotent. Token ids are stored as byte planes, or as bit
    planes if ``plane_bits`` is 1.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1 or not 0 <= (end_id or 0) < 1 << 32:
        raise ValueError(
            "plane_bits must be 1 or 8, a chunk must not be empty, and end_id must fit 32 bits."
        )
    register_pickle_by_value()
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    filesystem.create_new_folder(spark, folder)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    n_bytes = texts.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + 16 * count(*)"
    ).first()[0]
    n_shards = max(
        spark.sparkContext.defaultParallelism, -(-n_bytes // shard_text_bytes)
    )
    # Include the text hash so that rows with duplicate or null ids can be spread across shards.
    sort_keys = "id", F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )

    write = partial(
        _write_shard,
        filesystem.qualify_path(spark, folder),
        tokenizer,
        end_id,
        chunk_ids,
        plane_bits,
    )
    id_type = texts.schema["id"].dataType.simpleString()
    shards = sorted_texts.select(
        "id", utf8(F.make_valid_utf8("text")).alias("text")
    ).mapInArrow(
        write,
        f"shard int, file string, first_id {id_type}, last_id {id_type}, n_documents bigint, n_ids bigint",
    )
    index = scan_ordered(
        materialize(shards, "shards"), [], ["shard"], start=sum_before("n_ids")
    )
    filesystem.writer(index).parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index table, which has one row per shard.

    Columns: ``shard``, ``file``, ``first_id``, ``last_id``, ``n_documents``, ``n_ids`` and ``start``.
    """
    if not filesystem.is_complete(spark, f"{folder}/index"):
        raise FileNotFoundError(f"{folder} holds no finished token files.")
    return spark.read.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or little-endian uint32 bytes if ``as_bytes`` is set. A corrupt shard fails the read.
    """
    register_pickle_by_value()
    index = read_index(spark, folder)
    id_type = index.schema["first_id"].dataType.simpleString()
    token_ids_type = "binary" if as_bytes else "array<bigint>"
    return index.repartitionById(max(index.count(), 1), "shard").mapInArrow(
        partial(_read_shards, filesystem.qualify_path(spark, folder), as_bytes),
        f"doc_id {id_type}, start bigint, n_tokens bigint, ids {token_ids_type}",
    )


@contextmanager
def open_shard(folder: str, name: str, n_ids: int) -> Iterator[ShardReader]:
    """Open a shard in the fully qualified ``folder`` and validate its token count against the index's ``n_ids``."""
    fs, path = filesystem.resolve_path_on_executor(folder)
    with fs.open_input_file(f"{path}/{name}") as file:
        if (shard := ShardReader(file)).n_ids != n_ids:
            raise ValueError(
                f"{name} has {shard.n_ids} ids, but the index says {n_ids}."
            )
        yield shard


def _write_shard(
    folder: str,
    tokenizer: Broadcast,
    end_id: int | None,
    chunk_ids: int,
    plane_bits: int,
    batches: Iterator,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    task, (fs, path), encoder = (
        TaskContext.get(),
        filesystem.resolve_path_on_executor(folder),
        Encoder(tokenizer.value),
    )
    name = f"shard-{task.partitionId():07}.tokens"
    temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
    first_id, batches = pa.concat_arrays([first_batch["id"][:1]]), chain(
        [first_batch], batches
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        shard = ShardWriter(
            stream,
            ShardLayout(
                chunk_ids, max(encoder.n_ids - 1, end_id or 1).bit_length(), plane_bits
            ),
        )
        for docs in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], _TEXT_BYTES_PER_BATCH)
        ):
            ids, n_tokens = encoder.encode(docs["text"].to_pylist())
            if end_id is not None:
                ids, n_tokens = (
                    np.insert(ids, np.cumsum(n_tokens), end_id),
                    n_tokens + 1,
                )
            shard.add(docs["id"], n_tokens, ids)
        shard.finish()
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch(
        {
            "shard": pa.array([task.partitionId()], pa.int32()),
            "file": [name],
            "first_id": first_id,
            "last_id": docs["id"][-1:],
            "n_documents": [shard.n_documents],
            "n_ids": [shard.n_ids],
        }
    )


def _read_shards(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (
        entry
        for batch in batches
        for entry in batch.select(["file", "n_ids", "start"]).to_pylist()
    ):
        with open_shard(folder, entry["file"], entry["n_ids"]) as shard:
            doc_ids, n_tokens = (
                column.combine_chunks() for column in shard.documents().columns
            )
            bounds = np.append(0, np.cumsum(n_tokens))
            for start, end in pairwise(
                [
                    *np.flatnonzero(is_run_start(bounds[:-1] // _IDS_PER_BATCH)),
                    len(doc_ids),
                ]
            ):
                ids, offsets = (
                    shard.read(bounds[start], bounds[end]),
                    bounds[start : end + 1] - bounds[start],
                )
                if as_bytes:
                    doc_tokens = slice_bytes(
                        ids.astype("<u4", copy=False), 4 * offsets
                    ).cast(pa.binary())
                else:
                    doc_tokens = pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.astype(np.int64)
                    )
                columns = [
                    doc_ids[start:end],
                    entry["start"] + bounds[start:end],
                    n_tokens[start:end],
                    doc_tokens,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
