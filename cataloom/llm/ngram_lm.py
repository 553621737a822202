"""Stupid-backoff language-model scores (Brants et al., EMNLP 2007) as a relational plan.

1. Texts are encoded as blocks of word ids and materialized once.
2. Each block is exploded into n-grams, which are pre-aggregated within the block and hash-partitioned.
3. Each partition sums those counts into its shard of the count table and joins the n-grams to it.
4. The joined counts are shuffled back to their blocks, where words are scored with backoff and summed per document.

The relations are packed (see ``packed``). Regardless of its frequency, an n-gram is emitted once per block and
once per intermediate partition. N-grams are identified by 64-bit hashes and are never pruned. The count table
can be saved to score other texts without the corpus.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import compress, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cataloom.llm import packed
from cataloom.llm.texts import ASCII_PUNCTUATION_TRANSLATION, Words, chunk_slices, utf8
from cataloom.session import register_pickle_by_value
from cataloom.sources import filesystem
from cataloom.workspace import materialize_with_metrics

# A materialized block's id stores its per-task sequence number in this many low bits, and the task index above them.
_SERIAL_BITS = 33
_NGRAMS_SCHEMA = f"{packed.SCHEMA}, block bigint, scored boolean"
_COUNTS_SCHEMA = "block bigint, partition int, counts binary"
# Each block emits a row per partition, so use a few large partitions. Each n-gram takes about 20 bytes of memory.
_NGRAMS_PER_PARTITION = 16_000_000
_BLOCK_BYTES = 12 << 20
# Keeps roughly 500 or more n-grams in each row a block emits. One hop then handles 2e10 words, and two handle 9e13.
_FAN_OUT = 4096
_SETTINGS_FILE = "_settings.json"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | str | None = None,
    order: int = 3,
    backoff: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = _BLOCK_BYTES,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Return the id, ``n_words``, ``n_backed_off``, ``log10_score`` and ``perplexity`` for each row of ``docs``.

    Texts are tokenized on ASCII punctuation and whitespace, with A-Z lower-cased. A word's score is
    count(context and word) / count(context), where the context is up to ``order - 1`` preceding words of the same text.
    If that n-gram is unseen, the score is ``backoff`` times the score with one less word of context.
    An out-of-vocabulary word gets a count of ``backoff``. ``log10_score`` is the sum of the words' log scores.

    Counts cover all of ``corpus``, which is either a DataFrame of texts or a folder written by ``save_counts``.
    Without a corpus, scoring is leave-one-out over ``docs``: a row's own n-grams are excluded, but those of its
    duplicates still count. A null text or one without words has score 0 and null perplexity. Ids are passed through
    and may be null or duplicated. Other columns are ignored, and empty input returns no rows. All words of a text
    are held in memory at once, taking about 25 times its size.

    ``block_bytes`` and ``fan_out`` tune the shuffles and do not affect the scores.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1.")
    register_pickle_by_value()
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()

    inputs = [(docs.select(id_column, text_column), corpus is None, True)]
    if isinstance(corpus, DataFrame):
        inputs.append(
            (corpus.select(F.lit(None).cast(id_type), text_column), True, False)
        )
    blocks, n_blocks, n_words, n_counted = _materialize_blocks(inputs, block_bytes)

    saved_counts = None
    if isinstance(corpus, str):
        settings = json.loads(
            filesystem.read_text_file(spark, f"{corpus}/{_SETTINGS_FILE}")
        )
        if order > settings["order"]:
            raise ValueError(
                f"The saved counts go only up to order {settings['order']}."
            )
        saved_counts, n_counted = (
            spark.read.schema(packed.SCHEMA).parquet(corpus),
            settings["n_words"],
        )
        n_words += n_counted * settings["order"] // order
    hops = packed.plan_shuffle_hops(
        spark, order * n_words, fan_out, _NGRAMS_PER_PARTITION
    )
    ngrams = blocks.drop("ids").mapInArrow(
        partial(_explode_ngrams, order, hops[0]), _NGRAMS_SCHEMA
    )
    counts = _corpus_counts(ngrams, hops, saved_counts)

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _aggregate_document_scores(
            block, block_counts, order, backoff, n_counted
        )

    n_tasks = min(max(1, 2 * n_blocks), packed.max_task_count(spark, fan_out))
    blocks_to_score, counts = (
        _group_by_block(rows, n_tasks) for rows in (blocks.filter("scored"), counts)
    )
    schema = f"id {id_type}, n_words bigint, n_backed_off bigint, log10_score double"
    scores = blocks_to_score.cogroup(counts).applyInArrow(score_block, schema)
    perplexity = F.expr("pow(10, -log10_score / nullif(n_words, 0))")
    return scores.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_column
    )


def save_counts(
    corpus: DataFrame,
    folder: str,
    order: int = 3,
    text_column: str = "text",
    fan_out: int = _FAN_OUT,
) -> None:
    """Write the count table of all n-grams of ``corpus`` up to ``order`` to a new folder, for ``score_documents``."""
    if order < 1:
        raise ValueError("order must be at least 1.")
    register_pickle_by_value()
    spark = corpus.sparkSession
    blocks, _, n_words, _ = _materialize_blocks(
        [(corpus.select(F.lit(0), text_column), True, False)], _BLOCK_BYTES
    )
    hops = packed.plan_shuffle_hops(
        spark, order * n_words, fan_out, _NGRAMS_PER_PARTITION
    )
    ngrams = blocks.drop("ids").mapInArrow(
        partial(_explode_ngrams, order, hops[0]), _NGRAMS_SCHEMA
    )
    for hop, next_hop in zip(hops, [*hops[1:], hops[-1]]):
        ngrams = _aggregate_counts(packed.group_by_partition(ngrams, hop), next_hop)
    ngrams.drop("block", "scored").write.parquet(folder)
    filesystem.write_text_atomically(
        spark,
        f"{folder}/{_SETTINGS_FILE}",
        json.dumps({"order": order, "n_words": n_words}),
    )


def _materialize_blocks(
    inputs: list[tuple[DataFrame, bool, bool]], block_bytes: int
) -> tuple[DataFrame, int, int, int]:
    """Encode and materialize ``inputs``, each a DataFrame of id and text with its ``counted`` and ``scored`` flags.

    Returns the blocks, the block count, the total word count and the word count of the ``counted`` inputs.
    """

    def encode(rows: DataFrame, counted: bool, scored: bool) -> DataFrame:
        schema = f"ids array<{rows.dtypes[0][1]}>, lengths binary, vocabulary binary, words binary, n_words bigint"
        rows = rows.toDF("id", "text").withColumn("text", utf8("text"))
        blocks = rows.mapInArrow(partial(_encode_blocks, block_bytes), schema)
        return blocks.withColumns({"counted": F.lit(counted), "scored": F.lit(scored)})

    blocks, metrics = materialize_with_metrics(
        reduce(DataFrame.union, starmap(encode, inputs)).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        "word-blocks",
        n_makers=f"coalesce(shiftright(max(block), {_SERIAL_BITS}) + 1, 0)",
        n_words="coalesce(sum(n_words), 0)",
        n_counted="coalesce(sum(if(counted, n_words, 0)), 0)",
    )
    # Renumber the blocks by interleaving them across tasks, so that the ids have few gaps.
    block_id = f"pmod(block, {1 << _SERIAL_BITS}) * {metrics['n_makers']} + shiftright(block, {_SERIAL_BITS})"
    return (
        blocks.withColumn("block", F.expr(block_id)),
        metrics["n_rows"],
        metrics["n_words"],
        metrics["n_counted"],
    )


def _corpus_counts(
    ngrams: DataFrame, hops: list[packed.ShuffleHop], saved_counts: DataFrame | None
) -> DataFrame:
    """Look up the corpus-wide counts for each scored row of ``ngrams``, preserving its n-gram order.

    Each intermediate partition aggregates its input, requests the totals from the next hop as a block would, and
    propagates them back. The ``saved_counts`` table, if given, is unioned in at the last hop.
    """
    hop, *remaining_hops = hops
    if saved_counts is not None and not remaining_hops:
        ngrams = ngrams.union(
            saved_counts.mapInArrow(
                partial(_partition_saved_counts, hop), _NGRAMS_SCHEMA
            )
        )
    grouped = packed.group_by_partition(ngrams, hop)

    def lookup_totals(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        return table.joined(table.counts)

    def propagate_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _CountTable(rows).joined(
            _unpack_runs(totals.sort_by("source")["counts"])
        )

    if not remaining_hops:
        return grouped.applyInArrow(lookup_totals, _COUNTS_SCHEMA)
    totals = _corpus_counts(
        _aggregate_counts(grouped, remaining_hops[0]), remaining_hops, saved_counts
    )
    totals = totals.selectExpr(
        "int(block) AS partition", "partition AS source", "counts"
    )
    return grouped.cogroup(packed.group_by_partition(totals, hop)).applyInArrow(
        propagate_totals, _COUNTS_SCHEMA
    )


def _aggregate_counts(grouped: GroupedData, hop: packed.ShuffleHop) -> DataFrame:
    """Sum the n-gram counts within each partition and split the result into packed rows for ``hop``."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        return pa.table(
            _ngram_rows(
                table.hashes,
                table.counts,
                hop,
                rows["partition"][0].as_py(),
                scored=True,
            )
        )

    return grouped.applyInArrow(sum_counts, _NGRAMS_SCHEMA)


def _group_by_block(rows: DataFrame, n_tasks: int) -> GroupedData:
    """Group by block, assigning blocks to tasks round-robin because hash partitioning gets more skewed at scale."""
    assigned = rows.withColumn("task", F.expr(f"int(pmod(block, {n_tasks}))"))
    return assigned.repartitionById(n_tasks, "task").groupBy("task", "block")


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode whole texts into blocks of text lengths, a vocabulary in first-occurrence order, and word ids.

    A word's first occurrence is stored as 0, since its id can be recovered by counting first occurrences.
    """
    for batch in batches:
        for chunk in chunk_slices(batch["text"], block_bytes):
            words = Words(
                batch["text"][chunk].to_pylist(), ASCII_PUNCTUATION_TRANSLATION
            )
            ids = batch["id"][chunk]
            buffers = [None, pa.py_buffer(words.starts), pa.py_buffer(words.joined)]
            encoded = pa.Array.from_buffers(
                pa.large_binary(), words.first[-1], buffers
            ).dictionary_encode()
            word_ids = encoded.indices.to_numpy() + 1
            word_ids[packed.is_run_start(np.maximum.accumulate(word_ids))] = 0
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                    "lengths": [packed.pack(words.counts)],
                    "vocabulary": [
                        zstandard.compress(b"".join(encoded.dictionary.to_pylist()))
                    ],
                    "words": [packed.pack(word_ids)],
                    "n_words": [len(encoded)],
                }
            )


def _word_hashes(block: dict) -> np.ndarray:
    vocabulary = zstandard.decompress(block["vocabulary"]).split()
    word_ids = packed.unpack(block["words"])
    word_ids[word_ids == 0] = np.arange(1, len(vocabulary) + 1)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        word_ids - 1
    ]


def _ngram_hashes(block: dict, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of the block's n-grams for each n up to ``order``."""
    lengths = packed.unpack(block["lengths"]).astype(np.int64)
    positions = packed.concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32)
    word_hashes = hashes = _word_hashes(block)
    for n in range(1, order + 1):
        if n > 1:
            hashes = (
                np.roll(hashes ^ hashes >> 29, 1) * np.uint64(0x9E3779B97F4A7C15)
                + word_hashes
            )
        ends = np.flatnonzero(positions >= n - 1).astype(np.int32)
        yield ends, hashes[ends]


def _distinct_ngrams(block: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of a block's n-grams up to ``order``, and their counts."""
    return np.unique(
        np.concatenate([hashes for _, hashes in _ngram_hashes(block, order)]),
        return_counts=True,
    )


def _explode_ngrams(
    order: int, hop: packed.ShuffleHop, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        hashes, counts = _distinct_ngrams(block, order)
        yield _ngram_rows(
            hashes, counts * block["counted"], hop, block["block"], block["scored"]
        )


def _partition_saved_counts(
    hop: packed.ShuffleHop, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        hashes, counts, _ = packed.from_rows(row)
        yield _ngram_rows(hashes, counts, hop, block=0, scored=False)


def _ngram_rows(
    hashes: np.ndarray,
    counts: np.ndarray,
    hop: packed.ShuffleHop,
    block: int,
    scored: bool,
) -> pa.RecordBatch:
    rows = packed.to_rows(hashes, counts, hop, block)
    for name, value in (("block", block), ("scored", scored)):
        rows = rows.append_column(name, pa.repeat(value, len(rows)))
    return rows


class _CountTable:
    """The sorted distinct ``hashes`` of one partition and their summed ``counts``."""

    def __init__(self, rows: pa.Table):
        def iter_row_hashes() -> Iterator[np.ndarray]:
            return (np.cumsum(packed.unpack(deltas.as_py())) for deltas in rows["keys"])

        # Unpack twice to avoid holding a second copy of the hashes and their sort indices in memory.
        buffer = bytearray()
        for row_hashes in iter_row_hashes():
            buffer += row_hashes.tobytes()
        hashes = np.frombuffer(buffer, np.uint64)
        hashes.sort()
        self._rows = rows
        self.hashes = hashes[packed.is_run_start(hashes)]
        del hashes, buffer
        self._places = [
            self.hashes.searchsorted(row_hashes).astype(np.int32)
            for row_hashes in iter_row_hashes()
        ]
        self.counts = np.zeros(len(self.hashes), np.uint64)
        for indices, counts in zip(self._places, rows["values"]):
            self.counts[indices] += packed.unpack(counts.as_py())

    def joined(self, totals: np.ndarray) -> pa.Table:
        """Join ``totals``, one per distinct hash, to each scored row's n-grams, preserving their order."""
        counts = (
            packed.pack(totals[indices])
            for indices in compress(self._places, self._rows["scored"].to_pylist())
        )
        scored_rows = self._rows.select(["block", "partition"]).filter(
            self._rows["scored"]
        )
        return scored_rows.append_column("counts", pa.array(counts, pa.binary()))


def _unpack_runs(runs: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, np.uint64), *(packed.unpack(run.as_py()) for run in runs)]
    )


def _aggregate_document_scores(
    block_row: pa.Table, counts: pa.Table, order: int, backoff: float, n_counted: int
) -> pa.Table:
    block = block_row.drop_columns("ids").to_pylist()[0]
    count_table = _distinct_ngrams(block, order)[0], _unpack_runs(
        counts.sort_by("partition")["counts"]
    )
    lengths = packed.unpack(block["lengths"]).astype(np.int64)
    text_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    context_counts = np.maximum(n_counted - lengths * block["counted"], 1).astype(
        float
    )[text_indices]
    scores = 1 / context_counts
    backed_off = np.zeros(len(text_indices), bool)
    for ends, hashes in _ngram_hashes(block, order):
        if not len(ends):
            break
        ngram_counts = _occurrence_counts(
            hashes, *count_table, text_indices[ends] if block["counted"] else None
        )
        scores[ends] = np.divide(
            ngram_counts,
            context_counts[ends],
            out=backoff * scores[ends],
            where=ngram_counts > 0,
        )
        backed_off[ends] = ngram_counts == 0
        # Each n-gram is the context of the (n+1)-gram ending at the next word.
        context_counts[(ends + 1) % len(context_counts)] = ngram_counts
    return pa.table(
        {
            "id": pc.list_flatten(block_row["ids"]),
            "n_words": lengths,
            "n_backed_off": np.bincount(
                text_indices[backed_off], minlength=len(lengths)
            ),
            "log10_score": np.bincount(
                text_indices, np.log10(scores), len(lengths)
            ).astype(float),
        }
    )


def _occurrence_counts(
    hashes: np.ndarray,
    sorted_keys: np.ndarray,
    totals: np.ndarray,
    text_indices: np.ndarray | None,
) -> np.ndarray:
    """Look up each hash's total in ``sorted_keys``, excluding same-text occurrences if ``text_indices`` is given."""
    sort_order = np.argsort(hashes, kind="stable")
    is_new = packed.is_run_start(hashes[sort_order])
    sorted_counts = totals[sorted_keys.searchsorted(hashes[sort_order[is_new]])].astype(
        float
    )[np.cumsum(is_new) - 1]
    if text_indices is not None:
        run_lengths = np.diff(
            np.flatnonzero(is_new | packed.is_run_start(text_indices[sort_order])),
            append=len(hashes),
        )
        sorted_counts -= np.repeat(run_lengths, run_lengths)
    counts = np.empty_like(sorted_counts)
    counts[sort_order] = sorted_counts
    return counts
