"""Random access to a token stream. The shard index maps ranges to files, and chunk indexes map them to byte offsets."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import aliased_columns, with_columns
from cataloom.llm.frames import join_lookup
from cataloom.llm.packed import is_run_start
from cataloom.llm.token_files.corpus import open_shard, read_index
from cataloom.llm.token_files.shard import ShardReader
from cataloom.session import register_pickle_by_value
from cataloom.sources import filesystem

# Segments that start in the same block of this many ids go to one task. Also the approximate ids per output batch.
_IDS_PER_BLOCK = 1 << 20
_KEYS = ["start", "n_tokens", "first"]


def read_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Add an ``ids`` column with the ``n_tokens`` ids at global offset ``start`` in the output of ``write_tokens``.

    Ranges may overlap and span documents and shards. Only the required chunks are fetched, so a trainer can
    sample sequences in any order, or replay those of a single step, without scanning the corpus.

    Ranges are clipped to the stream, and a null ``start`` or ``n_tokens`` yields null. Duplicate rows are preserved
    but read only once, an existing ``ids`` column is replaced, and empty input produces no rows.
    """
    register_pickle_by_value()
    spark = ranges.sparkSession
    join_keys = {name: F.col(name).cast("bigint") for name in ("start", "n_tokens")}
    distinct_ranges = ranges.select(
        *(column.alias(name) for name, column in join_keys.items())
    ).distinct()
    # Input rows are tiny but their output is large, so Spark must not coalesce these partitions by size.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    segments = (
        _pieces(distinct_ranges, read_index(spark, folder))
        .repartition(n_partitions, F.expr(f"first DIV {_IDS_PER_BLOCK}"))
        .sortWithinPartitions("first")
        .mapInArrow(
            partial(_read_segments, filesystem.qualify_path(spark, folder)),
            "start bigint, n_tokens bigint, first bigint, ids array<bigint>",
        )
    )
    merged = segments.groupBy(*join_keys).agg(
        *aliased_columns(
            ids="flatten(sort_array(collect_list(struct(first, ids))).ids)"
        )
    )
    joined = join_lookup(ranges, merged, **join_keys)
    return with_columns(
        joined,
        ids="if(start IS NULL OR n_tokens IS NULL, NULL, coalesce(ids, array()))",
    )


def _pieces(ranges: DataFrame, index: DataFrame) -> DataFrame:
    """Split each range into one segment per overlapping shard, from ``first`` up to but excluding ``stop``.

    The stream is divided into bins (``stretch``) of the mean shard length to turn the range join into an equi-join.
    """
    n_ids, n_shards = index.selectExpr("coalesce(sum(n_ids), 0)", "count(*)").first()
    bin_size = n_ids // (n_shards or 1) + 1

    def explode_bins(df: DataFrame, start_column: str, stop_column: str) -> DataFrame:
        bins = f"sequence({start_column} DIV {bin_size}, ({stop_column} - 1) DIV {bin_size})"
        return df.filter(f"{start_column} < {stop_column}").selectExpr(
            "*", f"explode({bins}) AS stretch"
        )

    clipped_end = (
        f"bigint(greatest(least(CAST(start AS decimal(20)) + n_tokens, {n_ids}), 0))"
    )
    ranges = explode_bins(
        with_columns(ranges, first="greatest(start, 0)", stop=clipped_end),
        "first",
        "stop",
    )
    shards = index.selectExpr(
        "file", "n_ids", "start AS shard_first", "start + n_ids AS shard_stop"
    )
    joined = ranges.join(explode_bins(shards, "shard_first", "shard_stop"), "stretch")
    segments = with_columns(
        joined, first="greatest(first, shard_first)", stop="least(stop, shard_stop)"
    )
    # A range and a shard may match in several bins. Deduplicate by keeping the bin where their overlap starts.
    segments = segments.filter(f"first < stop AND first DIV {bin_size} = stretch")
    return segments.selectExpr(
        *_KEYS,
        "file",
        "n_ids",
        "first - shard_first AS offset",
        "stop - first AS length",
    )


def _read_segments(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for shard_rows in _split_into_runs(
            batch, batch["file"].dictionary_encode().indices.to_numpy()
        ):
            with open_shard(
                folder, shard_rows["file"][0].as_py(), shard_rows["n_ids"][0].as_py()
            ) as shard:
                for chunk_rows in _split_into_runs(
                    shard_rows,
                    shard_rows["offset"].to_numpy() // shard.layout.chunk_ids,
                ):
                    for block in _split_into_runs(
                        chunk_rows,
                        np.cumsum(chunk_rows["length"].to_numpy()) // _IDS_PER_BLOCK,
                    ):
                        yield block.select(_KEYS).append_column(
                            "ids", _read_segment_ids(block, shard)
                        )


def _read_segment_ids(segments: pa.RecordBatch, shard: ShardReader) -> pa.Array:
    """Fetch the token ids of segments that start in the same chunk with a single read."""
    offsets = segments["offset"].to_numpy()
    lengths = segments["length"].to_numpy()
    ids = shard.read(offsets[0], (offsets + lengths).max())
    list_offsets = np.append(0, np.cumsum(lengths))
    indices = np.arange(list_offsets[-1]) + np.repeat(
        offsets - offsets[0] - list_offsets[:-1], lengths
    )
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), ids[indices].astype(np.int64)
    )


def _split_into_runs(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:stop]
        for start, stop in pairwise([*np.flatnonzero(is_run_start(keys)), len(batch)])
    )
