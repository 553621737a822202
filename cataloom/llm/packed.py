"""Hash-partitioned relations of 64-bit keys and values, with many pairs packed into each row.

N-grams and anchors outnumber documents a thousandfold. As individual Spark rows they would take 28 bytes
each in a shuffle; sorted and packed by column they take about seven. Spark still handles the shuffle and
fault recovery, and a task processes one partition at a time, whose size is independent of the corpus size.

With millions of partitions, a sender would have barely one key for each. Instead, it splits its keys into a bounded
number of ranges, and a multi-hop shuffle merges the rows of many senders before splitting them into finer ranges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession

SCHEMA = "partition int, keys binary, values binary"
KEYS_PER_PARTITION = 1_500_000
# Keeps roughly 90 or more keys in each row. One hop then handles 2.4e10 keys, and two handle 4e14.
FAN_OUT = 16_384


@dataclass(frozen=True)
class ShuffleHop:
    """One shuffle stage. Senders are assigned round-robin to groups (lanes), each with one partition per key range."""

    n_ranges: int
    n_lanes: int
    n_tasks: int


def plan_shuffle_hops(
    spark: SparkSession,
    n_keys: int,
    fan_out: int = FAN_OUT,
    max_keys: int = KEYS_PER_PARTITION,
) -> list[ShuffleHop]:
    """Plan the fewest hops to reach ``max_keys`` keys per partition, with at most ``fan_out`` rows per sender per hop."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2.")
    n_partitions = max(spark.sparkContext.defaultParallelism, -(-n_keys // max_keys))
    n_hops = next(n for n in count(1) if fan_out**n >= n_partitions)
    n_splits = next(n for n in count(1) if n**n_hops >= n_partitions)
    n_lanes = n_splits ** (n_hops - 1)
    n_tasks = n_lanes * min(n_splits, -(-max_task_count(spark, fan_out) // n_lanes))
    return [
        ShuffleHop(n_splits**step, n_splits ** (n_hops - step), n_tasks)
        for step in range(1, n_hops + 1)
    ]


def max_task_count(spark: SparkSession, fan_out: int) -> int:
    """Return the task limit per stage. With more partitions than this, each task processes several sequentially."""
    return max(fan_out, int(spark.conf.get("spark.sql.shuffle.partitions")))


def pack(values: np.ndarray) -> bytes:
    """Split 64-bit integers into byte planes, least significant first, and compress each in separate zstd blocks."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=8 * len(values))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<u8").ravel()


def to_rows(
    keys: np.ndarray, values: np.ndarray, hop: ShuffleHop, sender_id: int
) -> pa.RecordBatch:
    """Pack keys and values into one ``SCHEMA`` row per non-empty partition. ``keys`` must be ascending hashes.

    ``sender_id`` determines the lane, so it must be stable for these keys across task retries.
    """
    partition = ((keys >> 32) * hop.n_ranges >> 32).astype(
        np.int32
    ) * hop.n_lanes + sender_id % hop.n_lanes
    offsets = np.flatnonzero(np.diff(partition, prepend=-1, append=-1))
    runs = [slice(start, end) for start, end in pairwise(offsets)]
    return pa.record_batch(
        {
            "partition": partition[offsets[:-1]],
            "keys": pa.array(
                (pack(np.diff(keys[run], prepend=np.uint64(0))) for run in runs),
                pa.binary(),
            ),
            "values": pa.array((pack(values[run]) for run in runs), pa.binary()),
        }
    )


def group_by_partition(rows: DataFrame, hop: ShuffleHop) -> GroupedData:
    """Repartition and group the rows by their ``partition`` column."""
    return rows.repartitionById(hop.n_tasks, "partition").groupBy("partition")


def shuffle_through_hops(rows: DataFrame, hops: list[ShuffleHop]) -> GroupedData:
    """Shuffle rows packed for the first hop through all ``hops`` and group them by their final partition."""
    hop, *remaining_hops = hops
    if not remaining_hops:
        return group_by_partition(rows, hop)

    def repack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        keys, values, _ = from_rows(table)
        sort_order = np.argsort(keys, kind="stable")
        yield to_rows(
            keys[sort_order],
            values[sort_order],
            remaining_hops[0],
            table["partition"][0].as_py(),
        )

    return shuffle_through_hops(
        group_by_partition(rows, hop).applyInArrow(repack_rows, SCHEMA), remaining_hops
    )


def from_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack ``rows`` into concatenated keys and values, plus the start offset of each row after the first."""
    keys = [np.cumsum(unpack(deltas.as_py())) for deltas in rows["keys"]]
    values = [unpack(packed_values.as_py()) for packed_values in rows["values"]]
    return (
        np.concatenate(keys),
        np.concatenate(values),
        np.cumsum([len(run) for run in keys])[:-1],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.r_[True, values[1:] != values[:-1]][: len(values)]
