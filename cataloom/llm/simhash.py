"""SimHash near-duplicate detection using the anchor points algorithm (Afrati et al., ICDE 2012).

The anchors are the codewords of a Hamming code: the 64-bit integers whose set bit positions XOR to zero.
The code has covering radius 1, so every fingerprint has a home anchor within Hamming distance 1. Each
fingerprint is replicated to all anchors within that radius plus the distance threshold, which includes
the home anchor of every fingerprint it matches. There are 2^58 anchors, each with a bounded number of
distinct fingerprints in range, so no anchor becomes a hot key on any corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import aliased_columns
from cataloom.llm import packed
from cataloom.llm.frames import join_lookup, split_by_bloom_filter, unused_column_prefix
from cataloom.llm.texts import WHITESPACE_TRANSLATION, Words, map_texts
from cataloom.operators.components import connected_components
from cataloom.session import register_pickle_by_value
from cataloom.workspace import materialize

_COVERING_RADIUS = 1
_SEED = 42
# Anchors are partitioned by a multiplicative hash. The multiplier is odd, so the hash is invertible mod 2^64.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a bigint. A bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    return map_texts(
        text, "bits bigint", lambda: partial(_compute_fingerprints, shingle_words)
    )["bits"]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Rows with null ids are grouped
    like any others, but ``component_id`` is null only if every id in the component is null. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.

    Texts are read once and never shuffled. All words of a text are held in memory, using about 20 times its size.
    """
    fingerprints = docs.select(
        F.col(id_column).alias("id"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    grouped = group_fingerprints(
        materialize(fingerprints, "fingerprints"), max_distance
    )
    return grouped.withColumnsRenamed({"id": id_column, "least_id": "component_id"})


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicates`` group, keeping the minimum id (nulls last).

    Ties are broken by text hash and then by the other columns, so the result is deterministic even with duplicate
    rows. A Bloom filter (``split_by_bloom_filter``) selects the candidates for removal, and only their texts are
    shuffled.
    """
    ids = F.col(id_column)
    text_hash = F.xxhash64(text_column)
    row_key = F.struct(
        ids.isNull().alias("is_null"), ids.alias("id"), text_hash.alias("text_hash")
    )
    fingerprints = docs.select(
        row_key.alias("id"), simhash(text_column, shingle_words).alias("fingerprint")
    )
    keep_flag = unused_column_prefix(docs)
    duplicate_keys = (
        group_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)
        .groupBy("id")
        .agg(*aliased_columns(n_rows="count(*)", wins="bool_or(id <=> least_id)"))
        .filter("NOT wins OR n_rows > 1")
        .select("id.id", "id.text_hash", F.col("wins").alias(keep_flag))
    )
    duplicate_keys = materialize(duplicate_keys, "contested")
    candidates, non_candidates = split_by_bloom_filter(
        docs, text_hash, duplicate_keys.select("text_hash")
    )
    flagged = join_lookup(candidates, duplicate_keys, id=ids, text_hash=text_hash)
    deduplicated = non_candidates.union(
        flagged.filter(F.col(keep_flag).isNull()).drop(keep_flag)
    )
    if duplicate_keys.filter(keep_flag).isEmpty():
        return deduplicated
    row = F.struct("*")
    ties = (
        flagged.filter(keep_flag)
        .drop(keep_flag)
        .select(row_key.alias("id"), row.alias("row"))
    )
    return deduplicated.union(
        ties.groupBy("id")
        .agg(*aliased_columns(row="min_by(row, to_json(row))"))
        .select("row.*")
    )


def group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``least_id``, the minimum id in the connected component, to each (``id``, ``fingerprint``) row.

    Identical fingerprints are deduplicated into a single node before matching.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(*aliased_columns(least_id="min(id)")),
        "distinct-fingerprints",
    )
    # Materialize the edges: two Python operators in one stage would leave a second worker on every core
    # for the rest of the application.
    components = connected_components(
        materialize(links(nodes.select("fingerprint"), max_distance), "links")
    )
    labeled = join_lookup(nodes, components, node=F.col("fingerprint"))
    labeled = labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    min_ids = labeled.groupBy("component").agg(
        *aliased_columns(least_id="min(least_id)")
    )
    groups = join_lookup(labeled, min_ids, component=F.col("component")).drop(
        "component"
    )
    return join_lookup(fingerprints, groups, fingerprint=F.col("fingerprint"))


def links(
    fingerprints: DataFrame, max_distance: int, fan_out: int = packed.FAN_OUT
) -> DataFrame:
    """Return all pairs (``a``, ``b``) within Hamming distance ``max_distance``, given distinct ``fingerprint`` values.

    Each fingerprint is replicated to about 33 anchors at distance 1, 684 at 2 and 10,611 at 3; larger distances are
    impractical. ``fan_out`` is passed to ``packed.plan_shuffle_hops`` and does not affect the result.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3.")
    register_pickle_by_value()
    radius = _COVERING_RADIUS + max_distance
    n_anchors = -(-sum(comb(64, n_bits) for n_bits in range(radius + 1)) // 64)
    hops = packed.plan_shuffle_hops(
        fingerprints.sparkSession, fingerprints.count() * n_anchors, fan_out
    )
    replicate = partial(
        _replicate, radius, packed.KEYS_PER_PARTITION // n_anchors, hops[0]
    )
    replicas = fingerprints.repartition(hops[0].n_tasks, "fingerprint").mapInArrow(
        replicate, packed.SCHEMA
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare_at_anchors(pa.Table.from_batches(batches), max_distance)

    return packed.shuffle_through_hops(replicas, hops).applyInArrow(
        compare, "a bigint, b bigint"
    )


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> list[np.ndarray]:
    words = Words(texts, WHITESPACE_TRANSLATION)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    word_idx = packed.concat_ranges(words.first[:-1], n_shingles)
    starts = words.starts[word_idx]
    ends = (
        words.starts[np.minimum(word_idx + shingle_words, words.first[text_idx + 1])]
        - 1
    )
    shingles = map(
        words.joined.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(word_idx)
    )

    # A per-text histogram of byte values needs one pass per hash byte instead of one per bit.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_idx * 256 + values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Return the XOR of each value's set bit positions: 0 for an anchor, otherwise the bit to flip to get one."""
    parity_masks = (
        np.uint64(sum(1 << position for position in range(64) if position >> bit & 1))
        for bit in range(6)
    )
    return sum(
        (np.bitwise_count(values & mask) & 1) << bit
        for bit, mask in enumerate(parity_masks)
    )


def _replicate(
    reach: int, at_once: int, hop: packed.ShuffleHop, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Replicate each fingerprint to all anchors within Hamming distance ``reach``.

    Yields packed rows with the hashed anchors as keys and the XOR of fingerprint and anchor as values.
    """
    base_masks = masks = np.array(
        [0, *(1 << position for position in range(64))], np.uint64
    )
    for _ in range(reach - 1):
        masks = np.unique(masks[:, None] ^ base_masks)
    # XOR with a mask yields an anchor if and only if the mask and the fingerprint have the same syndrome.
    n_masks = np.bincount(_syndromes(masks))
    masks = masks[np.argsort(_syndromes(masks), kind="stable")]
    mask_starts = np.cumsum(n_masks) - n_masks
    for batch in batches:
        for fingerprints in np.array_split(
            batch["fingerprint"].to_numpy().view(np.uint64), len(batch) // at_once + 1
        ):
            syndromes = _syndromes(fingerprints)
            anchor_masks = masks[
                packed.concat_ranges(mask_starts[syndromes], n_masks[syndromes])
            ]
            keys = (
                np.repeat(fingerprints, n_masks[syndromes]) ^ anchor_masks
            ) * np.uint64(_HASH_MULTIPLIER)
            order = np.argsort(keys)
            yield packed.to_rows(
                keys[order], anchor_masks[order], hop, TaskContext.get().partitionId()
            )


def _compare_at_anchors(
    replicas: pa.Table, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each anchor's home fingerprints (at most 64) with all its replicas, emitting each matching pair once."""
    keys, masks, _ = packed.from_rows(replicas)
    order = np.argsort(keys, kind="stable")
    keys, masks = keys[order], masks[order]
    fingerprints = keys * np.uint64(_HASH_MULTIPLIER_INVERSE) ^ masks
    # No parity check covers bit 0, so a fingerprint that differs from an anchor only in bit 0 is its own home anchor.
    home_idx = np.flatnonzero(
        (np.bitwise_count(masks) <= _COVERING_RADIUS) & (masks != 1)
    )
    for mask in np.unique(masks[home_idx]):
        probe_idx = home_idx[masks[home_idx] == mask]
        start, end = (
            np.searchsorted(keys, keys[probe_idx], side) for side in ("left", "right")
        )
        a = np.repeat(fingerprints[probe_idx], end - start)
        b = fingerprints[packed.concat_ranges(start, end - start)]
        is_match = (a < b) & (np.bitwise_count(a ^ b) <= max_distance)
        yield pa.record_batch(
            {"a": a[is_match].view(np.int64), "b": b[is_match].view(np.int64)}
        )
