import random
from itertools import combinations

import pytest
import xxhash

from cataloom.llm import simhash
from cataloom.llm.packed import FAN_OUT
from cataloom.llm.queries import simhash_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    numbered,
    generate_text,
    split_on_whitespace,
)
from tests.support.frames import assert_rows, settings


def reference_fingerprint(text):
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = {fp: {fp} for _, fp in fingerprints}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= 2:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (
            doc_id,
            fp,
            min(
                other_id
                for other_id, other_fp in fingerprints
                if other_fp in groups[fp] and other_id is not None
            ),
        )
        for doc_id, fp in fingerprints
    ]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("max_distance", "fan_out"),
    [*((distance, FAN_OUT) for distance in range(4)), (2, 2), (2, 3)],
)
def test_links_each_pair_within_hamming_distance_once(frame, max_distance, fan_out):
    rng, fingerprints = random.Random(max_distance), [
        0,
        1,
        1 << 63,
        (1 << 64) - 1,
        0x123456789ABCDEF0,
    ]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ 1 << rng.choice([0, 1, 2, 3, 63, rng.randrange(64)])
        )
    fingerprints = sorted(set(fingerprints))
    expected = [
        (signed(a), signed(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = frame(
        [(signed(fp),) for fp in fingerprints], "fingerprint bigint"
    )
    assert_rows(simhash.links(fingerprints_df, max_distance, fan_out), expected)


def test_groups_near_duplicates_transitively(frame):
    words = generate_text(0, 900).split()
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(words[start : start + 800]) for start in range(40)),
        ]
    )
    docs_df = frame(
        [(*row, "x") for row in rows], f"{TEXTS_SCHEMA}, fingerprint string"
    )
    assert_rows(
        simhash.near_duplicates(docs_df),
        [
            (doc_id, signed(fp), group_id)
            for doc_id, fp, group_id in reference_groups(rows)
        ],
    )


def test_report_matches_reference(spark, sample_tables):
    rows = (
        spark.read.parquet(f"{sample_tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_groups(rows)
    ]
    assert_rows(simhash_groups(spark, sample_tables), expected)


def test_deduplication_keeps_one_row_per_group(frame):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    expected = [(3, text_a, "a"), (3, text_b, "b"), (None, text_c, "c"), (8, None, "d")]
    duplicates = [
        (3, text_a, "a"),
        (3, text_a, "z"),
        (4, text_a.upper(), "e"),
        (None, text_a, "f"),
        (None, text_c, "c"),
        (9, " ", "g"),
    ]
    assert_rows(
        simhash.drop_near_duplicates(
            frame(duplicates + expected, f"{TEXTS_SCHEMA}, id string")
        ),
        expected,
    )


def test_unique_documents_are_not_shuffled(spark, frame):
    rows = list(enumerate(generate_text(seed, 50) for seed in (*range(30), 0)))
    docs_df = frame(rows, TEXTS_SCHEMA).selectExpr("*", "spark_partition_id() AS home")
    no_broadcast_conf = {
        f"spark.sql.{prefix}autoBroadcastJoinThreshold": "-1"
        for prefix in ("", "adaptive.")
    }
    with settings(spark, no_broadcast_conf):
        deduplicated_df = simhash.drop_near_duplicates(docs_df).selectExpr(
            "doc_id", "home = spark_partition_id() AS stayed"
        )
        assert_rows(deduplicated_df, [(doc_id, doc_id != 0) for doc_id in range(30)])


def test_handles_empty_input(frame):
    assert_rows(simhash.near_duplicates(frame([], TEXTS_SCHEMA)), [])
