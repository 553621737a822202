import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cataloom.llm import mixing
from cataloom.llm.queries import source_mix
from tests.llm.corpus import DOCUMENTS_SCHEMA, split_on_whitespace
from tests.support.frames import assert_rows

SIZES_SCHEMA = "source string, size bigint, draw bigint"


def test_caps_targets_at_three_passes_and_redistributes_excess(frame):
    # In code point order the weights are B 5, a 2, b 1, é 5, and null 2. B reaches the cap first, then a.
    rows = [("B", 10, 1), ("a", 50, 2), ("b", 500, 3), ("é", None, 4), (None, 440, 5)]
    plan_df = mixing.plan_mix(frame(rows, SIZES_SCHEMA), (5, 2, 1)).select(
        "source", "source_size", "target", "passes"
    )
    remaining = 1000 - 30 - 150
    expected = [
        ("B", 10, 30.0, 3),
        ("a", 50, 150.0, 3),
        ("b", 500, remaining / 3, 0),
        (None, 440, remaining * 2 / 3, 1),
    ]
    assert_rows(plan_df, [*expected, ("é", 0, 0.0, 0)])


def test_threshold_samples_are_nested_and_as_accurate_as_full_sort(frame):
    rng = random.Random(0)
    # The null source's draws differ only in their low bits, so the threshold search needs every level.
    rows = [("hot", rng.randrange(50), rng.getrandbits(60)) for _ in range(9000)]
    rows += [(None, rng.randrange(1, 500), draw) for draw in range(400)] + [
        ("unwanted", 9, 0)
    ]
    sizes_df = frame(rows, SIZES_SCHEMA)
    plan_df = mixing.plan_mix(sizes_df, {"hot": 1, None: 2}, budgets=(0.3, 0.9))
    small_mix, large_mix = (
        mixing.apply_plan(sizes_df, plan_df, F.col("draw"), budget)
        .sort("draw")
        .collect()
        for budget in (0.3, 0.9)
    )
    copies = {(row.source, row.draw): row.copies for row in large_mix}
    assert (
        all(row.copies <= copies[row.source, row.draw] for row in small_mix)
        and copies["unwanted", 0] == 0
    )
    for mix, budget in ((small_mix, 0.3), (large_mix, 0.9)):
        for source, weight in (("hot", 1 / 3), (None, 2 / 3)):
            source_rows = [row for row in mix if row.source == source]
            target = budget * weight * sum(size for _, size, _ in rows)
            min_error = min(
                abs(total - target)
                for total in accumulate(row.size for row in source_rows * 3)
            )
            assert source_rows[0].target == pytest.approx(target)
            assert abs(
                sum(row.size * row.copies for row in source_rows) - target
            ) == pytest.approx(min_error)


def test_report_includes_edge_case_rows(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet").collect()
    rows = source_mix(spark, odd_corpus).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (doc.doc_id, len(split_on_whitespace(doc.text))) for doc in docs
    )
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)


def test_mix_upsamples_whole_rows(frame):
    schema = "doc_id bigint, text string, source string, copy string, size string"
    mixed_df = mixing.mix(
        frame(
            [(None, "a b", "x", "old", "kept")] * 2 + [(2, "c", "y", "", "")], schema
        ),
        {"x": 1},
        9,
    )
    assert_rows(mixed_df, [(None, "a b", "x", copy, "kept") for copy in (1, 2, 3)] * 2)
    assert_rows(mixing.mix(frame([], schema), (5, 2, 1)), [])


def test_each_source_is_within_half_a_document_of_target(spark, sample_tables):
    source_stats = (
        source_mix(spark, sample_tables)
        .groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert len(source_stats) > 3 and all(
        abs(sampled - target) <= max_size / 2
        for _, target, sampled, max_size in source_stats
    )


def test_report_handles_empty_input(spark, frame, tmp_path):
    frame([], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(source_mix(spark, str(tmp_path)), [])
