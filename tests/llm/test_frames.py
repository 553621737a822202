import pytest
from pyspark.sql import functions as F

from cataloom.llm.frames import split_by_bloom_filter
from tests.support.frames import assert_rows


# With 16 words, the 200 hashes set 18% of the bits, giving about 320 false positives.
@pytest.mark.parametrize(
    ("n_words", "most_suspects"), [(1, 2000), (16, 600), (1 << 20, 201)]
)
def test_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, n_words, most_suspects
):
    df = spark.range(2000).selectExpr("id", "'mine' AS _spareword")
    hashes_df = spark.range(0, 2000, 10).select(F.xxhash64("id"))
    candidates, unmatched = (
        split_df.collect()
        for split_df in split_by_bloom_filter(df, F.xxhash64("id"), hashes_df, n_words)
    )
    assert sorted(candidates + unmatched) == [(n, "mine") for n in range(2000)]
    assert all(row.id % 10 for row in unmatched) and len(candidates) <= most_suspects


def test_bloom_filter_handles_nulls_duplicates_and_boundary_bits(frame):
    hash_rows = [(0,), (63,), (-1,), (-1,), (-(1 << 63),)]
    df = frame([*hash_rows, (None,), (1,)], "hash bigint")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, F.col("hash"), frame([*hash_rows, (None,)], "hash bigint")
    )
    assert_rows(candidates_df, hash_rows)
    assert_rows(unmatched_df, [(None,), (1,)])


def test_empty_bloom_filter_matches_no_rows(frame):
    candidates_df, unmatched_df = split_by_bloom_filter(
        frame([(7,)], "hash bigint"), F.col("hash"), frame([], "hash bigint")
    )
    assert_rows(candidates_df, [])
    assert_rows(unmatched_df, [(7,)])
