import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cataloom.llm import hard_negatives
from cataloom.llm.bit_codes import BinaryQuantizer
from cataloom.llm.hard_negatives import mine_negatives
from cataloom.llm.queries import mine_training_triples
from cataloom.llm.statements import TRAINING_TRIPLES_SQL
from cataloom.llm.tables import read_embeddings
from tests.support.frames import assert_rows, sum_plan_metric

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_triples(
    rows,
    anchor_stride,
    n_positives=5,
    n_negatives=5,
    percent_range=(80, 100),
    scale=256,
):
    rows = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        scored = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in rows
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, same_label in scored
            if same_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, same_label in scored if not same_label
        ]
        for positive_id, positive_score in positives[:n_positives]:
            low, high = (percent * positive_score for percent in percent_range)
            candidates = [
                (vec_id, score)
                for vec_id, score in negatives
                if low <= 100 * score <= high
            ]
            for rank, (negative_id, score) in enumerate(candidates[:n_negatives], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def make_edge_case_rows(n_dimensions: int) -> list[tuple]:
    rng = np.random.default_rng(n_dimensions)
    centroids = rng.normal(0, 0.2, (4, n_dimensions))
    vectors = (
        centroids[rng.integers(0, 4, 240)] + rng.normal(0, 0.1, (240, n_dimensions))
    ).tolist()
    # A third of the rows share one vector, so their scores tie.
    rows = [
        (n - 20, vectors[0 if n % 3 == 0 else n], int(rng.integers(0, 3)))
        for n in range(240)
    ]
    invalid_vectors = [None, [None, 0.5], [math.nan], [0.1, math.inf]]
    rows += [
        (300 + 10 * n, vector, 0)
        for n, vector in enumerate(
            [*invalid_vectors, [], [0.0], [0.3, -0.2], [900.0, -0.1]]
        )
    ]
    rows += [
        (400, vectors[1], None),
        (None, vectors[1], 1),
        (410, vectors[2], 7),
        (10, vectors[5], 2),
        *rows[30:33],
    ]
    return [*rows, (420, vectors[3], 8), (421, [-x for x in vectors[3]], 8)]


@pytest.mark.parametrize(
    ("n_dimensions", "wanted", "layout"),
    [
        (64, {}, {}),
        (
            5,
            {"scale": 4, "n_positives": 2, "n_negatives": 7},
            {"n_codes": 1, "block_bytes": 700},
        ),
        (70, {"percent_range": (50, 120), "n_negatives": 1}, {"n_codes": 5}),
    ],
)
def test_triples_match_reference(frame, n_dimensions, wanted, layout):
    rows = make_edge_case_rows(n_dimensions)
    df = frame(rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS rank", "0 AS is_anchor"
    )
    expected = list(reference_triples(rows, 10, **wanted))
    assert len(expected) > 100
    assert_rows(
        mine_negatives(df, F.col("vec_id") % 10 == 0, **wanted, **layout), expected
    )


def test_large_blocks_with_tied_scores_match_reference(frame):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 1, (24_000, 6)).tolist()
    labels = rng.integers(0, 3, 24_000).tolist()
    rows = [(n, vectors[0 if n % 3 == 0 else n], labels[n]) for n in range(24_000)]
    triples_df = mine_negatives(
        frame(rows, EMBEDDINGS_SCHEMA), F.col("vec_id") % 2000 == 0, scale=2
    )
    assert_rows(triples_df, list(reference_triples(rows, 2000, scale=2)))


def test_positive_search_prunes_blocks_without_anchor_label(frame, monkeypatch):
    vectors = np.random.default_rng(2).normal(0, 1, (3000, 4)).tolist()
    rows = [
        (n, vector, 0 if n % 3 == 0 else n % 97) for n, vector in enumerate(vectors)
    ]
    original_materialize = hard_negatives.materialize
    shuffled_row_counts = []

    def spy_materialize(df, name):
        shuffled_row_counts.append(sum_plan_metric(df, "Generate", "numOutputRows"))
        return original_materialize(df, name)

    monkeypatch.setattr(hard_negatives, "materialize", spy_materialize)
    triples_df = mine_negatives(
        frame(rows, EMBEDDINGS_SCHEMA), F.col("vec_id") % 5 == 0, block_bytes=20_000
    )
    assert_rows(triples_df, list(reference_triples(rows, 5)))
    positive_search_rows, negative_search_rows = shuffled_row_counts
    assert 0 < positive_search_rows < negative_search_rows / 2


@pytest.mark.parametrize("n_dimensions", [1, 2, 4, 5, 64, 130, 1041])
@pytest.mark.parametrize("n_codes", [1, 3])
def test_exact_scores_are_within_error_bounds(n_dimensions, n_codes):
    rng = np.random.default_rng(0)
    quantizer = BinaryQuantizer(n_dimensions, n_codes)
    vectors = rng.integers(-300, 300, (200, n_dimensions)) * rng.choice(
        [0, 1, 1, 10_000], (200, 1)
    )
    vectors = np.vstack([vectors, -vectors, np.eye(n_dimensions, dtype=np.int64)])
    encoded = quantizer.encode(vectors)
    for query in vectors[:: 3 if n_dimensions < 1000 else 60]:
        estimates, error_bounds = quantizer.estimate(query, encoded)
        assert (np.abs(vectors @ query - estimates) <= error_bounds).all()


def test_error_bounds_prune_most_candidates():
    vectors = np.random.default_rng(0).integers(-50, 50, (5000, 64))
    quantizer = BinaryQuantizer(64, 3)
    estimates, error_bounds = quantizer.estimate(
        vectors[0], quantizer.encode(vectors[1:])
    )
    fifth_best_score = np.sort(vectors[1:] @ vectors[0])[-5]
    assert np.mean(estimates + error_bounds >= fifth_best_score) < 0.2


@pytest.mark.parametrize(
    "rows",
    [[], [(0, None, 1)], [(0, [], 1)], [(1, [0.5], 1), (2, [0.5], 1), (3, [0.5], 2)]],
)
def test_returns_no_triples_without_valid_anchors_or_candidates(frame, rows):
    triples_df = mine_training_triples(frame(rows, EMBEDDINGS_SCHEMA))
    assert (
        triples_df.collect() == []
        and [dtype for _, dtype in triples_df.dtypes]
        == ["bigint"] * 2 + ["int"] + ["bigint"] * 3
    )


def test_rejects_vector_that_would_overflow(frame):
    with pytest.raises(PySparkException, match="too large"):
        mine_training_triples(frame([(0, [1e30], 1)], EMBEDDINGS_SCHEMA))


def test_query_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(TRAINING_TRIPLES_SQL).fetchall()
    assert expected
    assert_rows(mine_training_triples(read_embeddings(spark, sample_tables)), expected)
