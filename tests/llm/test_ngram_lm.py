from collections import Counter
from math import log10

import pytest

from cataloom.llm.ngram_lm import save_counts, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    numbered,
    find_word_matches,
    generate_text,
)
from tests.support.frames import assert_rows, settings


def count_ngrams(texts, order):
    sequences = [tuple(match[0] for match in find_word_matches(text)) for text in texts]
    return Counter(
        words[end - n : end]
        for words in sequences
        for n in range(order + 1)
        for end in range(max(n, 1), len(words) + 1)
    )


def reference_score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple(match[0] for match in find_word_matches(text))
    return sum(
        log10(score_ngram(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    )


def scores_by_id(rows):
    return [
        score for _, score in sorted((str(doc_id), score) for doc_id, score in rows)
    ]


def test_score_matches_hand_computed_example(frame):
    corpus_df = frame([(1, "a b c"), (2, "a b d"), (3, "e f")], TEXTS_SCHEMA)
    docs_df = frame(
        [("x", "A, b c! e z", 0)], "doc_id string, text string, n_words int"
    )
    # a: 2 of 8 words; b after a: 2 of 2; c after a b: 1 of 2; e: backs off twice; z: out of vocabulary.
    log10_score = log10(2 / 8 * 1 * 1 / 2 * 0.4**2 / 8 * 0.4**3 / 8)
    assert_rows(
        score_documents(docs_df, corpus_df),
        [("x", 5, 2, log10_score, 10 ** (-log10_score / 5))],
    )


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference_across_blocks(frame, order):
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{generate_text(seed, 40)} {generate_text(seed % 3, 8)}"
                for seed in range(20)
            ),
        ]
    )
    corpus_counts = count_ngrams([text for _, text in rows], order)
    expected = [
        (
            doc_id,
            reference_score(text, corpus_counts - count_ngrams([text], order), order),
        )
        for doc_id, text in rows
    ]
    scored_df = score_documents(
        frame(rows, TEXTS_SCHEMA), order=order, block_bytes=1500
    )
    assert scores_by_id(
        scored_df.select("doc_id", "log10_score").collect()
    ) == pytest.approx(scores_by_id(expected))


@pytest.mark.parametrize("has_corpus", [False, True])
def test_multi_hop_shuffle_matches_single_hop_scores(spark, frame, has_corpus):
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{generate_text(seed, 40)} {generate_text(seed % 3, 8)}"
                for seed in range(20)
            ),
        ]
    )
    docs_df = frame(rows, TEXTS_SCHEMA)
    corpus_df = frame(rows[::2], TEXTS_SCHEMA) if has_corpus else None
    expected = score_documents(docs_df, corpus_df).collect()
    # Use few enough tasks that each one processes several partitions and blocks.
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(
            score_documents(docs_df, corpus_df, block_bytes=700, fan_out=2), expected
        )


def test_scores_from_saved_counts_match_reference(frame, tmp_path):
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *(
                f"{generate_text(seed, 40)} {generate_text(seed % 3, 8)}"
                for seed in range(20)
            ),
        ]
    )
    save_counts(frame(rows[::2], TEXTS_SCHEMA), f"{tmp_path}/counts", fan_out=3)
    counts = count_ngrams([text for _, text in rows[::2]], 3)
    for order, fan_out in ((3, 4096), (2, 4)):
        scored_df = score_documents(
            frame(rows, TEXTS_SCHEMA), f"{tmp_path}/counts", order, fan_out=fan_out
        )
        expected = [
            (doc_id, reference_score(text, counts, order)) for doc_id, text in rows
        ]
        assert scores_by_id(
            scored_df.select("doc_id", "log10_score").collect()
        ) == pytest.approx(scores_by_id(expected))
    with pytest.raises(ValueError, match="order 3"):
        score_documents(frame(rows, TEXTS_SCHEMA), f"{tmp_path}/counts", order=4)


def test_scores_each_block_in_separate_task(frame):
    docs_df = frame([(n, f"{n:02} one two three") for n in range(18)], TEXTS_SCHEMA)
    partition_ids = (
        score_documents(docs_df, block_bytes=1)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(set(partition_ids)) == len(partition_ids) == 18


def test_handles_empty_input_and_documents_without_words(frame):
    assert_rows(score_documents(frame([], TEXTS_SCHEMA)), [])
    assert_rows(
        score_documents(frame([(1, None), (2, "?")], TEXTS_SCHEMA)),
        [(1, 0, 0, 0.0, None), (2, 0, 0, 0.0, None)],
    )
