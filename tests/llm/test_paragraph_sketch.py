import json

import pytest
import xxhash

from cataloom.llm.neighbours import with_next_text
from cataloom.llm.paragraph_sketch import compare_versions, fingerprint
from cataloom.llm.queries import with_version_similarity
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA
from tests.support.frames import assert_rows, get_executed_plan

VERSIONS_SCHEMA = "old string, new string, likeness string, _c int"


def digests(text):
    paragraphs = filter(None, (text or "").split("\n"))
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), 42), signed=True)
        for paragraph in paragraphs
    }


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def fingerprint_pairs(frame, pairs):
    return fingerprint(
        fingerprint(
            frame([(*pair, "x", 1) for pair in pairs], VERSIONS_SCHEMA), "old", "old_"
        ),
        "new",
        "new_",
    )


def test_peeling_decoder_recovers_exact_paragraph_diff(frame):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        (None, None),
        (None, None),
        ("a\nb\na", "b\n\na"),
    ]
    pairs += [
        (lines(range(n)), lines(range(n // 3, n + n // 2)))
        for n in [*range(1, 90), 150, 400, 6000]
    ]
    # At n=150, two digests also collide on all their cells in the second table, so add a pair that needs only one retry.
    pairs.append((lines(range(1000, 1150)), lines(range(1050, 1225))))
    diff_df = compare_versions(fingerprint_pairs(frame, pairs), "old_", "new_")
    rows = diff_df.collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert len(json.loads(row.old_fingerprint)) <= 96
    assert {96, 384, 1536} < {row.n_cells for row in rows}


def test_small_diff_of_long_text_decodes_from_fingerprints_alone(frame):
    pairs = [(lines(range(5000)), lines(range(2, 5001))), (lines(range(500)), "")]
    null_array = "CAST(NULL AS array<bigint>)"
    fingerprints_df = fingerprint_pairs(frame, pairs).selectExpr(
        "old_fingerprint",
        "new_fingerprint",
        f"{null_array} AS old_digests",
        f"{null_array} AS new_digests",
    )
    diff_df = compare_versions(fingerprints_df, "old_", "new_").select(
        "added", "likeness", "n_cells"
    )
    assert_rows(
        diff_df,
        [(list(digests("paragraph 5000")), 4998 / 5001, 96), (None, None, None)],
    )


def test_handles_empty_input_without_python_udfs_or_shuffle(frame):
    diff_df = compare_versions(fingerprint_pairs(frame, []), "old_", "new_")
    plan = get_executed_plan(diff_df)
    assert diff_df.collect() == [] and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [7],
        [None, None, 5, 5, -(2**63), 2**63 - 1, 2**62, -1, 0, *range(250, 1300, 37)],
    ],
)
def test_compares_each_document_to_next_with_wraparound(frame, many_partitions, ids):
    rows = [
        (doc_id, lines(range(n, n + 3 + n % 4)) if n % 9 else None)
        for n, doc_id in enumerate(ids, 1)
    ]
    ordered = sorted((doc_id is None, doc_id, text or "") for doc_id, text in rows)

    def jaccard(left: str, right: str) -> float:
        return (
            len(digests(left) & digests(right)) / len(digests(left) | digests(right))
            if left or right
            else 1.0
        )

    pairs = [
        (doc_id, text, next_text)
        for (_, doc_id, text), (*_, next_text) in zip(
            ordered, ordered[1:] + ordered[:1]
        )
    ]
    versions_df = with_next_text(frame(rows, TEXTS_SCHEMA)).selectExpr(
        "*", "left(text, 25) AS edited_text"
    )
    report_df = with_version_similarity(versions_df).select(
        "doc_id", "text", "next_text", "near_edited", "near_next"
    )
    assert_rows(
        report_df,
        [(*row, jaccard(row[1], row[1][:25]), jaccard(*row[1:])) for row in pairs],
    )
