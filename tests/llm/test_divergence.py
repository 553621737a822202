import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cataloom.llm.divergence import PatternTree, audit_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support.frames import assert_rows, settings

SOURCE_TEXTS_SCHEMA = "text string, lang string, source string"


def reference_audit(rows, min_documents, smoothing=5, scale=10**9, top_terms=50):
    """Yield the expected audit rows by computing the full term distribution of each source."""
    by_lang = defaultdict(lambda: defaultdict(list))
    for text, lang, source in rows:
        by_lang[lang or ""][source or ""].append(
            re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        )
    for lang, sources in by_lang.items():
        doc_freqs = Counter(
            term for docs in sources.values() for terms in docs for term in set(terms)
        )
        vocab = [term for term, n in doc_freqs.items() if n >= min_documents]
        counts = {
            source: Counter(term for terms in docs for term in terms)
            for source, docs in sources.items()
        }
        counts[None] = sum(counts.values(), Counter())
        distributions = {}
        for source, term_counts in counts.items():
            total = sum(term_counts[term] + smoothing for term in vocab)
            distributions[source] = {
                term: 1 + scale * (term_counts[term] + smoothing) // total
                for term in vocab
            }
        for source in sources:
            p, q, others = (
                distributions[source],
                distributions[None],
                set(sources) - {source},
            )
            pairs = [
                (
                    -sum(abs(p[term] - distributions[other][term]) for term in vocab),
                    other.encode(),
                )
                for other in others
            ]
            terms = [
                (q[term] - p[term], term)
                for term in vocab
                if counts[source][term] and p[term] > q[term]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                yield from (
                    (lang, source, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                )


def make_mixed_source_rows():
    rng = random.Random(1)
    sources = ["hot"] * 8 + [*"abcdefg", "É", "😀", "\uffff", None, ""]
    langs = enumerate(rng.choices(["en", "en", "de", "el"], k=200))
    rows = [
        (generate_text(n, rng.randint(1, 60), lang).title(), lang, rng.choice(sources))
        for n, lang in langs
    ]
    rows += [
        (text, lang, f"odd {n % 3}")
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for lang in ("en", None)
    ]
    return [
        *rows,
        *rows[:5],
        (None, "en", "silent"),
        ("rare", "fr", "a"),
        ("words", "fr", "b"),
        ("alone", "es", "a"),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"min_documents": 3},
        {"min_documents": 1, "smoothing": 1, "scale": 5000, "top_terms": 3},
        {"min_documents": 2, "scale": 10**17},
    ],
)
def test_distances_and_top_terms_match_reference(
    spark, frame, many_partitions, options
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        assert_rows(
            audit_sources(
                frame(make_mixed_source_rows(), SOURCE_TEXTS_SCHEMA), **options
            ),
            reference_audit(make_mixed_source_rows(), **options),
        )


def test_multi_megabyte_text_counts_as_one_document(frame):
    rows = [
        (f"{generate_text(1, 2000)} once " * 1400, "en", "long"),
        *((generate_text(n, 90), "en", f"s{n % 2}") for n in range(9)),
    ]
    assert len(rows[0][0]) > 17 << 20
    assert_rows(
        audit_sources(frame(rows, SOURCE_TEXTS_SCHEMA), min_documents=2),
        reference_audit(rows, 2),
    )


def test_ignores_extra_columns_and_handles_empty_input(frame):
    rows = [("a a b", "en", "x"), ("a b b", "en", "y")]
    conflicting_df = frame(rows, SOURCE_TEXTS_SCHEMA).selectExpr(
        "*", *(f"0 AS {name}" for name in "term n rank value item".split())
    )
    assert_rows(
        audit_sources(conflicting_df, min_documents=2), reference_audit(rows, 2)
    )
    empty_df = audit_sources(frame([], SOURCE_TEXTS_SCHEMA))
    assert empty_df.collect() == [] and empty_df.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]


def test_pattern_tree_corrects_shared_prefixes_once():
    paths = [
        [(1, 9), (2, 7)],
        [(1, 9), (2, 7), (3, 5)],
        [(1, 9), (2, 7), (3, 8)],
        [(1, 9), (3, 8)],
        [(1, 9), (3, 8)],
    ]
    items = [
        [{"number": number, "share": share, "floor": number} for number, share in path]
        for path in paths
    ]
    tree = PatternTree(
        pa.record_batch(
            {"lang": [*"aaaab"], "path": items, "n_terms": [10, 1, 2, 4, 1]}
        )
    )
    assert tree.n_terms.tolist() == [
        17,
        1,
        13,
        4,
        1,
        1,
        2,
    ] and tree.parent.tolist() == [-1, -2, 0, 0, 1, 2, 2]
    totals = Counter()
    for row in (row for batch in tree.corrections() for row in batch.to_pylist()):
        totals[row["lang"], row["first"], row["second"]] -= row["value"] // 2
    assert totals == {
        ("a", 1, 2): 13 * 5,
        ("a", 1, 3): 2 + 6 * 5,
        ("a", 2, 3): 2 + 2 * 4,
        ("b", 1, 3): 5,
    }
