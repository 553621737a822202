"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import re
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cataloom.llm.pii import span_model
from cataloom.llm.pii.examples import generate_examples
from cataloom.llm.pii.masking import default_model, detect_pii, masked, train_model
from cataloom.llm.pii.patterns import luhn_sum, find_strict_spans
from cataloom.llm.pii.segments import FEATURE_BITS, candidates
from cataloom.llm.pii.tokens import TOKEN_CLASSES, Tokens
from cataloom.llm.queries import personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, generate_text
from tests.support.frames import assert_rows


def reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


TEXT_FRAGMENTS = [
    *"a_@.-+ ()09é",
    "1.2.",
    "255",
    "256",
    "b.cd",
    "4111111111111111",
    "0000",
    "+1 (555) 010-",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference(text):
    assert list(find_strict_spans(text)) == reference_spans(text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, *"\n\tÉ²😀\x00", "AT", "Ab"]), max_size=14
    ).map("".join)
)
def test_tokens_match_reference_regex(text):
    tokens = Tokens(text)
    matches = list(re.finditer(r"[^\W_]+|\S", text))
    token_indices = np.flatnonzero(tokens.line >= 0)
    assert list(zip(tokens.start[token_indices], tokens.end[token_indices])) == [
        match.span() for match in matches
    ]
    assert (
        len(tokens.line_starts)
        == len(tokens.line_ends)
        == sum(bool(line.strip()) for line in text.split("\n"))
    )
    for index, word in zip(token_indices, (match[0] for match in matches)):
        assert tokens.word[index] == Tokens(word.lower()).word.max()
        assert (TOKEN_CLASSES[tokens.kind[index]] == "digits") == (
            word.isascii() and word.isdigit()
        )
        if tokens.n_digits[index]:
            assert [sums[index] for sums in tokens.luhn] == [
                luhn_sum(word),
                luhn_sum(word + "0"),
            ]


def enumerate_segmentations(model, line):
    """Return every segmentation of a line as a (score, entity spans) pair."""
    tokens, candidates_by_start = Tokens(line), {}
    tokens.keep_words(model.vocabulary)
    for starts, ends, features in candidates(tokens, np.flatnonzero(tokens.line >= 0)):
        for start, end, scores in zip(starts, ends, model.scores(features)):
            candidates_by_start.setdefault(start, []).append((end, scores))

    def segment_from(position, previous_kind):
        if position == tokens.line_ends[0]:
            yield 0.0, []
            return
        yield from segment_from(position + 1, None)
        for end, scores in candidates_by_start.get(position, []):
            for kind, score in enumerate(scores):
                span = model.kinds[kind], tokens.start[position], tokens.end[end - 1]
                score += (
                    0 if previous_kind is None else model.follows[previous_kind, kind]
                )
                yield from (
                    (score + suffix_score, [span, *spans])
                    for suffix_score, spans in segment_from(end, kind)
                )

    return list(segment_from(tokens.line_starts[0], None))


def make_random_model(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(0.3, 0.5, (1 << FEATURE_BITS, 2))
    vocabulary = Tokens("call - now @ a").frequent_words(1)
    start_weights = np.zeros(1 << FEATURE_BITS)
    return span_model.SpanModel(
        ("x", "y"), vocabulary, weights, rng.normal(0, 2, (2, 2)), start_weights
    )


@pytest.mark.parametrize("seed", range(12))
def test_decode_finds_highest_scoring_segmentation(seed):
    model = make_random_model(seed)
    lines = ["so call 12-34 now or later", "a@b 7", "9"]
    expected = {
        (i, span)
        for i, line in enumerate(lines)
        for span in max(enumerate_segmentations(model, line))[1]
    }
    assert set(model.decode(lines)) == expected


def test_log_likelihood_gradient_matches_finite_differences():
    model = make_random_model(0)
    line = "call 12-34 now"
    gold_spans = [("x", 5, 8), ("y", 8, 10)]

    def log_likelihood():
        segmentations = enumerate_segmentations(model, line)
        return next(
            score for score, spans in segmentations if spans == gold_spans
        ) - np.logaddexp.reduce([s for s, _ in segmentations])

    features, gradient, transition_gradient = span_model._gradient(
        model, [(line, gold_spans)]
    )
    steepest = np.abs(gradient[:, 0]).argmax()
    baseline = log_likelihood()
    for params, index, derivative in [
        (model.weights, (features[steepest], 0), gradient[steepest, 0]),
        (model.follows, (0, 1), transition_gradient[0, 1]),
    ]:
        params[index] += 1e-6
        assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
            derivative, abs=1e-2
        )
        params[index] -= 1e-6


def test_precision_and_recall_on_held_out_examples():
    examples = list(generate_examples(1500, seed=1))
    gold_spans = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    predicted_spans = set(default_model().decode([line for line, _ in examples]))
    assert len(predicted_spans & gold_spans) > 0.98 * max(
        len(predicted_spans), len(gold_spans)
    )
    assert default_model().start_recall(examples) > 0.995


# Handwritten examples, with each entity annotated as {kind:value}.
SENTENCES = """
Mr. {name:O'Brien} and Ms. {name:McDonald} signed the lease on Tuesday.
In 1954 Supreme Court judges ruled against the school board.
Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted to copy it.
If you import "pkg.subpkg1" you will import "pkg.subpkg2.mod" as well.
Please send the parcel to {address:48 Orchard Lane}, and ring {phone:(415) 555-0132} when it ships.
According to Dr. {name:Amara Okafor}, the trial enrolled 1,204 patients between 2011 and 2014.
{name:Sarah Whitfield} moved from New York to Buenos Aires in 1998.
You can reach me at {email:tom dot hale at fastpost dot net} or on {phone:020 7946 0958}.
The High Court of Australia sat for 112 days. Wall Street barely noticed.
Her SSN is {national_id:078-05-1120}, which the form prints under Section 4.2.
Hello, my name is {name:Priya Raman} and I live at {address:2210 North Birch Avenue}.
Python 3.11.4 was released on 2023-06-06 with 14 Security Fixes.
The server answered from {ip:2001:db8:85a3::8a2e:370:7334} at 10:42:07.
Gestern hat Frau {name:Lindemann} mit Herrn Bürgermeister über die Neue Brücke gesprochen.
Mme {name:Lefèvre} habite à Lyon depuis 2004.
We met at the dot com fair, where 300 Small Businesses had stands.
Ask Prof. {name:Hartley-Jones} whether the Front-Cover Texts may be changed.
The invoice (no. 20481337) totals $1,499.00 and is due by 15/03/2024.
Write to {email:billing [at] acme [dot] com} if the amount is wrong.
The Golden Gate Bridge opened in 1937. It cost about 35 million dollars.
The award went to {name:John F. Mercer} and {name:Maria Gonçalves}.
Call {phone:312-555-0175} before 5 p.m. or use code U+00A0 in the template.
She paid with {card:4111 1111 1111 1111} and left. However, the bank declined it.
Sequence Types are described in Chapter 5, Common Sequence Operations in Chapter 6.
Mrs {name:Albright}’s garden at {address:7 Mill Road} won first prize.
Pi is roughly 3.141592653589793, and the ISBN is 978-0-306-40615-7.
Yesterday {name:Wei Zhang} presented the results to the European Central Bank.
""".strip().split("\n")


def test_precision_and_recall_on_handwritten_examples():
    lines, gold_spans = [], set()
    for i, line in enumerate(SENTENCES):
        while annotation := re.search(r"\{(\w+):(.*?)}", line):
            gold_spans.add(
                (
                    i,
                    (
                        annotation[1],
                        annotation.start(),
                        annotation.start() + len(annotation[2]),
                    ),
                )
            )
            line = line.replace(annotation[0], annotation[2], 1)
        lines.append(line)
    predicted_spans = set(default_model().decode(lines))
    assert len(predicted_spans & gold_spans) >= 0.9 * max(
        len(predicted_spans), len(gold_spans)
    )


def test_model_learns_names_without_titles():
    def make_example(seed: int) -> tuple[str, list]:
        prefix = f"{generate_text(seed, seed % 5)} the patient "
        name = generate_text(-seed - 1, 2, "fr").title()
        hospital = generate_text(seed, 2, "de").title()
        return f"{prefix}{name} was admitted to {hospital}", [
            ("name", len(prefix), len(prefix + name))
        ]

    model = span_model.fit(map(make_example, range(600)))
    held_out = [make_example(seed) for seed in range(600, 700)]
    assert sorted(model.decode([text for text, _ in held_out])) == [
        (i, spans[0]) for i, (_, spans) in enumerate(held_out)
    ]


def test_fit_warns_with_count_of_invalid_spans():
    invalid_spans = [
        ("long", 4, 43),
        ("broken", 2, 5),
        ("blank", 1, 2),
        ("outside", 90, 95),
        ("again", 0, 3),
    ]
    with pytest.warns(UserWarning, match="^5 spans"):
        assert span_model.fit(
            [("a b\n" + "c " * 20, [("fine", 0, 1), *invalid_spans])]
        ).kinds == ("fine",)


@pytest.mark.parametrize("piece_chars", [1, 50, 700])
def test_decode_is_independent_of_chunk_size(piece_chars):
    lines = [line for line, _ in generate_examples(60, seed=3)]
    texts = [" ".join(lines), "", " " * 900, f"  {''.join(lines[:25])}  ", *lines[:5]]
    # The random model predicts adjacent entities everywhere, including across every chunk boundary.
    for model in (default_model(), make_random_model(0)):
        expected = list(model.decode(texts, piece_chars=10**6))
        assert (
            list(model.decode(texts, piece_chars=piece_chars)) == expected
            and len(expected) > 30
        )


def test_peak_memory_stays_bounded_on_long_numeric_text():
    def measure_peak_bytes(n_numbers):
        model = default_model()
        text = " | ".join(str(n % 97) for n in range(n_numbers))
        tracemalloc.start()
        try:
            list(model.decode([text], piece_chars=1000))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(5000) < 1.5 * measure_peak_bytes(1000)


def test_masks_strict_and_model_matches_but_preserves_non_pii(frame):
    pii_cases = {
        "😀 mail ann.lee@post.example.com.": "😀 mail <EMAIL>.",
        "write to ann [at] example [dot] org\nor call (212) 555-0147 today": "write to <EMAIL>\nor call <PHONE> today",
        "ask Dr. Ilse Brandt about 10.0.0.1": "ask Dr. <NAME> about <IP>",
        "both +1 (212) 555-0147 4111111111111111 here": "both <PHONE> <CARD> here",
        "4111111111111111@example.com": "<EMAIL>",
        "x" * 300_000 + " a@b.cd": "x" * 300_000 + " <EMAIL>",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "on 2024-05-17 at 10:30, version 2.0. Then 4111111111111112 or 300.1.2.3",
        "7" * 50_000,
    ]
    cases = [
        *pii_cases.items(),
        *((text, text) for text in non_pii_texts + non_pii_texts[:2]),
    ]
    assert_rows(
        frame([case[:1] for case in cases], "text string").select(
            "text", masked("text")
        ),
        cases,
    )


def test_detect_pii_overwrites_existing_spans_column(frame):
    schema = "text string, spans int, _spare int"
    detected_df = detect_pii(
        frame([("é 4111111111111111@a.bc", 1, 2), (None, 3, 4)], schema)
    )
    assert_rows(
        detected_df.drop("text"),
        [([("email", 2, 23, True), ("card", 2, 18, True)], 2), ([], 4)],
    )
    assert_rows(detect_pii(frame([], TEXTS_SCHEMA)), [])


def test_model_learns_new_entity_types_from_labelled_rows(frame):
    rows = [
        (
            f"badge KX-{n:04} {generate_text(n, 3)} room {n}",
            [("badge", 6, 13), (None, 0, 1)],
        )
        for n in range(200)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = train_model(frame([*rows, (None, []), ("1", None)], schema), max_rows=150)
    assert list(model.decode(["badge KX-0777 in room 5"])) == [(0, ("badge", 6, 13))]
    assert list(span_model.fit([]).decode(["a 1"])) == []


def test_report_counts_and_hashes_strict_matches(spark, sample_tables):
    texts = dict(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = personal_data(spark, sample_tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = sorted(reference_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert sum(bool(row.spans) and not any(row[1:5]) for row in rows) <= len(rows) / 500
