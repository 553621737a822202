"""Finding and masking personal data in documents, in one pass without a shuffle."""

from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloom.llm.frames import with_struct_fields
from cataloom.llm.pii.examples import generate_examples
from cataloom.llm.pii.patterns import PREFILTER_PATTERN, KINDS, find_strict_spans
from cataloom.llm.pii.span_model import SpanModel, fit
from cataloom.llm.texts import map_texts

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, is_strict: boolean>>"


@cache
def default_model(n_lines: int = 12_000) -> SpanModel:
    """A model trained on generated lines.

    Beyond the strict patterns it knows spelt-out e-mail addresses, IPv6, national phone numbers, numbers that
    run into each other, and the kinds ``national_id``, ``address`` and ``name``. It knows a name after a title or
    label, or by a common given name.
    """
    return fit(generate_examples(n_lines))


def train_model(
    labelled: DataFrame, max_rows: int = 20_000, n_epochs: int = 3
) -> SpanModel:
    """Fit a model to at most ``max_rows`` distinct rows of ``text`` and ``spans`` of ``kind``, ``start`` and ``end``.

    Rows with a null text or null spans, and spans with a null field, are left out. A warning counts the other spans
    that ``fit`` cannot learn.
    """
    known = "span.kind IS NOT NULL AND span.start IS NOT NULL AND span.end IS NOT NULL"
    spans = f"transform(filter(spans, span -> {known}), span -> struct(span.kind, span.start, span.end)) AS spans"
    rows = labelled.selectExpr("text", spans).dropna().distinct()
    sample = rows.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    return fit(
        ((text, [tuple(span) for span in spans]) for text, spans in sample), n_epochs
    )


def detect_pii(
    docs: DataFrame, model: SpanModel | None = None, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``spans``: the ``kind``, ``start`` and ``end`` of each find, in code points, the end exclusive.

    All matches of the strict patterns are there, marked ``is_strict``, even if they overlap. The model adds the
    entities that those do not already cover. Spans are ordered by start, and then email, ip, card, phone and
    the model's further kinds. A null or empty text has none. Every row stays, repeats too, and an empty table gives
    none. The model reads every token of a text, a piece at a time, so a long text takes a few times its own size.
    """
    model = model or default_model()
    return with_struct_fields(
        docs,
        map_texts(
            text_column, f"spans {_SPANS_SCHEMA}", lambda: partial(_detect_spans, model)
        ),
    )


def masked(text: Column | str, model: SpanModel | None = None) -> Column:
    """The text with each span of ``find_personal_data`` replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans become one mask, named after the first. A text without spans, or null, stays as it is.
    """
    model = model or default_model()
    return F.coalesce(
        map_texts(text, "masked string", lambda: partial(_mask_texts, model))["masked"],
        text,
    )


def _detect_spans(model: SpanModel, bodies: list[bytes]) -> list[list]:
    texts = [body.decode(errors="replace") for body in bodies]
    spans = [[] for _ in bodies]
    covered = {}
    may_match = pc.match_substring_regex(
        pa.array(bodies, pa.large_binary()), PREFILTER_PATTERN
    )
    for number in pc.indices_nonzero(may_match).to_pylist():
        covered[number] = bytearray(len(texts[number]))
        for kind, start, end in find_strict_spans(texts[number]):
            spans[number].append((kind, start, end, True))
            covered[number][start:end] = b"\1" * (end - start)

    for number, (kind, start, end) in model.decode(texts):
        if number not in covered or not all(covered[number][start:end]):
            spans[number].append((kind, start, end, False))
    kinds = (*KINDS, *model.kinds)
    return [
        [
            sorted(found, key=lambda span: (span[1], kinds.index(span[0]), span[2]))
            for found in spans
        ]
    ]


def _mask_texts(model: SpanModel, bodies: list[bytes]) -> list[list]:
    """Only the texts that change are sent back."""
    results = []
    for body, spans in zip(bodies, *_detect_spans(model, bodies)):
        text = spans and body.decode(errors="replace")
        pieces = []
        done = 0
        for kind, start, end, _ in spans:
            if start >= done:
                pieces += [text[done:start], f"<{kind.upper()}>"]
            done = max(done, end)
        results.append("".join([*pieces, text[done:]]) if spans else None)
    return [results]
