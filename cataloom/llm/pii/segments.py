"""Candidate segments and their features. A segment is up to ``MAX_TOKENS`` consecutive tokens within one line.

Every token has a few cheap features, which a classifier uses to predict whether an entity may start there.
Span-level features are then extracted for the segments that begin at those candidate starts.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cataloom.llm.pii.tokens import TOKEN_CLASSES, PADDING, Tokens

MAX_TOKENS = 16
FEATURE_BITS = 18
CHUNK_CHARS = 1 << 17

# The segments for one start token take about 10 KB of memory.
_STARTS_PER_BATCH = 1024
# Matches more tokens than a segment and its feature window can cover.
_CONTEXT = re.compile(rf"(?:\s*+(?:[^\W_]++|\S)){{0,{MAX_TOKENS + PADDING + 2}}}\s*+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextChunk(NamedTuple):
    """A chunk of text starting at ``offset``. It owns the segments for which ``after < end <= until``."""

    text: str
    offset: int
    after: int
    until: int


def pieces(text: str, chunk_chars: int) -> Iterator[TextChunk]:
    """Split a text about every ``chunk_chars`` characters, with enough overlap on both sides to preserve all features."""
    offset = owned_start = 0
    while owned_start < len(text):
        next_offset = min(owned_start + chunk_chars, len(text))
        owned_end = _CONTEXT.match(text, next_offset).end()
        yield TextChunk(
            text[offset : _CONTEXT.match(text, owned_end).end()],
            offset,
            owned_start,
            owned_end,
        )
        offset, owned_start = next_offset, owned_end


def start_features(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield feature indices for all tokens, one array per template, using up to ``PADDING`` tokens on either side."""
    words, classes, shapes = (
        {offset: np.roll(values, -offset) for offset in offsets}
        for values, offsets in (
            (tokens.word, range(-2, 4)),
            (tokens.kind * 2 + tokens.spaced, range(-2, 5)),
            (tokens.shape * 2 + tokens.spaced, range(3)),
        )
    )

    def encode_class_ngram(first: int, last: int) -> np.ndarray:
        return sum(
            classes[offset] << 6 * (offset - first) for offset in range(first, last + 1)
        )

    templates = (
        *(word + (classes[0] << 56) for word in words.values()),
        *(
            encode_class_ngram(first, last)
            for first, last in ((0, 0), (-2, 0), (-1, 1), (0, 2), (1, 3), (2, 4))
        ),
        shapes[0] | shapes[1] << 16 | shapes[2] << 32,
    )
    return (
        _to_feature_indices((values + np.uint64(idx << 48)) * _HASH_MULTIPLIER)
        for idx, values in enumerate(templates)
    )


def candidates(
    tokens: Tokens, start_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (start boundaries, end boundaries, feature rows) for segments starting at ``start_indices``."""
    for batch_start in range(0, len(start_indices), _STARTS_PER_BATCH):
        first = start_indices[batch_start : batch_start + _STARTS_PER_BATCH, None]
        last = np.minimum(first + np.arange(MAX_TOKENS), len(tokens.line) - PADDING)
        same_line = tokens.line[last] == tokens.line[first]
        hashes = (
            _hash(idx, *parts)
            for idx, parts in enumerate(_span_templates(tokens, first, last))
        )
        features = [
            _to_feature_indices(np.broadcast_to(values, last.shape)[same_line])
            for values in hashes
        ]
        yield np.broadcast_to(first, last.shape)[same_line], last[
            same_line
        ] + 1, np.stack(features, axis=1)


def _span_templates(
    tokens: Tokens, first: np.ndarray, last: np.ndarray
) -> tuple[tuple, ...]:
    """Return the span-level feature templates. Arrays have one row per start token and one column per span length."""

    def encode_class_spacing(indices: np.ndarray) -> np.ndarray:
        return tokens.kind[indices] * 2 + tokens.spaced[indices]

    word = tokens.word
    kind = tokens.kind
    length = np.arange(1, MAX_TOKENS + 1, dtype=np.uint64)
    inner_space = tokens.spaced[last] * (length > 1)
    shape_hash, class_hash = (
        _hash(values[last], inner_space, length).cumsum(axis=1)
        for values in (tokens.shape, kind)
    )
    class_bitmask = np.bitwise_or.accumulate(np.uint64(1) << kind[last], axis=1)
    n_digits, n_spaces_capped = tokens.n_digits[last].cumsum(axis=1), np.minimum(
        inner_space.cumsum(axis=1), 6
    )
    # Whether a token's digits fall at even positions from the end depends on the parity of the span's digit count.
    luhn = (
        np.where(n_digits % 2 == parity, *(sums[last] for sums in tokens.luhn)).cumsum(
            axis=1
        )
        for parity in (1, 0)
    )
    passes_luhn, n_digits = np.where(n_digits % 2, *luhn) % 10 == 0, np.minimum(
        n_digits, 20
    )
    in_prose = (
        inner_space
        * (kind[last] == TOKEN_CLASSES.index("lower"))
        * (kind[last - 1] == TOKEN_CLASSES.index("lower"))
    )
    first_class = encode_class_spacing(first)
    last_class = kind[last]
    return (
        (shape_hash,),
        (class_hash,),
        (class_hash, np.maximum.accumulate(tokens.exceeds_byte[last], axis=1)),
        (class_bitmask,),
        (class_bitmask, n_spaces_capped),
        (class_bitmask, length),
        (class_bitmask, n_digits),
        (n_digits, passes_luhn),
        (n_spaces_capped, length),
        (np.maximum.accumulate(in_prose, axis=1),),
        (word[first], length > 1),
        (word[first], class_bitmask),
        (word[last], length > 1),
        (word[last], class_bitmask),
        (word[last - 1], last_class, length > 2),
        (
            tokens.shape[first],
            tokens.shape[first + 1],
            tokens.spaced[first + 1],
            length > 1,
        ),
        (tokens.shape[last], tokens.spaced[last], tokens.shape[last - 1], length > 1),
        (first_class, word[first - 1]),
        (first_class, word[first - 2], word[first - 1]),
        (first_class, kind[first - 2], kind[first - 1]),
        (
            first_class,
            encode_class_spacing(first - 1),
            kind[first - 2] * (1 - tokens.spaced[first]),
        ),
        (last_class, encode_class_spacing(last + 1)),
        # Tokens that follow the span without whitespace, such as the rest of a longer number.
        (
            last_class,
            _hash(encode_class_spacing(last + 1), encode_class_spacing(last + 2))
            * (1 - tokens.spaced[last + 1]),
        ),
    )


def _hash(*parts) -> np.ndarray:
    hashes = np.ones(1, np.uint64)
    for part in parts:
        hashes = (
            (hashes ^ hashes >> 31) + np.asarray(part, np.uint64)
        ) * _HASH_MULTIPLIER
    return hashes


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - FEATURE_BITS).view(np.int64)
