"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004) over candidate segments.

Each line is segmented into entities and single non-entity tokens. An entity's score is the sum of its span-level
feature weights for its kind, plus a transition weight if another entity directly precedes it. Non-entity tokens
score zero. Training maximizes the conditional log-likelihood by gradient ascent, and decoding finds the
highest-scoring segmentation.
"""

import warnings
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np

from cataloom.llm.pii.segments import (
    FEATURE_BITS,
    MAX_TOKENS,
    CHUNK_CHARS,
    candidates,
    pieces,
)
from cataloom.llm.pii.starts import fit_start_classifier, find_candidate_starts
from cataloom.llm.pii.tokens import Tokens

Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]
_LINES_PER_STEP = 48
_LEARNING_RATE = 0.7
# Negative bias on every entity score, so that spans unlike anything seen in training are not tagged.
_PRIOR = -7.0
# Rarer words are mapped to the unknown word during training, so the model learns to handle out-of-vocabulary words.
_MIN_WORD_COUNT = 4


@dataclass(frozen=True)
class SpanModel:
    """The vocabulary, feature weights per kind, transition weights (``follows``) and start classifier weights."""

    kinds: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray
    follows: np.ndarray
    start_weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum((self.weights.take(column, axis=0) for column in features.T), _PRIOR)

    def decode(
        self, texts: Sequence[str], piece_chars: int = CHUNK_CHARS
    ) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each entity in the highest-scoring segmentation of each full text.

        The chunk size ``piece_chars`` bounds memory use for tokens and features, and does not affect the results.
        """
        offsets = _origins(texts)
        for start, end, kind in self._best_cut(
            self._segments("\n".join(texts), piece_chars)
        ):
            text_idx = bisect_right(offsets, start) - 1
            yield text_idx, (
                self.kinds[kind],
                start - offsets[text_idx],
                end - offsets[text_idx],
            )

    def start_recall(self, examples: Sequence[Example]) -> float:
        """Return the fraction of labelled entities whose first token passes the start classifier."""
        tokens, entities = _align_spans_to_tokens(examples)
        tokens.keep_words(self.vocabulary)
        return np.isin(
            [first for first, _, _ in entities],
            find_candidate_starts(tokens, self.start_weights),
        ).mean()

    def _segments(self, text: str, piece_chars: int) -> Iterator[tuple]:
        """Yield candidate entities as (end, previous token's end, kind, score, start), sorted by end."""
        # Below this score, labelling the tokens as non-entities is always better, regardless of adjacent entities.
        min_score = -2 * np.abs(self.follows).max(initial=0)
        for chunk in pieces(text, piece_chars):
            tokens, segments = Tokens(chunk.text), []
            tokens.keep_words(self.vocabulary)
            for start_indices, end_indices, features in candidates(
                tokens, find_candidate_starts(tokens, self.start_weights)
            ):
                scores = self.scores(features)
                rows, kinds = np.nonzero(scores > min_score)
                first = start_indices[rows]
                last = end_indices[rows] - 1
                starts = chunk.offset + tokens.start[first]
                ends = chunk.offset + tokens.end[last]
                prev_ends = np.where(
                    tokens.line[first - 1] < 0,
                    starts,
                    chunk.offset + tokens.end[first - 1],
                )
                columns = ends, prev_ends, kinds, scores[rows, kinds], starts
                owned_by_chunk = (chunk.after < ends) & (ends <= chunk.until)
                segments += zip(
                    *(column[owned_by_chunk].tolist() for column in columns)
                )
            yield from sorted(segments)

    def _best_cut(self, segments: Iterable[tuple]) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, kind) for the highest-scoring non-overlapping segments (Viterbi), in reverse order."""
        # A path is (score, last entity, previous path).
        ends = [-1]
        best_paths = [(0.0, None, None)]
        paths_by_end = {}
        for end, prev_end, kind, score, start in segments:
            prev_path = best_paths[bisect_left(ends, prev_end) - 1]
            prefix_score = prev_path[0]
            for adjacent_path in paths_by_end.get(prev_end, ()):
                if (
                    candidate_score := adjacent_path[0]
                    + float(self.follows[adjacent_path[1][2], kind])
                ) > prefix_score:
                    prefix_score = candidate_score
                    prev_path = adjacent_path
            path = prefix_score + score, (start, end, kind), prev_path
            paths_by_end.setdefault(end, []).append(path)
            if len(paths_by_end) > MAX_TOKENS + 1:
                del paths_by_end[min(paths_by_end)]
            if path[0] > best_paths[-1][0]:
                ends.append(end)
                best_paths.append(path)

        _, entity, prev_path = best_paths[-1]
        while entity:
            yield entity
            _, entity, prev_path = prev_path


def fit(examples: Iterable[Example], n_epochs: int = 1) -> SpanModel:
    """Train a model with AdaGrad on full texts and their labelled entities.

    An entity must have between one and ``MAX_TOKENS`` tokens, lie within one line and not overlap an earlier entity.
    Other entities are skipped, and a warning reports how many.
    """
    examples = list(examples)
    lines = [
        line for text, spans in examples for line in _split_into_lines(text, spans)
    ]
    tokens, entities = _align_spans_to_tokens(lines)
    if n_skipped := sum(len(spans) for _, spans in examples) - len(entities):
        warnings.warn(
            f"{n_skipped} spans are empty, too long, across lines or overlapping.",
            stacklevel=2,
        )
    kinds = tuple(sorted({kind for _, _, kind in entities}))
    vocabulary = tokens.frequent_words(_MIN_WORD_COUNT)
    tokens.keep_words(vocabulary)
    start_weights = fit_start_classifier(
        tokens, np.array([first for first, _, _ in entities], np.int64)
    )

    initial_weights = np.zeros((1 << FEATURE_BITS, len(kinds))), np.zeros(
        (len(kinds), len(kinds))
    )
    model = SpanModel(kinds, vocabulary, *initial_weights, start_weights)
    feature_sq_grads = np.full_like(model.weights, 0.1)
    transition_sq_grads = np.full_like(model.follows, 100.0)
    for batch in batched(
        lines * n_epochs if kinds else (), min(_LINES_PER_STEP, len(lines) // 20 + 1)
    ):
        features, gradient, transition_gradient = _gradient(model, batch)
        feature_sq_grads[features] += gradient**2
        model.weights[features] += (
            _LEARNING_RATE * gradient / np.sqrt(feature_sq_grads[features])
        )
        transition_sq_grads += transition_gradient**2
        model.follows[:] += (
            _LEARNING_RATE * transition_gradient / np.sqrt(transition_sq_grads)
        )
    # Quantize to multiples of 1/256 so that sums are exact and a line decodes the same regardless of its batch.
    trained_weights = model.weights, model.follows, start_weights
    return SpanModel(
        kinds,
        vocabulary,
        *(
            (np.round(values * 256) / 256).astype(np.float32)
            for values in trained_weights
        ),
    )


def _origins(texts: Iterable[str]) -> list[int]:
    """Return the start offset of each text when the texts are joined with newlines."""
    return list(accumulate((len(text) + 1 for text in texts), initial=0))


def _split_into_lines(text: str, spans: Sequence[Span]) -> Iterator[Example]:
    """Split a text into non-blank lines, each paired with the spans it fully contains."""
    lines = text.split("\n")
    offsets = _origins(lines)
    spans_by_line = [[] for _ in lines]
    for kind, start, end in spans:
        if (
            0 <= start < len(text)
            and end < offsets[(line_number := bisect_right(offsets, start))]
        ):
            spans_by_line[line_number - 1].append(
                (kind, start - offsets[line_number - 1], end - offsets[line_number - 1])
            )
    return ((line, spans) for line, spans in zip(lines, spans_by_line) if line.strip())


def _align_spans_to_tokens(
    examples: Sequence[Example],
) -> tuple[Tokens, list[tuple[int, int, str]]]:
    """Return the tokens of all examples, and (start boundary, end boundary, kind) for each valid entity segment."""
    tokens = Tokens("\n".join(text for text, _ in examples))
    entities = []
    prev_end = 0
    non_padding = np.flatnonzero(tokens.line >= 0)
    starts = tokens.start[non_padding]
    ends = tokens.end[non_padding]
    for offset, (_, spans) in zip(_origins(text for text, _ in examples), examples):
        for kind, start, end in sorted(spans, key=lambda span: span[1:]):
            span_tokens = non_padding[
                ends.searchsorted(offset + start, "right") : starts.searchsorted(
                    offset + end
                )
            ]
            if (
                start < end
                and 0 < len(span_tokens) <= MAX_TOKENS
                and span_tokens[0] >= prev_end
            ):
                entities.append((span_tokens[0], prev_end := span_tokens[-1] + 1, kind))
    return tokens, entities


def _gradient(model: SpanModel, batch: Sequence[Example]) -> tuple[np.ndarray, ...]:
    """Return the active feature indices, and the feature and transition gradients (observed minus expected counts)."""
    tokens, entities = _align_spans_to_tokens(batch)
    tokens.keep_words(model.vocabulary)
    required_starts = [*tokens.line_starts, *(first for first, _, _ in entities)]
    candidate_batches = candidates(
        tokens,
        np.union1d(find_candidate_starts(tokens, model.start_weights), required_starts),
    )
    starts, ends, features = map(np.concatenate, zip(*candidate_batches))
    # Indexed by [end boundary, segment length - 1, label]; label 0 means non-entity.
    scores = np.full(
        (len(tokens.line) + MAX_TOKENS, MAX_TOKENS, len(model.kinds) + 1), -np.inf
    )
    scores[:, 0, 0], scores[ends, ends - starts - 1, 1:] = 0, model.scores(features)
    score_gradient, transition_gradient = (
        -probs for probs in _marginals(tokens, scores, np.pad(model.follows, (1, 0)))
    )

    label_by_end = {}
    for first, end, kind in entities:
        label = label_by_end[end] = model.kinds.index(kind) + 1
        score_gradient[end, end - first - 1, label] += 1
        transition_gradient[label_by_end.get(first, 0), label] += 1

    residuals = score_gradient[ends, ends - starts - 1, 1:]
    is_significant = np.abs(residuals).max(axis=1) > 1e-4
    active_features, inverse_indices = np.unique(
        features[is_significant], return_inverse=True
    )
    repeated = np.repeat(residuals[is_significant], features.shape[1], axis=0)
    gradient = np.stack(
        [
            np.bincount(inverse_indices.ravel(), column, len(active_features))
            for column in repeated.T
        ],
        axis=1,
    )
    return active_features, gradient, transition_gradient[1:, 1:]


def _marginals(
    tokens: Tokens, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on all lines at once, returning segment probabilities and expected transition counts."""
    logsumexp = np.logaddexp.reduce
    lengths = np.arange(1, MAX_TOKENS + 1)
    n_tokens = tokens.line_ends - tokens.line_starts
    # Forward (alpha) and backward (beta) log sums at each boundary, indexed by the label that ends or starts there.
    alpha_end, alpha_start, beta_end, beta_start = np.full(
        (4, len(scores), len(transitions)), -np.inf
    )
    alpha_start[tokens.line_starts] = beta_end[tokens.line_ends] = 0
    for step in range(1, n_tokens.max() + 1):
        idx = tokens.line_starts[n_tokens >= step] + step
        alpha_end[idx] = logsumexp(
            alpha_start[idx[:, None] - lengths] + scores[idx], axis=1
        )
        alpha_start[idx] = logsumexp(alpha_end[idx, :, None] + transitions, axis=1)
        idx = tokens.line_ends[n_tokens >= step] - step
        beta_start[idx] = logsumexp(
            scores[idx[:, None] + lengths, lengths - 1]
            + beta_end[idx[:, None] + lengths],
            axis=1,
        )
        beta_end[idx] = logsumexp(transitions + beta_start[idx, None, :], axis=2)

    log_z = logsumexp(alpha_end[tokens.line_ends], axis=1)[
        np.pad(tokens.line, (1, MAX_TOKENS - 1)), None, None
    ]
    starts = np.arange(len(scores))[:, None] - lengths
    segment_probs = np.exp(alpha_start[starts] + scores + beta_end[:, None, :] - log_z)
    return segment_probs, np.exp(
        alpha_end[:, :, None] + transitions + beta_start[:, None, :] - log_z
    ).sum(axis=0)
