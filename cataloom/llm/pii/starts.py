"""A lightweight classifier that prunes tokens very unlikely to start an entity before the span model runs."""

import numpy as np

from cataloom.llm.pii.segments import FEATURE_BITS, start_features
from cataloom.llm.pii.tokens import Tokens

# Log-odds threshold above which a token is kept. A token with only unseen features scores 0.
_MIN_SCORE = -5.0
# A false negative (a missed entity) costs far more than a false positive (an extra candidate).
_POSITIVE_CLASS_WEIGHT = 10.0
_TOKENS_PER_STEP = 256
_MIN_STEPS = 300


def find_candidate_starts(tokens: Tokens, weights: np.ndarray) -> np.ndarray:
    """Return the indices of tokens that may start an entity."""
    scores = sum(map(weights.take, start_features(tokens)))
    return np.flatnonzero((scores > _MIN_SCORE) & (tokens.line >= 0))


def fit_start_classifier(tokens: Tokens, start_indices: np.ndarray) -> np.ndarray:
    """Return logistic regression weights, fitted with AdaGrad, with the tokens at ``start_indices`` as positives."""
    features = np.stack(list(start_features(tokens)), axis=1, dtype=np.int32)
    is_start = np.zeros(len(tokens.line))
    is_start[start_indices] = 1
    weights = np.zeros(1 << FEATURE_BITS)
    sq_grads = np.ones(1 << FEATURE_BITS)
    shuffled = np.random.default_rng(0).permutation(np.flatnonzero(tokens.line >= 0))
    n_steps = max(_MIN_STEPS, 2 * len(shuffled) // _TOKENS_PER_STEP)
    for batch in np.resize(shuffled, (n_steps, _TOKENS_PER_STEP)):
        probs = 1 / (1 + np.exp(-weights[features[batch]].sum(axis=1)))
        errors = np.where(is_start[batch], _POSITIVE_CLASS_WEIGHT * (1 - probs), -probs)
        active_features, inverse_indices = np.unique(
            features[batch], return_inverse=True
        )
        gradient = np.bincount(
            inverse_indices.ravel(), np.repeat(errors, features.shape[1])
        )
        sq_grads[active_features] += gradient**2
        weights[active_features] += gradient / np.sqrt(sq_grads[active_features]) / 2
    return weights
