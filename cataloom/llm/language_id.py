"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labelled rows and draws a bounded training sample. The weights are
fitted to that sample with follow-the-regularised-leader (FTRL) and elastic-net penalties (McMahan et al., KDD 2013),
which leaves most of them zero. Part of the sample is held out to calibrate the probabilities by temperature
scaling (Guo et al., ICML 2017). Prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import aliased_columns
from cataloom.llm.frames import with_struct_fields
from cataloom.llm.packed import is_run_start
from cataloom.llm.texts import chunk_slices, map_texts, utf8
from cataloom.session import register_pickle_by_value
from cataloom.workspace import materialize

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_LETTER = regex.compile(r"\p{L}")
_IN_WORD = regex.compile(r"[\p{L}\p{M}]")
_SPACE = ord(" ")
# Counting n-grams takes about 50 bytes per character, so limit how many characters are processed at a time.
_SLICE_CHARS = 1 << 20
_EXCERPT_CHARS = (8, 16, 32, 64, 128)
_CALIBRATION_MODULUS = 5
_MIN_STEPS = 4_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, bounded in size by the number of hashed features times the number of languages."""

    languages: tuple[str, ...]
    idf: np.ndarray
    # Indices of the features with a non-zero weight, and their weights per language.
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def train(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_rows: int = 4_000,
    learning_rate: float = 2.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null label and a text containing at least one letter.

    The weights are fitted to at most ``max_rows`` distinct full texts, with an equal quota per language. Raises
    ``ValueError`` if there are more languages than ``max_rows``. Each text is augmented with a short excerpt so that
    training and calibration also cover short texts. The model is independent of row order and partitioning.
    """
    register_pickle_by_value()
    rows = labelled.select(
        F.col(label_column).cast("string").alias("label"),
        F.col(text_column).alias("text"),
    )
    rows = rows.filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    idf = _inverse_document_frequencies(rows)
    schema = (
        "label string, draw bigint, is_excerpt boolean, features binary, values binary"
    )
    examples = (
        _sample_per_language(rows, max_rows)
        .mapInArrow(partial(_build_examples, idf), schema)
        .collect()
    )
    examples.sort(key=lambda example: (example.draw, example.label, example.is_excerpt))

    languages = tuple(sorted({example.label for example in examples}))
    train_set = []
    holdout_set = []
    n_texts = dict.fromkeys(languages, 0)
    for label, _, is_excerpt, features, values in examples:
        n_texts[label] += not is_excerpt
        example = (
            np.frombuffer(features, np.int32),
            np.frombuffer(values, np.float32),
            languages.index(label),
        )
        (train_set if n_texts[label] % _CALIBRATION_MODULUS else holdout_set).append(
            example
        )
    features, weights = _fit_ftrl(train_set, len(languages), learning_rate, l1, l2)
    slots, table = _weight_table(features, weights)
    logits = np.array(
        [table[:, slots[features]] @ values for features, values, _ in holdout_set]
    )
    return LanguageModel(
        languages,
        idf,
        features,
        weights,
        _fit_temperature(logits, [label for *_, label in holdout_set]),
    )


def predict(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, using the full text as the only input.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties resolve to the first language in code point order. All rows are preserved, including duplicates, and empty
    input returns no rows. Long texts are processed in slices.
    """
    return with_struct_fields(
        docs,
        map_texts(
            text_column, "lang_pred string, score double", partial(_Predictor, model)
        ),
    )


class _Predictor:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._slots, self._table = _weight_table(model.features, model.weights)

    def __call__(self, texts: list[bytes]) -> list:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        text_indices, starts, features, values = _tf_idf(
            _decode_texts(texts), self._model.idf
        )
        if len(text_indices) and self._model.languages:
            slots = self._slots[features]
            logits = np.stack(
                [
                    np.add.reduceat(weights[slots] * values, starts)
                    for weights in self._table
                ],
                axis=1,
            )
            probs = np.exp(_log_softmax(logits.astype(float) / self._model.temperature))
            labels[text_indices] = np.array(self._model.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[text_indices] = probs.max(axis=1)
        return [labels, scores]


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _ngram_counts(
    texts: list[str], slice_chars: int = _SLICE_CHARS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct n-gram's text index, feature and count, sorted by text. Skips texts without letters."""

    def merge_counts(left: tuple, right: tuple) -> tuple:
        keys, inverse = np.unique(np.r_[left[0], right[0]], return_inverse=True)
        return keys, np.bincount(inverse, np.r_[left[1], right[1]]).astype(np.int64)

    keys, counts = reduce(
        merge_counts,
        (
            np.unique(keys, return_counts=True)
            for keys in _ngram_keys(texts, slice_chars)
        ),
    )
    return (
        (keys >> _FEATURE_BITS).astype(np.int32),
        (keys % _N_FEATURES).astype(np.int32),
        counts,
    )


def _ngram_keys(texts: list[str], slice_chars: int) -> Iterator[np.ndarray]:
    """Yield each slice's n-gram keys, with the text index in the high bits and the feature in the low bits.

    Separators between words are collapsed to a single space.
    """
    # 32-bit keys sort twice as fast as 64-bit keys.
    key_type = np.uint32 if len(texts) * _N_FEATURES <= 1 << 32 else np.uint64
    text_indices = [i for i, text in enumerate(texts) if _LETTER.search(text)]
    joined = "".join(f" {texts[i]} " for i in text_indices)
    offsets = np.cumsum([0, *(len(texts[i]) + 2 for i in text_indices)])
    chars = np.zeros(0, np.uint32)
    text_bits = np.zeros(0, key_type)
    for start in range(0, max(len(joined), 1), slice_chars):
        n_overlap = len(chars)
        lengths = np.diff(offsets.clip(start, start + slice_chars))
        chars = np.r_[
            chars, _normalize_code_points(joined[start : start + slice_chars])
        ]
        text_bits = np.r_[
            text_bits,
            np.repeat(np.array(text_indices, key_type) << _FEATURE_BITS, lengths),
        ]
        keep_mask = (chars != _SPACE) | is_run_start(chars) | is_run_start(text_bits)
        chars = chars[keep_mask]
        text_bits = text_bits[keep_mask]

        keys = []
        hashes = np.zeros(len(chars) + 1, np.uint32)
        for prefix_len in range(_MAX_NGRAM_LENGTH):
            hashes = ((hashes ^ hashes >> 15)[:-1] + chars[prefix_len:]) * np.uint32(
                0x9E3779B1
            )
            is_new = text_bits[prefix_len:] == text_bits[: len(hashes)]
            is_new[: max(n_overlap - prefix_len, 0)] = False
            keys.append((text_bits[prefix_len:] | hashes >> 32 - _FEATURE_BITS)[is_new])
        yield np.concatenate(keys)
        chars = chars[1 - _MAX_NGRAM_LENGTH :]
        text_bits = text_bits[1 - _MAX_NGRAM_LENGTH :]


def _normalize_code_points(text: str) -> np.ndarray:
    """Return lower-cased code points, replacing anything other than a letter or mark with a space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    translation = np.full(len(counts), _SPACE, np.uint32)
    for char in filter(_IN_WORD.match, map(chr, np.flatnonzero(counts))):
        translation[ord(char)] = ord(char.lower()[0])
    return translation[code_points]


def _tf_idf(texts: list[str], idf: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the indices of texts with features, their start offsets, the features and L2-normalised TF-IDF values."""
    text_indices, features, counts = _ngram_counts(texts)
    starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    values /= np.sqrt(np.bincount(text_indices, values * values)).astype(np.float32)[
        text_indices
    ]
    return text_indices[starts], starts, features, values


def _inverse_document_frequencies(rows: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over all rows. Each task aggregates into one array, whose last element counts the texts."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for chunk in chunk_slices(batch["text"]):
                np.add.at(
                    counts,
                    _ngram_counts(_decode_texts(batch["text"][chunk].to_pylist()))[1],
                    1,
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = rows.select(utf8("text").alias("text")).mapInArrow(
        count_frequencies, "feature bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(*aliased_columns(n="sum(n)")).toArrow()
    )
    counts = np.zeros(_N_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sample_per_language(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language. Hashes are uniform, so few rows need ranking."""
    hashed = rows.select(
        "label",
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"),
        utf8("text").alias("text"),
    )
    draws = materialize(hashed.select("label", "draw").distinct(), "label-draws")
    sizes = materialize(
        draws.groupBy("label").agg(*aliased_columns(n_texts="count(*)")), "label-sizes"
    )
    if (n_languages := sizes.count()) > max_rows:
        raise ValueError(
            f"max_rows must allow a text for each of the {n_languages} languages."
        )
    quota = max_rows // max(1, n_languages)
    sampled_keys = (
        draws.join(sizes, "label")
        .filter(f"draw / pow(2, 63) * n_texts <= {2 * quota + 50}")
        .selectExpr(
            "label",
            "draw",
            "row_number() OVER (PARTITION BY label ORDER BY draw) AS place",
        )
        .filter(f"place <= {quota}")
    )
    sample = hashed.join(
        F.broadcast(sampled_keys), ["label", "draw"], "left_semi"
    ).distinct()
    return sample.repartition(rows.sparkSession.sparkContext.defaultParallelism, "draw")


def _build_examples(
    idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        texts = _decode_texts(rows["text"].to_pylist())
        text_indices, starts, features, values = _tf_idf(
            [*texts, *map(_excerpt, texts)], idf
        )
        examples = rows.select(["label", "draw"]).take(text_indices % len(texts))
        examples = examples.append_column(
            "is_excerpt", pa.array(text_indices >= len(texts))
        )
        for name, array in (("features", features), ("values", values)):
            vectors = np.split(array, starts)[1:]
            examples = examples.append_column(
                name, pa.array([vector.tobytes() for vector in vectors], pa.binary())
            )
        yield examples


def _excerpt(text: str) -> str:
    offset_hash, length_index = divmod(crc32(text.encode()), len(_EXCERPT_CHARS))
    start = offset_hash % max(1, len(text) - _EXCERPT_CHARS[length_index])
    return text[start : start + _EXCERPT_CHARS[length_index]]


def _fit_ftrl(
    examples: list[tuple], n_languages: int, learning_rate: float, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with FTRL-Proximal and return the features with a non-zero weight and their weights per language."""
    is_seen = np.zeros(_N_FEATURES, bool)
    for features, _, _ in examples:
        is_seen[features] = True
    slots = np.cumsum(is_seen) - 1
    z_accum, n_accum = np.zeros(
        (2, is_seen.sum(), n_languages), np.float32
    )  # z and n in McMahan et al.

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -l1, l1) - z) / ((0.1 + sqrt_n) / learning_rate + l2)

    shuffle = np.random.default_rng(0).permutation
    n_epochs = -(-_MIN_STEPS // max(len(examples), 100))
    for features, values, label in (
        examples[i] for _ in range(n_epochs) for i in shuffle(len(examples))
    ):
        active = slots[features]
        z, n = z_accum.take(active, axis=0), n_accum.take(active, axis=0)
        sqrt_n = np.sqrt(n)
        weights = compute_weights(z, sqrt_n)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        n += gradient * gradient
        z_accum[active], n_accum[active] = (
            z + gradient - (np.sqrt(n) - sqrt_n) / learning_rate * weights,
            n,
        )
    weights = compute_weights(z_accum, np.sqrt(n_accum))
    has_weight = weights.any(axis=1)
    return np.flatnonzero(is_seen)[has_weight], weights[has_weight].T


def _weight_table(
    features: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature-to-column lookup and the weight matrix. Features without weights map to all-zero column 0."""
    slots = np.zeros(_N_FEATURES, np.int32)
    slots[features] = np.arange(1, len(features) + 1)
    return slots, np.ascontiguousarray(np.pad(weights, ((0, 0), (1, 0))))


def _fit_temperature(logits: np.ndarray, labels: list[int]) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Label smoothing assumes one error, so that a perfectly classified sample does not drive the temperature to zero.
    """
    if not labels:
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    return float(
        max(
            np.geomspace(0.05, 20, 121),
            key=lambda t: (targets * _log_softmax(logits / t)).sum(),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)
