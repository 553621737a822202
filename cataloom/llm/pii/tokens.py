"""Vectorized tokenization and per-token feature extraction.

A token is a run of letters and digits, or any other single non-whitespace character.
"""

import numpy as np

TOKEN_CLASSES = (
    "none",
    "digits",
    "hex",
    "mixed",
    "lower",
    "title",
    "upper",
    "at",
    "dot",
    "sign",
    *"@.-:+()[]/,_'\"",
)
# Number of padding tokens between lines, so that no feature window reaches into another line.
PADDING = 4

_DIGIT, _HEX_LETTER, _LETTER, _CAPITAL, _NUMERAL, _SIGN, _LINE_BREAK = (
    1 << bit for bit in range(7)
)
_ANY_LETTER = _HEX_LETTER | _LETTER | _CAPITAL
_HASH_BASE = 0x9E3779B97F4A7C15
_UNKNOWN = np.uint64(1)
_LOOKALIKES = str.maketrans("’“”–", '\'""-')


class Tokens:
    """Per-token arrays, with ``PADDING`` padding tokens around each line. Boundary n lies just before token n.

    ``line`` is -1 for padding. ``word`` is a hash of the lowercased token; for numbers it encodes only the ``shape``.
    ``luhn`` holds a number's partial Luhn sums when followed by an even and an odd count of digits, respectively.
    """

    def __init__(self, text: str):
        flags, normalized = _encode_characters(text)
        in_token = flags & (_LINE_BREAK - 1) != 0
        in_word = flags & (_SIGN - 1) != 0
        continues_word = np.r_[False, in_word[1:] & in_word[:-1], False]
        start = np.flatnonzero(in_token & ~continues_word[:-1])
        end = np.flatnonzero(in_token & ~continues_word[1:]) + 1
        # Each reduceat slice extends to the next token, so it includes any trailing line break.
        token_flags = np.bitwise_or.reduceat(flags, start)
        powers, inverses = (
            np.cumprod(np.full(len(flags), pow(_HASH_BASE, sign, 1 << 64), np.uint64))
            for sign in (1, -1)
        )
        word_hash = np.add.reduceat(normalized * powers, start) * inverses[start]

        kind = _classify_tokens(
            token_flags & (_LINE_BREAK - 1), flags[start], word_hash
        )
        is_number = kind == TOKEN_CLASSES.index("digits")
        length = end - start
        value, *luhn = _numbers(flags, normalized, end)
        is_year = (length == 4) & (value >= 1800) & (value < 2100)
        detail = np.minimum(length, np.where(kind == TOKEN_CLASSES.index("hex"), 5, 2))
        detail = np.where(
            is_number,
            np.minimum(length, 20)
            + 32 * (normalized[start] == ord("0"))
            + 64 * is_year,
            detail,
        )
        shape = (kind + 32 * detail).astype(np.uint64)

        ends_line = token_flags >= _LINE_BREAK
        line = np.cumsum(ends_line) - ends_line
        padded_indices = np.arange(len(start)) + PADDING * (line + 1)

        def pad(
            values: np.ndarray, fill_value: int = 0, dtype: type = np.uint64
        ) -> np.ndarray:
            padded = np.full(
                padded_indices.max(initial=0) + PADDING + 1, fill_value, dtype
            )
            padded[padded_indices] = values
            return padded

        self.line, self.start, self.end = (
            pad(values, -1, np.int64) for values in (line, start, end)
        )
        self.line_starts = padded_indices[np.roll(ends_line, 1)]
        self.line_ends = padded_indices[ends_line] + 1
        self.word = pad(np.where(is_number, shape << 32, word_hash))
        self.shape = pad(shape)
        self.kind = pad(kind)
        self.spaced = pad(start != np.roll(end, 1), 1)
        self.n_digits = pad(length * is_number)
        self.exceeds_byte = pad(is_number & ((length > 3) | (value > 255)))
        self.luhn = [pad(sums * is_number) for sums in luhn]

    def frequent_words(self, min_count: int) -> np.ndarray:
        words, counts = np.unique(self.word, return_counts=True)
        return words[counts >= min_count]

    def keep_words(self, vocabulary: np.ndarray) -> None:
        """Replace out-of-vocabulary words with ``_UNKNOWN`` in place. ``vocabulary`` must be sorted ascending."""
        self.word[
            np.append(vocabulary, _UNKNOWN)[vocabulary.searchsorted(self.word)]
            != self.word
        ] = _UNKNOWN


def _encode_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return flags and normalized code points for the text plus a trailing newline. Whitespace normalizes to 0."""
    code_points = np.frombuffer(
        f"{text}\n".encode("utf-32-le", "surrogatepass"), np.uint32
    ).astype(np.intp)
    counts = np.bincount(code_points)
    flags = np.zeros(len(counts), np.uint8)
    normalized = np.zeros(len(counts), np.uint64)
    for code_point in np.flatnonzero(counts).tolist():
        char = chr(code_point)
        flags[code_point] = _char_flag(char)
        normalized[code_point] = (
            0 if char.isspace() else ord(char.translate(_LOOKALIKES).lower()[0])
        )
    return flags.take(code_points), normalized.take(code_points)


def _char_flag(char: str) -> int:
    if char.isspace():
        return _LINE_BREAK if char == "\n" else 0
    if char.isalpha():
        return (
            _CAPITAL if char.isupper() else _HEX_LETTER if char in "abcdef" else _LETTER
        )
    return _DIGIT if char in "0123456789" else _NUMERAL if char.isalnum() else _SIGN


def _classify_tokens(
    token_flags: np.ndarray, first_char_flags: np.ndarray, word_hash: np.ndarray
) -> np.ndarray:
    """Return each token's index in ``TOKEN_CLASSES``, based on its combined flags, first character and hash."""

    def classify_flags(flags: int) -> str:
        if flags in (_DIGIT, _CAPITAL, _SIGN):
            return {_DIGIT: "digits", _CAPITAL: "upper", _SIGN: "sign"}[flags]
        return (
            "lower"
            if not flags & ~_ANY_LETTER
            else "hex" if flags == _DIGIT | _HEX_LETTER else "mixed"
        )

    kind = np.array(
        [TOKEN_CLASSES.index(classify_flags(flags)) for flags in range(_LINE_BREAK)],
        np.uint8,
    ).take(token_flags)
    kind[(kind == TOKEN_CLASSES.index("lower")) & (first_char_flags == _CAPITAL)] = (
        TOKEN_CLASSES.index("title")
    )
    for name in ("at", "dot", *TOKEN_CLASSES[TOKEN_CLASSES.index("@") :]):
        kind[
            word_hash
            == sum(ord(char) * _HASH_BASE**idx for idx, char in enumerate(name))
            % (1 << 64)
        ] = TOKEN_CLASSES.index(name)
    return kind


def _numbers(
    flags: np.ndarray, normalized: np.ndarray, end: np.ndarray
) -> list[np.ndarray]:
    """Return the value of each token's last four digits, and its two partial Luhn sums."""
    positions = np.flatnonzero(flags == _DIGIT)
    token_idx = np.searchsorted(end, positions, "right")
    digit = normalized[positions].astype(np.int64) - ord("0")
    n_after = end[token_idx] - positions - 1
    doubled = 2 * digit - 9 * (digit > 4)
    terms = digit * 10 ** (n_after % 4) * (n_after < 4), *(
        np.where(n_after % 2 == parity, digit, doubled) for parity in (0, 1)
    )
    return [
        np.bincount(token_idx, values, len(end)).astype(np.int64) for values in terms
    ]
