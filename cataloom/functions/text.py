"""SQL expressions for cleaning strings and parsing numbers."""

from cataloom.functions.sql import quoted
from cataloom.record import UNKNOWN

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: str) -> str:
    return f"btrim({text}, {quoted(WHITE_SPACE)})"


def trim_trailing(text: str) -> str:
    return f"trim(TRAILING {quoted(WHITE_SPACE)} FROM {text})"


def matches(text: str, pattern: str) -> str:
    return f"rlike({text}, {quoted(pattern)})"


def regex_extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract ``group`` from the first match, or return an empty string if there is no match."""
    return f"regexp_extract({text}, {quoted(pattern)}, {group})"


def regex_replace(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, {quoted(pattern)}, {quoted(replacement)})"


def last_token(text: str) -> str:
    """Return the last whitespace-delimited token of already trimmed text."""
    return regex_replace(text, r"(?sU)\A.*\s")


def parse_digits_or_zero(text: str) -> str:
    """Parse a digit-only string as BIGINT. Return 0 on overflow or any other input, including signed numbers."""
    digits = regex_extract(_to_ascii_digits(text), r"\A[0-9]++\z", 0)
    return f"coalesce(try_cast(nullif({digits}, '') AS BIGINT), 0L)"


def parse_finite_number(text: str) -> str:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``9.2d``."""
    number = regex_extract(_to_ascii_digits(text), _DECIMAL_NUMBER, 0)
    return (
        f"nullif(nullif(try_cast({number} AS DOUBLE), double('inf')), double('-inf'))"
    )


def is_known(text: str) -> str:
    """Check that ``text`` is not null, empty or the ``UNKNOWN`` sentinel."""
    return f"coalesce({text} NOT IN ('', {quoted(UNKNOWN)}), false)"


def fill_unknown(text: str) -> str:
    return f"coalesce(nullif({text}, ''), {quoted(UNKNOWN)})"


def filter_known_names(names: str) -> str:
    """Remove empty strings and ``UNKNOWN`` sentinels from ``names``, treating a null array as empty."""
    return (
        f"array_remove(array_remove(coalesce({names}, array()), ''), {quoted(UNKNOWN)})"
    )


def _to_ascii_digits(text: str) -> str:
    return f"translate({text}, '０１２３４５６７８９', '0123456789')"
