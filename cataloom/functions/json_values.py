"""Strict JSON parsing and type checking using Spark's VARIANT type.

Spark's JSON reader explodes top-level arrays into multiple rows, coerces types, and treats nulls and
missing keys the same. VARIANT preserves these distinctions without leaving the JVM.
"""

import re
from collections.abc import Sequence

from cataloom.functions.sql import quoted
from cataloom.functions.text import regex_replace
from cataloom.record import COUNT, NAMES, NUMBER, TEXT, Field

# Simple literal forms of each type, which all JSON parsers interpret the same way.
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_STRING = rf'"{_UNESCAPED}(?:\\["\\/bfnrt]{_UNESCAPED})*+"'
_SIMPLE_VALUE_PATTERNS = {
    TEXT: _STRING,
    COUNT: "(?:0|[1-9][0-9]{0,17})",
    NUMBER: r"(?:0|[1-9][0-9]{0,14})\.[0-9]{1,17}",
    NAMES: rf"\[(?:{_STRING}(?:, ?{_STRING})*+)?\]",
}

# Capture everything before the next float literal, then its mantissa, exponent sign and exponent digits.
_UP_TO_FLOAT = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
_SIGN_OF_ZERO = r"(?:-(?=0(?:\.0++)?+(?![.\d])))?+"
_FLOAT = r"(-?\d++(?:\.\d++)?+)(?:[eE]([+-]?)(\d++))?"
# Capture everything before the next integer longer than 38 digits, then the integer itself.
_LONG_INTEGER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-?\d{39,}+[^.eE])[-+.\deE]++)*+)(-?\d++)'
)
_LONE_SURROGATE = r"(?i)\\ud(?=[89ab]..(?!\\ud[c-f])|(?<!\\ud[89ab]..\\ud)[c-f])"

# Prefix for values Spark cannot represent. Any U+FFFF already in the input is escaped with "-" to avoid collisions.
NORMALIZATION_MARKER = "\uffff+"


def object_pattern(fields: Sequence[Field]) -> str:
    """Build a regex for JSON objects with simple literals for ``fields``, in order. Only the first is required."""
    required, *optional = (
        f'"{re.escape(field.key)}": ?{_SIMPLE_VALUE_PATTERNS[field.type]}'
        for field in fields
    )
    return (
        r"\A\{"
        + required
        + "".join(f"(?:, ?{pattern})?+" for pattern in optional)
        + r"\}\r?\z"
    )


def parse_with_checksum(text: str) -> str:
    """Parse ``text`` inside a wrapper object that ends with a checksum of the text.

    Spark ignores everything after the first JSON value, so it would accept two concatenated records
    and drop the second. The parser only reaches the checksum if the text is exactly one value.
    """
    return f"""try_parse_json(concat('{{"value":', {text}, ',"seal":', xxhash64({text}), '}}'))"""


def is_single_json_value(wrapper: str, text: str) -> str:
    return f"try_variant_get({wrapper}, '$.seal', 'bigint') <=> xxhash64({text})"


def object_members(wrapper: str) -> str:
    """Return the parsed value as a map of VARIANT values, or null if it is not an object."""
    return f"try_variant_get({wrapper}, '$.value', 'map<string, variant>')"


def member(doc: str, key: str) -> str:
    """Return the VARIANT for ``key``. The result is SQL null only if the key is missing."""
    return f"{doc}[{quoted(key)}]"


def json_type(value: str) -> str:
    return f"""CASE left(schema_of_variant({value}), 4)
        WHEN 'STRI' THEN 'string' WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object'
        WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""


def strict_cast(value: str, target_type: str) -> str:
    """Cast ``value`` to ``target_type`` without coercion, returning null on a type mismatch."""
    source_type = f"schema_of_variant({value})"
    cast_value = f"try_cast({value} AS {target_type})"
    as_double = f"try_cast({value} AS DOUBLE)"
    type_checks = {
        TEXT: f"{source_type} = 'STRING'",
        NUMBER: f"left({source_type}, 6) IN ('BIGINT', 'DECIMA', 'DOUBLE')",
        COUNT: f"""CASE {source_type}
            WHEN 'BIGINT' THEN true
            WHEN 'DOUBLE' THEN {as_double} = {cast_value} AND {as_double} < pow(2, 63)
            ELSE {source_type} LIKE 'DECIMAL(%,0)' END""",
        NAMES: f"{source_type} IN ('ARRAY<STRING>', 'ARRAY<VOID>') AND forall({cast_value}, name -> name IS NOT NULL)",
    }
    return f"if({type_checks[target_type]}, {cast_value}, NULL)"


def is_integer(value: str) -> str:
    """Check whether ``value`` is a 64-bit integer written without a fraction or exponent."""
    return f"schema_of_variant({value}) = 'BIGINT'"


def is_zero(value: str) -> str:
    """Check whether ``value`` is missing, false or numerically zero."""
    return f"({value} IS NULL OR try_cast({value} AS DOUBLE) <=> 0 AND schema_of_variant({value}) <> 'STRING')"


def is_empty(value: str) -> str:
    """Check whether ``value`` satisfies ``is_zero``, is JSON null, or is an empty string, array or object."""
    return f"""({is_zero(value)} OR to_json({value}) IN ('null', '""', '[]', '{{}}'))"""


def canonicalize_json(text: str) -> str:
    """Canonicalize valid JSON: sort keys, keep the last duplicate key, and normalize escapes and numbers.

    Fractional numbers first get an exponent, since Spark would serialize 9.0 as 9. Lone surrogates (which Spark
    reads as question marks) and oversized integers (which it rounds) are encoded with ``NORMALIZATION_MARKER``.
    """
    text = regex_replace(
        f"replace({text}, {quoted(r'\\')}, {quoted(r'\u005c')})",
        r"(?i)\\uffff|\x{FFFF}",
        "$0-",
    )
    text = regex_replace(
        regex_replace(text, _LONE_SURROGATE, rf"{NORMALIZATION_MARKER}\\u0"),
        _LONG_INTEGER,
        f'$1"{NORMALIZATION_MARKER}$2"',
    )
    with_exponents = regex_replace(
        text, _UP_TO_FLOAT + _SIGN_OF_ZERO + _FLOAT, r"$1$2e$3\0$4"
    )
    return f"to_json(try_parse_json({with_exponents}))"
