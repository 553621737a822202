"""Anomaly detection for records whose values are present but probably misparsed.

Each value is reduced to a pattern (``shape``), such as "Y年9月9日" for a date or "A" for a name. Records
with no missing checked fields provide the baseline frequencies. A value's surprisal measures how rare its
pattern is relative to the field's most common one, and increases if the pattern is more frequent in
another field, such as a name in the date field or a month in the director field.
"""

from pyspark.sql import DataFrame

from cataloom.functions.json_values import json_type
from cataloom.functions.sql import comma_join, aliased_columns, quoted
from cataloom.functions.text import regex_replace
from cataloom.operators.ordering import row_number, scan_ordered
from cataloom.operators.quality import MISSING_FLAGS, missing_flags
from cataloom.operators.records import LINE_KEY, if_irregular, load_lines, raw_value
from cataloom.operators.skew import skew_join
from cataloom.record import CHECKED_COLUMNS, NAME_SEPARATOR
from cataloom.workspace import materialize

_RECORD_COLUMNS = (*LINE_KEY, "title", "detail_url")


def find_anomalous_records(lines: DataFrame, min_bits: float = 7.0) -> DataFrame:
    """Return records with anomalous values, ranked for review by total surprisal in bits (``surprise``).

    A value is flagged if its surprisal is at least ``min_bits``. The default of 7 corresponds to odds of 128 to 1 against it.
    """
    map_entries = comma_join(
        f"'{name}', {_pattern_or_type(name, expr)}"
        for name, expr in _field_patterns().items()
    )
    records = missing_flags(
        load_lines(lines, ["detail_url", *CHECKED_COLUMNS])
    ).selectExpr(
        *_RECORD_COLUMNS,
        f"NOT ({' OR '.join(MISSING_FLAGS)}) AS is_complete",
        f"map({map_entries}) AS shapes",
    )
    patterns = (
        materialize(records, "record-shapes")
        .selectExpr(
            *_RECORD_COLUMNS, "is_complete", "explode(shapes) AS (field, shape)"
        )
        .filter("shape IS NOT NULL")
    )
    reasons_expr = "sort_array(collect_list(concat(field, ' looks like ', shape)))"
    anomalies = (
        skew_join(
            patterns,
            _surprisal_by_pattern(patterns).filter(f"bits >= {min_bits}"),
            ["field", "shape"],
            "inner",
        )
        .groupBy(*_RECORD_COLUMNS)
        .agg(
            *aliased_columns(
                surprise="double(sum(bits))",
                mildness="-sum(bits)",
                reasons=reasons_expr,
            )
        )
    )
    ranked = scan_ordered(
        anomalies, [], ["mildness", *LINE_KEY], review_rank=row_number()
    )
    return ranked.select("review_rank", *_RECORD_COLUMNS, "surprise", "reasons")


def _surprisal_by_pattern(patterns: DataFrame) -> DataFrame:
    """Compute the surprisal (``bits``) per field and pattern, as a decimal so that sums are order-independent."""
    counts = patterns.groupBy("field", "shape").agg(
        *aliased_columns(n="count_if(is_complete) + 1")
    )
    max_counts = counts.groupBy("field").agg(*aliased_columns(n_commonest="max(n)"))
    bits_expr = "log2(n_commonest / n) + log2(max(n) OVER (PARTITION BY shape) / n)"
    return skew_join(counts, max_counts, "field").selectExpr(
        "field", "shape", f"CAST({bits_expr} AS DECIMAL(5, 2)) AS bits"
    )


def _pattern_or_type(column: str, pattern_expr: str) -> str:
    """Build SQL that yields null for a missing value, ``<JSON type>`` for a type mismatch, and the pattern otherwise."""
    type_expr = f"concat('<', {if_irregular(json_type(raw_value(column)))}, '>')"
    return f"CASE WHEN missing_{column} THEN NULL WHEN {column} IS NULL THEN {type_expr} ELSE {pattern_expr} END"


def _field_patterns() -> dict[str, str]:
    return {
        "title": "'text'",
        "episodes": _number_pattern("episodes"),
        "air_date": _text_pattern("air_date"),
        "director": _text_pattern("director"),
        "writers": _text_pattern(f"array_join(writers, {quoted(NAME_SEPARATOR)})"),
        "voice_actors": "'list'",
        "score": "CASE WHEN score < 1 THEN 'below 1' WHEN score > 10 THEN 'above 10' ELSE '1 to 10' END",
        "votes": "if(votes < 0, 'negative', 'positive')",
        "media_type": "media_type",
    }


def _text_pattern(text_expr: str) -> str:
    """Build SQL that masks words as A, four-digit numbers as Y and other numbers as 9, keeping single letters such as units."""
    masked_words = regex_replace(text_expr, r"\p{L}[\p{L} ・、]++", "A")
    return regex_replace(
        regex_replace(masked_words, r"(?<!\d)\d{4}(?!\d)", "Y"), r"\p{Nd}++", "9"
    )


def _number_pattern(number_expr: str) -> str:
    return regex_replace(f"string({number_expr})", "[0-9]", "#")
