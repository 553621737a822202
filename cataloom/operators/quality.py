"""Data quality checks for missing fields, duplicate records and schema drift."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from cataloom.functions import json_values
from cataloom.functions.sql import comma_join, aliased_columns, quoted, with_columns
from cataloom.operators.ordering import (
    last_before,
    row_number,
    scan_ordered,
    sum_before,
)
from cataloom.operators.records import (
    LINE_KEY,
    LINE_SLICE,
    SAVE_ORDER,
    if_irregular,
    parse_lines,
    parse_objects,
    raw_value,
    with_fingerprint,
    with_raw_rejects,
)
from cataloom.operators.skew import skew_join
from cataloom.record import CHECKED_COLUMNS, COUNT, FIELDS, NAMES, NUMBER, TEXT, UNKNOWN
from cataloom.workspace import materialize

CHECKED_STRINGS = ("title", "air_date", "director", "media_type")
CHECKED_NUMBERS = ("episodes", "score", "votes")
CHECKED_LISTS = ("writers", "voice_actors")
MISSING_FLAGS = tuple(f"missing_{name}" for name in CHECKED_COLUMNS)

# Report aliases for three of the missing-value counts. Dates are not actually validated.
ANOMALIES = {
    "episodes_zero": "missing_episodes",
    "air_date_invalid": "missing_air_date",
    "score_zero": "missing_score",
}

_JSON_TYPE = {TEXT: "string", COUNT: "number", NUMBER: "number", NAMES: "array"}


def flag_missing_strings(parsed: DataFrame) -> DataFrame:
    """Flag text fields that are empty or the ``UNKNOWN`` sentinel. Whitespace-only values do not count as missing."""
    return _add_missing_flags(
        parsed,
        CHECKED_STRINGS,
        f"{{}} IN ('', {quoted(UNKNOWN)})",
        json_values.is_empty,
    )


def flag_missing_numbers(parsed: DataFrame) -> DataFrame:
    """Flag numeric fields that are absent, false or zero. An explicit null does not count as missing."""
    return _add_missing_flags(parsed, CHECKED_NUMBERS, "{} = 0", json_values.is_zero)


def flag_missing_lists(parsed: DataFrame) -> DataFrame:
    """Flag empty list fields. A list of sentinel values does not count as missing."""
    return _add_missing_flags(
        parsed, CHECKED_LISTS, "array_size({}) = 0", json_values.is_empty
    )


def missing_flags(parsed: DataFrame) -> DataFrame:
    """Add all nine ``missing_`` flags, based on the raw JSON values."""
    return flag_missing_lists(flag_missing_numbers(flag_missing_strings(parsed)))


def check_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Validate each line, returning its ``fingerprint``, flags and typed ``fields``, or ``reason`` and ``raw`` if rejected."""
    checked = with_raw_rejects(missing_flags(with_fingerprint(parse_lines(lines))))
    return checked.selectExpr(
        *lines.drop("line").columns,
        "reason",
        "raw",
        "fingerprint",
        *MISSING_FLAGS,
        *fields,
    )


def assign_verdicts(
    numbered_lines: DataFrame, first_occurrences: DataFrame, is_copy: str
) -> DataFrame:
    """Assign a ``verdict`` to checked lines that have ``line_no`` and ``end_byte``, keeping flags only for valid records.

    ``first_occurrences`` has one row per ``file_path`` and ``fingerprint``; ``is_copy`` uses it to detect duplicates.
    """
    is_valid = "fingerprint IS NOT NULL"
    return skew_join(
        numbered_lines, first_occurrences, ["file_path", "fingerprint"]
    ).selectExpr(
        "file_path",
        "line_no",
        "end_byte",
        f"if({is_valid}, if({is_copy}, 'copy', 'record'), coalesce(reason, 'blank')) AS verdict",
        "detail_url",
        f"if({is_valid}, {' + '.join(f'int({flag})' for flag in MISSING_FLAGS)}, NULL) AS n_missing",
        *(f"if({is_valid}, {flag}, NULL) AS {flag}" for flag in MISSING_FLAGS),
    )


def compute_line_verdicts(lines: DataFrame) -> DataFrame:
    """Run ``assign_verdicts`` on complete files, with the same results as tailing them. No task holds a whole file."""
    sized_lines = lines.selectExpr(
        *LINE_KEY, "line", "octet_length(line) + 1L AS n_bytes"
    )
    checked = materialize(
        check_lines(sized_lines, "detail_url").drop("raw"), "checked-lines"
    )
    position_scans = {
        "line_no": row_number(),
        "end_byte": sum_before("n_bytes")._replace(finish="{} + n_bytes"),
    }
    numbered_lines = scan_ordered(
        checked, ["file_path"], ["file_pos"], slice_by=LINE_SLICE, **position_scans
    )
    first_occurrences = checked.groupBy("file_path", "fingerprint").agg(
        *aliased_columns(first_pos="min(file_pos)")
    )
    return assign_verdicts(
        numbered_lines,
        first_occurrences.filter("fingerprint IS NOT NULL"),
        is_copy="first_pos < file_pos",
    )


def count_records(parsed: DataFrame) -> DataFrame:
    """Count the lines that load as records, including duplicates."""
    return parsed.agg(*aliased_columns(total_count="count_if(loads)"))


def count_missing_fields(flagged: DataFrame) -> DataFrame:
    """Count the missing values for each checked field across the loaded, flagged records."""
    return flagged.agg(
        *aliased_columns(**{flag: f"count_if({flag})" for flag in MISSING_FLAGS})
    )


def add_anomaly_counts(counts: DataFrame) -> DataFrame:
    return with_columns(counts, **ANOMALIES)


def count_duplicates(fingerprinted: DataFrame) -> DataFrame:
    """Count exact duplicates, excluding the first occurrence of each record."""
    return fingerprinted.agg(
        *aliased_columns(duplicates="count(fingerprint) - count(DISTINCT fingerprint)")
    )


def quality_counts(checked: DataFrame, *keys: str, **max_columns: str) -> DataFrame:
    """Compute the data quality counts and the maximum of each column in ``max_columns``, grouped by ``keys``.

    Identical records are pre-aggregated to one row, so a heavily duplicated record does not cause skew.
    """
    record_counts = checked.groupBy(
        *keys, "fingerprint", "reason", *aliased_columns(flags=_pack_flags())
    ).agg(
        *aliased_columns(
            n="count(*)",
            **{name: f"max({column})" for name, column in max_columns.items()},
        )
    )

    def sum_where(value: str, condition: str = "fingerprint IS NOT NULL") -> str:
        return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)"

    return record_counts.groupBy(*keys).agg(
        *aliased_columns(
            **{name: f"max({name})" for name in max_columns},
            total_count=sum_where("n"),
            duplicates=sum_where("n - 1"),
            rejected_lines=sum_where("n", "reason IS NOT NULL"),
            **{
                flag: sum_where(f"n * getbit(flags, {bit})")
                for bit, flag in enumerate(MISSING_FLAGS)
            },
        )
    )


def build_quality_report(
    checked: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build a single-row report with all quality counts and the local time of the check."""
    checked_at = (as_of or datetime.now()).isoformat()
    return with_columns(
        add_anomaly_counts(quality_counts(checked)), stage1_time=quoted(checked_at)
    )


def summarize_quality_by_crawl(checked: DataFrame) -> DataFrame:
    """Compute the quality counts per crawl, with the missing-value rate of that crawl and the previous one."""
    crawls = with_columns(
        quality_counts(checked, "listing_id", "file_path", ended_at="appended_at"),
        missing_share=f"try_divide({' + '.join(MISSING_FLAGS)}, {len(MISSING_FLAGS)} * total_count)",
    )
    # Wrap the rate in a struct so that a null from the previous crawl is not skipped.
    previous_rate = last_before("struct(missing_share)")
    scanned = scan_ordered(
        crawls, ["listing_id"], ["ended_at", "file_path"], before=previous_rate
    )
    return scanned.selectExpr(*crawls.columns, "before.missing_share AS previous_share")


def find_duplicate_records(fingerprinted: DataFrame) -> DataFrame:
    """Return one row per duplicate group, with the location of its first occurrence and its record and file counts."""
    per_file_counts = fingerprinted.groupBy("fingerprint", "file_path").agg(
        *aliased_columns(
            n_copies="count(*)", first_copy=f"min(struct({comma_join(SAVE_ORDER)}))"
        )
    )
    return (
        per_file_counts.groupBy("fingerprint")
        .agg(
            *aliased_columns(
                n_copies="sum(n_copies)",
                n_files="count(*)",
                first_copy="min(first_copy)",
            )
        )
        .filter("n_copies >= 2")
        .select("first_copy.file_path", "first_copy.file_pos", "n_copies", "n_files")
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: its record count, when it was first seen and whether it is expected."""
    expected_fields = comma_join(
        quoted(f"{_JSON_TYPE[field.type]} {field.key}") for field in FIELDS
    )
    return (
        parse_objects(lines)
        .selectExpr("appended_at", "explode(doc) AS (json_key, value)")
        .groupBy("json_key", *aliased_columns(json_type=json_values.json_type("value")))
        .agg(*aliased_columns(n_records="count(*)", first_seen="min(appended_at)"))
        .selectExpr(
            "*", f"concat(json_type, ' ', json_key) IN ({expected_fields}) AS expected"
        )
    )


def _add_missing_flags(
    parsed: DataFrame,
    columns: Sequence[str],
    typed_check: str,
    raw_check: Callable[[str], str],
) -> DataFrame:
    """Check each column's typed value, falling back to its raw value. If a regular line has neither, the key is absent."""
    flags = {
        f"missing_{name}": f"coalesce({typed_check.format(name)}, {if_irregular(raw_check(raw_value(name)))}, true)"
        for name in columns
    }
    return with_columns(parsed, **flags)


def _pack_flags() -> str:
    """Pack the nine flags into a bitmask to reduce shuffle size."""
    return " + ".join(
        f"if({flag}, {1 << bit}, 0)" for bit, flag in enumerate(MISSING_FLAGS)
    )
