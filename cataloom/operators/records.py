"""Fault-tolerant parsing of the JSON Lines dataset. Malformed lines never fail a job.

Nearly every line is regular: valid JSON with the expected keys, key order and value types. These
lines are identified by a single regex and parsed directly by Spark's JSON reader. The remaining
lines fall back to field-by-field parsing, which is several times more expensive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cataloom.functions import json_values
from cataloom.functions.sql import comma_join, quoted, with_columns
from cataloom.functions.text import matches, strip
from cataloom.operators.ordering import row_number, scan_ordered
from cataloom.record import COLUMNS, COUNT, FIELD_BY_COLUMN, FIELDS, NAMES, NUMBER, TEXT
from cataloom.session import allow_duplicate_json_keys

LINE_KEY = ("file_path", "file_pos")

# The order in which lines were saved.
SAVE_ORDER = ("appended_at", *LINE_KEY)

# Line numbers are computed in slices of 65,536 file positions, each handled by a single task.
LINE_SLICE = "shiftright(file_pos, 16)"

# This byte never occurs in valid UTF-8, so it is a safe value delimiter.
_INVALID_UTF8_SENTINEL = "string(X'FF')"


def parse_objects(lines: DataFrame, condition: str = "true") -> DataFrame:
    """Add the trimmed ``text`` and either the parsed JSON object as ``doc`` or a rejection ``reason``.

    Blank lines get neither. All three columns are null for lines that fail ``condition``.
    """
    allow_duplicate_json_keys(lines.sparkSession)
    reason = "CASE WHEN doc IS NULL AND text <> '' THEN if(is_json, 'not_object', 'malformed') END"
    return (
        lines.selectExpr("*", f"if({condition}, {strip('line')}, NULL) AS text")
        .selectExpr("*", f"{json_values.parse_with_checksum('text')} AS sealed")
        .selectExpr(
            "*", f"{json_values.is_single_json_value('sealed', 'text')} AS is_json"
        )
        .selectExpr(
            "*", f"if(is_json, {json_values.object_members('sealed')}, NULL) AS doc"
        )
        .selectExpr("* EXCEPT (sealed, is_json)", f"{reason} AS reason")
    )


def parse_lines(lines: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Add the ``loads`` flag and typed ``columns``, plus the ``parse_objects`` columns for irregular lines.

    A value of the wrong type becomes null and never causes the line to be rejected.
    """
    flagged = with_columns(
        lines, is_regular=matches("line", json_values.object_pattern(FIELDS))
    )
    parsed = with_columns(
        parse_objects(flagged, "NOT is_regular"), loads="is_regular OR doc IS NOT NULL"
    )
    if columns:
        fields = [FIELD_BY_COLUMN[name] for name in columns]
        schema = quoted(comma_join(f"`{field.key}` {field.type}" for field in fields))
        exprs = {
            name: f"coalesce(regular.`{key}`, {if_irregular(json_values.strict_cast(raw_value(name), data_type))})"
            for name, key, data_type in fields
        }
        parsed = with_columns(
            with_columns(
                parsed, regular=f"from_json(if(is_regular, line, NULL), {schema})"
            ),
            **exprs,
        )
    return parsed.drop("is_regular", "regular")


def raw_value(column: str) -> str:
    """Build an expression that reads the raw JSON value of a record column from ``doc``."""
    return json_values.member("doc", FIELD_BY_COLUMN[column].key)


def if_irregular(expression: str) -> str:
    """Wrap an expression over ``doc`` so that it returns null when ``doc`` is null.

    The lambda forces interpreted evaluation. With codegen, these rarely taken branches would make
    the generated method too large for the JVM to optimise, halving throughput for all lines.
    """
    return f"if(doc IS NULL, NULL, transform(array(doc), doc -> {expression})[0])"


def load_lines(lines: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Return the rows of ``parse_lines`` that contain exactly one JSON object."""
    # A filter here or downstream would be pushed below the parse and repeat it. A generator blocks that pushdown.
    parsed = f"inline(if(loads, array(struct({comma_join(['loads', 'text', 'doc', *columns])})), NULL))"
    return parse_lines(lines, columns).selectExpr(*lines.drop("line").columns, parsed)


def read_jsonl(lines: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Return one typed record per valid line, keeping the other columns of ``lines``."""
    return load_lines(lines, columns).drop("loads", "text", "doc")


def with_fingerprint(parsed: DataFrame) -> DataFrame:
    """Add a SHA-256 ``fingerprint`` to fully typed lines. Equal JSON objects get the same fingerprint.

    Key order, whitespace and escaping are ignored; extra keys, list order and 9 vs. 9.0 are significant.
    An object that could be written as a regular line is fully described by its typed fields, which
    are much cheaper to hash than the canonical JSON required for all other objects.
    """
    canonical = json_values.canonicalize_json("text")
    could_be_regular = " AND ".join(
        [
            "size(doc) = " + " + ".join(f"int({name} IS NOT NULL)" for name in COLUMNS),
            *(
                f"({json_values.is_integer(raw_value(name))}) IS NOT FALSE"
                for name, _, kind in FIELDS
                if kind == COUNT
            ),
            f"({json_values.is_integer(raw_value('score'))} OR abs(score) > 1e16) IS NOT TRUE",
            f"NOT ({matches('text', r'(?i)\\ud[89a-f]')} AND contains({canonical}, {quoted(json_values.NORMALIZATION_MARKER)}))",
        ]
    )
    # Prefix each value with a null flag or its length. Adding zero normalises -0.0 to 0.0.
    templates = {
        TEXT: "string({0} IS NULL), {0}",
        COUNT: "string({0} IS NULL), string({0})",
        NUMBER: "string({0} IS NULL), string({0} + 0)",
        NAMES: "string(coalesce(array_size({0}), -1)), {0}",
    }
    hash_input = f"""CASE
        WHEN NOT loads THEN NULL
        WHEN NOT {if_irregular(could_be_regular)} THEN {if_irregular(canonical)}
        ELSE concat_ws({_INVALID_UTF8_SENTINEL}, {comma_join(templates[kind].format(name) for name, _, kind in FIELDS)}) END"""
    return with_columns(parsed, fingerprint=f"unhex(sha2({hash_input}, 256))")


def with_raw_rejects(parsed: DataFrame) -> DataFrame:
    """Add the untrimmed text as ``raw`` for rejected lines only, to avoid shuffling the text of valid lines."""
    return with_columns(parsed, raw="if(reason IS NULL, NULL, line)")


def jsonl_rejects(flagged: DataFrame) -> DataFrame:
    """Return the rejected lines from ``with_raw_rejects`` with per-file line numbers that count blank lines."""
    lines = flagged.select(*LINE_KEY, "raw", "reason")
    numbered = scan_ordered(
        lines, ["file_path"], ["file_pos"], slice_by=LINE_SLICE, line_no=row_number()
    )
    return numbered.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "raw", "reason"
    )
