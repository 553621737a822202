"""In-memory reference implementation of dataset line processing, using the standard library's JSON parser."""

import json
from functools import cache

from cataloom.record import (
    CHECKED_COLUMNS,
    COUNT,
    FIELD_BY_COLUMN,
    FIELDS,
    NAMES,
    NUMBER,
    TEXT,
    UNKNOWN,
)
from tests.support.plain_site import table


def parse(line: str):
    """Parse a line as JSON and return the value, or the exception if parsing fails."""
    try:
        return json.loads(
            line.strip(),
            parse_constant=int,
            parse_float=lambda number: float(number) + 0.0,
        )
    except ValueError as error:
        return error


def coerce_value(value, field_type: str):
    if type(value) in (int, float) and field_type in (NUMBER, COUNT):
        is_int64 = value % 1 == 0 and -(2**63) <= value < 2**63
        return (
            float(value) if field_type == NUMBER else int(value) if is_int64 else None
        )
    is_string_list = isinstance(value, list) and all(
        isinstance(name, str) for name in value
    )
    return (
        value
        if (field_type == TEXT and isinstance(value, str))
        or (field_type == NAMES and is_string_list)
        else None
    )


def extract_fields(doc: dict) -> dict:
    return {
        column: coerce_value(doc.get(key), field_type)
        for column, key, field_type in FIELDS
    }


def filter_known_names(names) -> set[str]:
    return set(names or ()) - {"", UNKNOWN}


@cache
def records(tables: str) -> list[dict]:
    rows = [row | {"doc": parse(row["line"])} for row in table(tables, "dataset_lines")]
    return [
        row | extract_fields(row["doc"]) for row in rows if isinstance(row["doc"], dict)
    ]


@cache
def titles(tables: str) -> dict[str, dict]:
    sorted_records = sorted(
        records(tables),
        key=lambda row: (row["appended_at"], row["file_path"], row["file_pos"]),
    )
    return {row["detail_url"]: row for row in sorted_records if row["detail_url"]}


def n_missing(doc: dict) -> int:
    checked_fields = [
        (FIELD_BY_COLUMN[name].type, FIELD_BY_COLUMN[name].key)
        for name in CHECKED_COLUMNS
    ]
    return sum(
        (
            doc.get(key, 0) == 0
            if field_type in (COUNT, NUMBER)
            else not doc.get(key) or (field_type, doc[key]) == (TEXT, UNKNOWN)
        )
        for field_type, key in checked_fields
    )


def reference_verdicts(content: bytes) -> list[tuple]:
    """Return the line number, end offset, verdict, URL and missing field count of each newline-terminated line."""
    rows, seen, end_offset = [], set(), 0
    for line_no, raw in enumerate(content.split(b"\n")[:-1], 1):
        line = raw.decode(errors="replace")
        end_offset = end_offset + len(raw) + 1
        if isinstance(doc := parse(line), dict):
            canonical_json = json.dumps(doc, sort_keys=True)
            result = (
                "copy" if canonical_json in seen else "record",
                extract_fields(doc)["detail_url"],
                n_missing(doc),
            )
            seen.add(canonical_json)
        else:
            error_type = "malformed" if isinstance(doc, ValueError) else "not_object"
            result = error_type if line.strip() else "blank", None, None
        rows.append((line_no, end_offset, *result))
    return rows
