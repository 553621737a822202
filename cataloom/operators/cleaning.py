"""Clean the dataset with named rules, tracking which rules changed each record.

In cleaned records, unknown values are always null and array columns are never null.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from cataloom.functions.dates import extract_date_parts, is_valid_date, format_iso_date
from cataloom.functions.json_values import strict_cast
from cataloom.functions.sql import comma_join, aliased_columns, quoted, with_columns
from cataloom.functions.text import (
    regex_extract,
    parse_digits_or_zero,
    parse_finite_number,
    is_known,
    matches,
    regex_replace,
    strip,
)
from cataloom.operators.records import LINE_KEY, SAVE_ORDER, if_irregular, raw_value
from cataloom.operators.skew import skew_join
from cataloom.record import COLUMNS, COUNT, FIELDS, NAME_SEPARATOR, NAMES, NUMBER, TEXT
from cataloom.site import CATALOG_SITE, Site
from cataloom.workspace import materialize

HAS_IDENTIFIER = "title IS NOT NULL OR detail_url IS NOT NULL"

_MONTH_OR_DAY = r"\A[0-9]{1,2}\z"
_AIR_DATE_HAS_NO_DIGITS = f"NOT {matches('air_date', '[0-9０-９]')}"


def build_cleaning_rules(site: Site = CATALOG_SITE) -> dict[str, dict[str, str]]:
    """Return the cleaning rules in application order, as ``{rule: {column: SQL expression}}``."""
    placeholders = comma_join(map(quoted, ("", *site.date_placeholders)))
    return {
        "retyped": {
            name: f"coalesce({name}, {if_irregular(_coerce_type(name, field_type))})"
            for name, _, field_type in FIELDS
        },
        "trimmed": {
            **{name: strip(name) for name in _get_columns_by_type(TEXT)},
            **{
                name: f"transform({name}, name -> {strip('name')})"
                for name in _get_columns_by_type(NAMES)
            },
        },
        "placeholder_removed": {
            **{
                name: f"if({is_known(name)}, {name}, NULL)"
                for name in _get_columns_by_type(TEXT)
            },
            **{
                name: f"nullif({name}, 0)"
                for name in _get_columns_by_type(COUNT, NUMBER)
            },
            **{
                name: f"filter(coalesce({name}, array()), name -> {is_known('name')})"
                for name in _get_columns_by_type(NAMES)
            },
            "air_date": f"if({is_known('air_date')} AND air_date NOT IN ({placeholders}), air_date, NULL)",
        },
        "out_of_range": {
            **{
                name: f"if({name} > 0, {name}, NULL)"
                for name in _get_columns_by_type(COUNT)
            },
            "score": "if(score BETWEEN 1 AND 10, score, NULL)",
        },
        "date_rejoined": _repair_split_date(),
        "staff_unshifted": _repair_shifted_staff(),
        "date_normalized": {"air_date": _normalize_date()},
        "type_normalized": {
            "media_type": f"translate(media_type, '{ascii_lowercase}', '{ascii_uppercase}')"
        },
        "repeats_removed": {
            name: f"array_distinct({name})" for name in _get_columns_by_type(NAMES)
        },
        "url_normalized": _normalize_urls(site),
    }


def clean_records(parsed: DataFrame, site: Site = CATALOG_SITE) -> DataFrame:
    """Clean the twelve parsed fields, drop the raw text and add ``changes``, the rules that modified the record."""
    records, rules = parsed, build_cleaning_rules(site)
    for rule, updates in rules.items():
        if rule == "staff_unshifted":
            records = _with_staff_evidence(
                materialize(records.drop("line", "text", "doc"), "tidied-lines")
            )
        staged = with_columns(
            records, **{f"new_{name}": expr for name, expr in updates.items()}
        )
        records = staged.selectExpr(
            *(
                f"new_{name} AS {name}" if name in updates else name
                for name in records.columns
            ),
            f"NOT ({' AND '.join(f'new_{name} <=> {name}' for name in updates)}) AS {rule}",
        )
    changes = comma_join(f"if({rule}, '{rule}', '')" for rule in rules)
    return with_columns(records, changes=f"array_remove(array({changes}), '')").drop(
        "date_is_staff", *rules
    )


def distinct_records(
    cleaned: DataFrame, extra_keys: Sequence[str] = (), condition: str = HAS_IDENTIFIER
) -> DataFrame:
    """Deduplicate the records matching ``condition`` on all fields plus ``extra_keys``.

    Keeps the first saved record of each group and adds the group size as ``n_copies``.
    """
    first_copy = f"min(struct({comma_join(SAVE_ORDER)}, changes))"
    return (
        cleaned.filter(condition)
        .groupBy(*COLUMNS, *extra_keys)
        .agg(*aliased_columns(n_copies="count(*)", first_copy=first_copy))
        .selectExpr(
            *(f"first_copy.{name}" for name in LINE_KEY),
            *COLUMNS,
            "n_copies",
            "first_copy.changes",
        )
    )


def build_cleaning_report(
    cleaned: DataFrame, n_kept: int, condition: str = HAS_IDENTIFIER
) -> DataFrame:
    """Return a one-row summary of line counts by outcome, based on ``loads``, ``reason`` and ``changes``."""
    identified_count = f"count_if({condition})"
    rule_counts = comma_join(
        f"count_if(loads AND array_contains(changes, '{rule}')) AS {rule}"
        for rule in build_cleaning_rules()
    )
    return cleaned.agg(
        *aliased_columns(
            lines="count(*)",
            blank_lines="count_if(NOT loads AND reason IS NULL)",
            rejected_lines="count(reason)",
            unidentified_records=f"count_if(loads) - {identified_count}",
            duplicates_removed=f"{identified_count} - {n_kept}",
            records_kept=f"{n_kept}L",
            records_changed=f"struct({rule_counts})",
        )
    )


def _get_columns_by_type(*field_types: str) -> list[str]:
    return [field.column for field in FIELDS if field.type in field_types]


def _coerce_type(column: str, field_type: str) -> str:
    """Coerce a mistyped JSON value if unambiguous, e.g. "1,204" to a count, 2011 to a date or a name to an array."""
    text = strict_cast(raw_value(column), TEXT)
    digits = strip(f"replace({text}, ',', '')")
    return {
        TEXT: f"string(nullif({strict_cast(raw_value(column), COUNT)}, 0))",
        COUNT: f"nullif({parse_digits_or_zero(digits)}, 0)",
        NUMBER: parse_finite_number(strip(text)),
        NAMES: f"split({text}, {quoted(NAME_SEPARATOR)})",
    }[field_type]


def _repair_split_date() -> dict[str, str]:
    """Repair a date like 2018/9/21 that was split on slashes, with the month parsed as director and the day as a writer.

    If the infobox has since overridden either field, that part of the date is lost.
    """
    is_year = matches("air_date", r"\A[0-9]{4}\z")
    has_month = f"{is_year} AND {matches('director', _MONTH_OR_DAY)}"
    has_day = f"{is_year} AND {matches('get(writers, 0)', _MONTH_OR_DAY)}"
    date = f"concat_ws('-', air_date, director, if({has_day}, get(writers, 0), NULL))"
    return {
        "air_date": f"if({has_month}, {date}, air_date)",
        "director": f"if({has_month}, if({has_day}, get(writers, 1), NULL), director)",
        "writers": f"if({has_day}, slice(writers, 3, size(writers)), writers)",
    }


def _with_staff_evidence(records: DataFrame) -> DataFrame:
    """Add ``date_is_staff``, true if a digit-free air date matches any record's director or writer, ignoring spaces."""
    staff_expr = f"explode(concat(split(coalesce(director, ''), {quoted(NAME_SEPARATOR)}), writers)) AS name"
    staff_names = with_columns(
        records.selectExpr(staff_expr), name="replace(name, ' ', '')"
    ).distinct()
    candidates = (
        records.filter(_AIR_DATE_HAS_NO_DIGITS)
        .selectExpr("air_date", "replace(air_date, ' ', '') AS name")
        .distinct()
    )
    matched = candidates.join(staff_names, "name").selectExpr(
        "air_date", "true AS date_is_staff"
    )
    return skew_join(records, materialize(matched, "staff-in-dates"), "air_date")


def _repair_shifted_staff() -> dict[str, str]:
    """Repair fields shifted by an incomplete info line: the director in ``air_date``, a leading year in ``episodes``.

    A date with no digits is treated as shifted only if it matches a known staff name or ``episodes`` looks like a
    year. Staff fields are shifted back only if no detail page was parsed, as the infobox otherwise corrects them.
    """
    is_year = "episodes BETWEEN 1900 AND 2099"
    is_truncated_year = "episodes BETWEEN 190 AND 209"
    is_shifted = f"{_AIR_DATE_HAS_NO_DIGITS} AND (date_is_staff OR {is_year})"
    needs_staff_repair = f"{is_shifted} AND media_type IS NULL AND NOT contains(replace(director, ' ', ''), air_date)"
    return {
        "episodes": f"if({is_shifted} AND ({is_year} OR {is_truncated_year}), NULL, episodes)",
        "air_date": f"if({is_shifted}, if({is_year}, string(episodes), NULL), air_date)",
        "director": f"if({needs_staff_repair} OR {is_shifted} AND director IS NULL, air_date, director)",
        "writers": f"if({needs_staff_repair}, concat(array(director), writers), writers)",
    }


def _normalize_date() -> str:
    """Format ``air_date`` as ISO 8601 at its available precision. Seasons and invalid dates fall back to the year."""
    date_parts = extract_date_parts("air_date")
    year = regex_extract("air_date", r"\A([1-9][0-9]{3})(?![0-9])")
    return f"if({is_valid_date(date_parts)}, {format_iso_date(date_parts)}, nullif({year}, ''))"


def _normalize_urls(site: Site) -> dict[str, str]:
    """Strip duplicate schemes from cover URLs, null out those with no host, and canonicalize detail URLs."""
    cover_url = regex_extract("cover_url", r"(?s)\A(?:https?:)?(https?://.+)")
    detail_url = (
        "trim(TRAILING '/' FROM " + regex_replace("detail_url", r"(?s)[?#].*") + ")"
    )
    return {
        "cover_url": f"nullif({cover_url}, '')",
        "detail_url": f"nullif({detail_url}, {quoted(site.base_url)})",
    }
