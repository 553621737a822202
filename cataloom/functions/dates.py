"""SQL expressions for parsing free-text air dates and computing durations."""

from cataloom.functions.text import matches, regex_replace, strip

# Accepted formats: Y is a four-digit year, and N is a one- or two-digit month or day.
_DATE_FORMATS = r"Y年N月N日|Y-N-N|Y/N/N|Y\.N\.N|Y年N月|Y-N|Y年|Y"
_DATE_PATTERN = (
    r"\A(?:"
    + _DATE_FORMATS.replace("Y", "[1-9][0-9]{3}").replace("N", "[0-9]{1,2}")
    + r")\z"
)


def extract_date_parts(text: str) -> str:
    """Extract year, month and day where present, ignoring a parenthesized suffix; null if no format matches."""
    date = strip(f"substring_index({text}, '(', 1)")
    return f"if({matches(date, _DATE_PATTERN)}, try_cast(regexp_extract_all({date}, '[0-9]+', 0) AS ARRAY<INT>), NULL)"


def is_valid_date(parts: str) -> str:
    """Check whether ``parts`` is a valid calendar date. A missing month or day defaults to 1."""
    year = f"get({parts}, 0)"
    month = f"coalesce(get({parts}, 1), 1)"
    day = f"coalesce(get({parts}, 2), 1)"
    return f"(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0) IS NOT NULL)"


def format_iso_date(parts: str) -> str:
    """Format ``parts`` as YYYY, YYYY-MM or YYYY-MM-DD."""
    return regex_replace(
        f"array_join(CAST({parts} AS ARRAY<STRING>), '-')", r"-(?=[0-9]\b)", "-0"
    )


def millis_between(start: str, end: str) -> str:
    """Return milliseconds between two TIMESTAMP_NTZ values. ``timestampdiff`` would apply the session's DST rules."""
    return f"(({end} - {start}) DIV INTERVAL '0.001' SECOND)"
