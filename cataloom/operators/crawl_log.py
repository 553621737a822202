"""Parse the crawler log into typed events, run summaries and timings."""

import re

from pyspark.sql import DataFrame

from cataloom.functions.dates import millis_between
from cataloom.functions.sql import aliased_columns, with_columns
from cataloom.functions.text import regex_extract, matches, trim_trailing
from cataloom.operators.ordering import last_before, flag_median_rows, scan_ordered
from cataloom.workspace import materialize

# Message template per event type. Placeholders: N is a page number, M a count, S an HTTP status and X free text.
MESSAGE_TEMPLATES = {
    "start": "run started, {M} pages already done",
    "skip": "page {N} already done",
    "request": "page {N} requested: {URL}",
    "parsed": "page {N} gave {M} records",
    "no_list": "page {N} has no list",
    "pending": "page {N} left pending",
    "bad_status": "status {S} from {URL}",
    "no_answer": r"no answer from {URL} \({X}\)",
    "bad_card": "card dropped: {X}",
    "finish": "run finished: {X}",
}
_PLACEHOLDER_PATTERNS = {
    "N": "([0-9]{1,9})",
    "M": "([0-9]{1,9})",
    "S": "([0-9]{1,9})",
    "URL": "([^ ]+)",
    "X": "(.*)",
}
_LOG_LINE_PATTERN = (
    r"(?s)\A\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d,\d{3} \[(?:INFO|WARNING|ERROR)\] ."
)

EVENT_COLUMNS = (
    "listing_id",
    "line_no",
    "logged_at",
    "level",
    "event",
    "page",
    "amount",
    "status",
    "url",
)


def parse_crawl_log(log: DataFrame) -> DataFrame:
    """Parse each line that has a valid timestamp, a known log level and a message into a typed event."""
    entries = with_columns(
        _with_timestamp(log).filter("logged_at IS NOT NULL"),
        level="substring_index(substr(text, 26), ']', 1)",
        message="substr(text, instr(text, ']') + 2)",
    )
    when_clauses = " ".join(
        f"WHEN {matches('message', _template_to_regex(template))} THEN '{event}'"
        for event, template in MESSAGE_TEMPLATES.items()
    )
    return with_columns(
        with_columns(entries, event=f"CASE {when_clauses} ELSE 'other' END"),
        page=f"int({_extract_placeholder('N')})",
        amount=f"int({_extract_placeholder('M')})",
        status=f"int({_extract_placeholder('S')})",
        url=_extract_placeholder("URL"),
    ).selectExpr(*EVENT_COLUMNS)


def find_unparseable_lines(log: DataFrame) -> DataFrame:
    """Return the non-blank lines that cannot be parsed into an event."""
    return (
        _with_timestamp(log)
        .filter("logged_at IS NULL AND text <> ''")
        .select(*log.columns)
    )


def summarize_crawl_runs(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per run. A run spans from a start event to the listing's next start event."""
    events = events.drop("page", "status", "url")
    start_marker = "if(event = 'start', line_no, NULL)"
    runs = (
        scan_ordered(
            events, ["listing_id"], ["line_no"], earlier_start=last_before(start_marker)
        )
        .groupBy(
            "listing_id",
            *aliased_columns(start_line=f"coalesce({start_marker}, earlier_start)"),
        )
        .agg(
            *aliased_columns(
                started_at="min_by(logged_at, line_no)",
                seconds=millis_between(
                    "min_by(logged_at, line_no)", "max_by(logged_at, line_no)"
                )
                + " / 1000",
                finished="bool_or(event = 'finish')",
                n_requested="count_if(event = 'request')",
                n_skipped="count_if(event = 'skip')",
                n_records="sum(if(event = 'parsed', amount, 0))",
                n_warnings="count_if(level = 'WARNING')",
                n_errors="count_if(level = 'ERROR')",
            )
        )
        .filter("start_line IS NOT NULL")
    )
    return with_columns(
        runs, records_per_second="if(seconds > 0, n_records / seconds, NULL)"
    )


def compute_page_timings(events: DataFrame) -> DataFrame:
    """Compute daily page latency statistics, in seconds.

    Both phases start at the request: ``list`` ends when the page is parsed, ``page`` when the crawler moves on.
    """
    timing_events = events.filter(
        "event IN ('request', 'parsed', 'skip', 'finish', 'start')"
    )
    timing_events = timing_events.select(
        "listing_id", "line_no", "logged_at", "event", "page"
    )
    previous_boundary = last_before(
        "if(event = 'parsed', NULL, struct(line_no, logged_at, event, page))"
    )
    phase = "CASE WHEN event = 'parsed' THEN if(page = visit.page, 'list', NULL) WHEN event <> 'start' THEN 'page' END"
    histogram = (
        scan_ordered(
            timing_events, ["listing_id"], ["line_no"], visit=previous_boundary
        )
        .selectExpr(
            "*",
            f"{phase} AS phase",
            "date(visit.logged_at) AS log_date",
            "visit.line_no AS request_line",
        )
        .filter("visit.event = 'request' AND phase IS NOT NULL")
        .groupBy("listing_id", "request_line", "log_date", "phase")
        .agg(
            *aliased_columns(
                millis=f"min_by({millis_between('visit.logged_at', 'logged_at')}, line_no)"
            )
        )
        .groupBy("log_date", "phase", "millis")
        .agg(*aliased_columns(n="count(*)"))
    )
    return (
        flag_median_rows(histogram, ["log_date", "phase"], "millis", "n")
        .groupBy("log_date", "phase")
        .agg(
            *aliased_columns(
                n_pages="sum(n)",
                mean_seconds="sum(millis * n) / sum(n) / 1000",
                median_seconds="avg(millis) FILTER (WHERE is_middle) / 1000",
                min_seconds="min(millis) / 1000",
                max_seconds="max(millis) / 1000",
            )
        )
    )


def reconcile_saved_pages(events: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Reconcile each ``parsed`` event with the dataset lines appended between it and the listing's next one.

    Lines appended before a listing's first ``parsed`` event are reported in a separate row with ``line_no`` 0.
    """
    parsed_events = events.filter("event = 'parsed'").selectExpr(
        "listing_id",
        "logged_at AS at",
        "false AS is_saved",
        "line_no",
        "struct(line_no, page, amount) AS own",
    )
    saved_counts = (
        parsed_lines.groupBy(
            "listing_id", *aliased_columns(at="appended_at", is_saved="true")
        )
        .agg(*aliased_columns(n_saved="count_if(loads)", n_rejected="count(reason)"))
        .filter("n_saved + n_rejected > 0")
    )
    # Materialize to avoid parsing everything twice, since range partitioning samples its input first.
    timeline = materialize(
        parsed_events.unionByName(saved_counts, allowMissingColumns=True), "timeline"
    )
    verdict = """CASE WHEN event IS NULL THEN 'unlogged' WHEN n_saved < event.amount THEN 'short'
        WHEN n_rejected > 0 THEN 'damaged' WHEN n_saved > event.amount THEN 'surplus' ELSE 'matched' END"""
    return (
        scan_ordered(
            timeline,
            ["listing_id"],
            ["at", "is_saved", "line_no"],
            earlier=last_before("own"),
        )
        .groupBy("listing_id", *aliased_columns(event="coalesce(own, earlier)"))
        .agg(
            *aliased_columns(
                n_saved="coalesce(sum(n_saved), 0)",
                n_rejected="coalesce(sum(n_rejected), 0)",
            )
        )
        .selectExpr(
            "listing_id",
            "coalesce(event.line_no, 0) AS line_no",
            "event.page",
            "coalesce(event.amount, 0L) AS n_logged",
            "n_saved",
            "n_rejected",
            f"{verdict} AS verdict",
        )
    )


def _with_timestamp(log: DataFrame) -> DataFrame:
    """Add ``text`` (the trimmed line) and ``logged_at``, which is null unless the line is a well-formed entry."""
    timestamp = "try_cast(replace(left(text, 23), ',', '.') AS TIMESTAMP_NTZ)"
    is_valid_entry = (
        f"{matches('text', _LOG_LINE_PATTERN)} AND NOT startswith(text, '0000')"
    )
    return with_columns(
        with_columns(log, text=trim_trailing("line")),
        logged_at=f"if({is_valid_entry}, {timestamp}, NULL)",
    )


def _template_to_regex(template: str) -> str:
    return rf"(?s)\A{template.format(**_PLACEHOLDER_PATTERNS)}\z"


def _extract_placeholder(name: str) -> str:
    """Extract a placeholder's value from ``message``, or null if the event's template has no such placeholder."""
    when_clauses = []
    for event, template in MESSAGE_TEMPLATES.items():
        placeholders = re.findall(r"{(\w+)}", template)
        if name in placeholders:
            when_clauses.append(
                f"WHEN '{event}' THEN {regex_extract('message', _template_to_regex(template), placeholders.index(name) + 1)}"
            )
    return f"CASE event {' '.join(when_clauses)} END"
