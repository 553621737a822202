"""Crawl progress for list pages: the frontier, completed pages and pending pages."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import aliased_columns, with_columns
from cataloom.functions.text import matches
from cataloom.functions.urls import page_url
from cataloom.record import PAGE_KEY

PAGES_PER_BLOCK = 10_000

_JSON_WHITESPACE = r"[ \t\n\r]*+"
_INTEGER = rf"-?(?:0|[1-9][0-9]*+){_JSON_WHITESPACE}"
_INTEGER_ARRAY = rf"\A{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}(?:{_INTEGER}(?:,{_JSON_WHITESPACE}{_INTEGER})*+)?\]{_JSON_WHITESPACE}\z"


def build_page_frontier(listings: DataFrame) -> DataFrame:
    """Generate pages 1 to ``total_pages`` for every listing, with their URLs.

    Pages are generated in blocks distributed across tasks, so a long listing cannot overload one task.
    """
    block_starts = f"sequence(1L, total_pages, {PAGES_PER_BLOCK})"
    block_pages = (
        f"sequence(first_page, least(first_page + {PAGES_PER_BLOCK - 1}, total_pages))"
    )
    return (
        listings.filter("total_pages >= 1")
        .selectExpr("*", f"explode({block_starts}) AS first_page")
        .repartition("listing_id", "first_page")
        .selectExpr("listing_id", "url_template", f"explode({block_pages}) AS page")
        .selectExpr(
            "listing_id",
            "int(page) AS page",
            f"{page_url('url_template', 'page')} AS url",
        )
    )


def done_pages(progress: DataFrame) -> DataFrame:
    """Return the distinct pages in the progress ledger."""
    return progress.select(*PAGE_KEY).distinct()


def pending_pages(frontier: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the frontier pages that are not in the progress ledger."""
    return frontier.join(done_pages(progress), list(PAGE_KEY), "left_anti")


def get_pages_with_records(records: DataFrame) -> DataFrame:
    """Return the pages that produced at least one record. Only these may be marked as completed."""
    return records.select(*PAGE_KEY).distinct()


def count_completed_pages(progress: DataFrame) -> DataFrame:
    """Count the distinct completed pages per listing."""
    return (
        done_pages(progress)
        .groupBy("listing_id")
        .agg(*aliased_columns(n_done="count(*)"))
    )


def collect_sorted_progress(progress: DataFrame) -> DataFrame:
    """Collect each listing's distinct completed pages in ascending order, matching the progress file format."""
    return (
        done_pages(progress)
        .groupBy("listing_id")
        .agg(*aliased_columns(done_pages="sort_array(collect_list(page))"))
    )


def parse_progress_files(files: DataFrame) -> DataFrame:
    """Parse ``body`` into ``pages``, which is null unless the body is exactly one JSON array of 32-bit integers."""
    return with_columns(
        files,
        pages=f"if({matches('body', _INTEGER_ARRAY)}, from_json(body, 'array<int>'), NULL)",
    )


def merge_progress(
    progress: DataFrame, parsed_files: DataFrame, batch_id: int
) -> DataFrame:
    """Merge the ledger with the valid progress files, deduplicating by page.

    Pages in the ledger keep their earliest commit. Pages found only in a file get ``batch_id`` and are flagged ``imported``.
    """
    file_pages = parsed_files.selectExpr("listing_id", "explode(pages) AS page")
    return (
        progress.unionByName(file_pages, allowMissingColumns=True)
        .groupBy(*PAGE_KEY)
        .agg(*aliased_columns(first_commit="min(batch_id)"))
        .selectExpr(
            *PAGE_KEY,
            f"coalesce(first_commit, {batch_id}L) AS batch_id",
            "first_commit IS NULL AS imported",
        )
    )


def summarize_merge(merged: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Summarize a merge per listing: completed pages, imported page count and progress file state."""
    page_stats = merged.groupBy("listing_id").agg(
        *aliased_columns(
            done_pages="sort_array(collect_list(page))",
            n_done="count(*)",
            n_imported="count_if(imported)",
        )
    )
    file_states = parsed_files.selectExpr(
        "listing_id", "if(pages IS NULL, 'invalid', 'valid') AS file_state"
    )
    return page_stats.join(file_states, "listing_id", "full").selectExpr(
        "listing_id",
        "coalesce(done_pages, array()) AS done_pages",
        "coalesce(n_done, 0) AS n_done",
        "coalesce(n_imported, 0) AS n_imported",
        "coalesce(file_state, 'missing') AS file_state",
    )


def audit_ledger(listings: DataFrame, progress: DataFrame) -> DataFrame:
    """Report each listing's resume page and its counts of completed, pending, out-of-range and recommitted pages."""
    # Add a placeholder row with a null page for each listing, so paused listings are also reported.
    entries = (
        listings.selectExpr("listing_id", "true AS listed")
        .unionByName(
            build_page_frontier(listings).selectExpr(*PAGE_KEY, "true AS wanted"),
            allowMissingColumns=True,
        )
        .unionByName(progress, allowMissingColumns=True)
    )
    page_flags = entries.groupBy(*PAGE_KEY).agg(
        *aliased_columns(
            listed="count(listed) > 0",
            wanted="count(wanted) > 0",
            done="count(batch_id) > 0",
            recommitted="min(batch_id) < max(batch_id)",
        )
    )
    return page_flags.groupBy("listing_id").agg(
        *aliased_columns(
            listed="bool_or(listed)",
            n_done="count_if(done)",
            n_outside="count_if(done AND NOT wanted)",
            n_recommitted="count_if(recommitted)",
            n_pending="count_if(wanted AND NOT done)",
            first_pending="min(page) FILTER (WHERE wanted AND NOT done)",
        )
    )
