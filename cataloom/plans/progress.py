"""Queries on the crawl frontier and its completed and pending list pages."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.operators import page_ranges, progress
from cataloom.sources import ledger
from cataloom.sources.tables import read_table, save_json, save_table, table_path
from cataloom.workspace import resolve_output_folder


def read_input_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ledger from the input tables, or return an empty DataFrame if it does not exist."""
    return ledger.read_progress(spark, table_path(tables, "progress"))


PAGE_FRONTIER_SQL = """
SELECT listing_id, page::INT AS page, replace(url_template, '{}', page::VARCHAR) AS url
FROM (SELECT *, unnest(generate_series(1, total_pages)) AS page FROM listings)"""


def page_frontier(spark: SparkSession, tables: str) -> DataFrame:
    """Build the crawl frontier: every page of every listing, with its URL."""
    return progress.build_page_frontier(read_table(spark, tables, "listings"))


READ_PROGRESS_SQL = "SELECT DISTINCT listing_id, page FROM progress"


def read_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct completed pages, or an empty DataFrame if there is no ledger."""
    return progress.done_pages(read_input_ledger(spark, tables))


PENDING_PAGES_SQL = (
    f"FROM ({PAGE_FRONTIER_SQL}) ANTI JOIN progress USING (listing_id, page)"
)


def pending_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the list pages that still need to be fetched."""
    return progress.pending_pages(
        page_frontier(spark, tables), read_input_ledger(spark, tables)
    )


_CONTIGUOUS_RANGES_SQL = """
SELECT listing_id, min(page)::BIGINT AS first_page, max(page)::BIGINT AS last_page, count(*) AS n_pages
FROM (SELECT *, page - row_number() OVER (PARTITION BY listing_id ORDER BY page) AS stretch FROM pages_given)
GROUP BY listing_id, stretch"""

DONE_PAGE_RANGES_SQL = (
    f"WITH pages_given AS ({READ_PROGRESS_SQL}) {_CONTIGUOUS_RANGES_SQL}"
)


def done_page_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the ledger as contiguous ranges of completed pages per listing."""
    return page_ranges.merge_across_blocks(_read_merged_ledger(spark, tables))


PENDING_PAGE_RANGES_SQL = (
    f"WITH pages_given AS ({PENDING_PAGES_SQL}) {_CONTIGUOUS_RANGES_SQL}"
)


def pending_page_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Compute contiguous ranges of pending pages by range subtraction, without enumerating pages."""
    gaps = page_ranges.find_gaps(
        read_table(spark, tables, "listings"), _read_merged_ledger(spark, tables)
    )
    return page_ranges.merge_across_blocks(
        gaps.selectExpr("listing_id", "inline(gaps)")
    )


def _read_merged_ledger(spark: SparkSession, tables: str) -> DataFrame:
    return page_ranges.merge_ranges(
        page_ranges.to_ranges(read_input_ledger(spark, tables))
    )


COMPLETED_PAGE_COUNT_SQL = (
    "SELECT listing_id, count(DISTINCT page) AS n_done FROM progress GROUP BY ALL"
)


def completed_page_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the pages per listing that a resumed run treats as completed."""
    return progress.count_completed_pages(read_input_ledger(spark, tables))


SORTED_PROGRESS_SQL = "SELECT listing_id, list(DISTINCT page ORDER BY page) AS done_pages FROM progress GROUP BY ALL"


def sorted_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listing's completed pages in ascending order."""
    return progress.collect_sorted_progress(read_input_ledger(spark, tables))


MERGE_PROGRESS_SQL = r"""
WITH files AS (
    SELECT listing_id, CASE
        WHEN regexp_full_match(body, '\s*\[\s*(-?\d+\s*(,\s*-?\d+\s*)*)?\]\s*') THEN try(body::JSON::INT[]) END AS pages
    FROM progress_files),
entries AS (
    SELECT listing_id, page, true AS in_ledger FROM progress
    UNION ALL SELECT listing_id, unnest(pages), false FROM files),
merged AS (
    SELECT listing_id, list(DISTINCT page ORDER BY page) AS done, count(DISTINCT page) FILTER (in_ledger) AS n_before
    FROM entries GROUP BY ALL)
SELECT listing_id, coalesce(done, []) AS done_pages, len(done_pages) AS n_done,
    n_done - coalesce(n_before, 0) AS n_imported,
    CASE WHEN files.listing_id IS NULL THEN 'missing' WHEN pages IS NULL THEN 'invalid' ELSE 'valid' END AS file_state
FROM merged FULL JOIN files USING (listing_id)"""


def merge_progress(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the crawler's progress files with the ledger.

    Writes ``ledger``, ``progress_files`` (one ascending JSON array per listing) and ``quarantine``.
    """
    output = resolve_output_folder(spark, output, "progress")
    existing_ledger = read_input_ledger(spark, tables)
    files = progress.parse_progress_files(read_table(spark, tables, "progress_files"))
    save_table(files.filter("pages IS NULL").drop("pages"), f"{output}/quarantine")
    merged = save_table(
        progress.merge_progress(
            existing_ledger, files, ledger.next_batch_id(existing_ledger)
        ),
        f"{output}/ledger",
    )
    summary = progress.summarize_merge(merged, files)
    save_json(summary.select("listing_id", "done_pages"), f"{output}/progress_files")
    return summary


LEDGER_AUDIT_SQL = f"""
WITH done AS (
    SELECT listing_id, count(*) AS n_done, count(*) FILTER (n_batches > 1) AS n_recommitted,
        count(*) FILTER (page NOT BETWEEN 1 AND coalesce(total_pages, 0)) AS n_outside
    FROM (SELECT listing_id, page, count(DISTINCT batch_id) AS n_batches FROM progress GROUP BY ALL)
    LEFT JOIN listings USING (listing_id) GROUP BY ALL),
pending AS (
    SELECT listing_id, count(*) AS n_pending, min(page) AS first_pending FROM ({PENDING_PAGES_SQL}) GROUP BY ALL)
SELECT listing_id, total_pages IS NOT NULL AS listed, coalesce(n_done, 0) AS n_done,
    coalesce(n_outside, 0) AS n_outside, coalesce(n_recommitted, 0) AS n_recommitted,
    coalesce(n_pending, 0) AS n_pending, first_pending
FROM listings FULL JOIN done USING (listing_id) LEFT JOIN pending USING (listing_id)"""


def ledger_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each listing's completed and pending page counts, resume point and invalid ledger entries."""
    return progress.audit_ledger(
        read_table(spark, tables, "listings"), read_input_ledger(spark, tables)
    )
