"""Job that resumes an interrupted crawl from the crawler's own progress files."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import aliased_columns, with_columns
from cataloom.jobs.ingest import Ingest
from cataloom.jobs.pages import Responses
from cataloom.operators.progress import (
    parse_progress_files,
    pending_pages,
    collect_sorted_progress,
)
from cataloom.sources import ledger, progress_files
from cataloom.sources.tables import save_table
from cataloom.workspace import materialize

# Ledger batch ID reserved for pages that the crawler saved itself.
_CRAWLER_BATCH_ID = 0


def resume_from_progress_files(
    ingest: Ingest, listings: DataFrame, responses: Responses, progress_dir: str
) -> DataFrame:
    """Ingest the pages missing from the progress files in ``progress_dir``, then add them to those files.

    An invalid file blocks only its own listing. It is left unchanged and copied to ``invalid_progress``
    under the ingest's output. Returns one row per listing, with the ``file_state`` and skipped page count before
    the run, and the saved record count, the file's ``done_pages`` and the pending page count after it.
    """
    state_expr = "CASE WHEN body IS NULL THEN 'missing' WHEN pages IS NULL THEN 'invalid' ELSE 'valid' END"
    before = with_columns(
        listings.join(_read(listings, progress_dir), "listing_id"),
        file_state=state_expr,
    )
    before = materialize(before, "progress-before")
    save_table(
        before.filter("file_state = 'invalid'").select("listing_id", "body"),
        f"{ingest.output}/invalid_progress",
    )

    resumable = before.filter("file_state <> 'invalid'")
    done_pages = resumable.selectExpr("listing_id", "explode(pages) AS page")
    ledger.write_progress(
        pending_pages(done_pages, ingest.progress()), ingest.ledger, _CRAWLER_BATCH_ID
    )
    ingest.run(resumable.select(*listings.columns), responses)
    updates = resumable.join(
        collect_sorted_progress(ingest.progress()), "listing_id"
    ).filter("NOT done_pages <=> pages")
    progress_files.write_files(
        updates.selectExpr("listing_id", "to_json(done_pages) AS body"), progress_dir
    )

    after = _read(listings, progress_dir).selectExpr(
        "listing_id", "if(body IS NULL, array(), pages) AS done_pages"
    )
    record_counts = (
        ingest.records()
        .groupBy("listing_id")
        .agg(*aliased_columns(n_records="count(*)"))
    )
    report = before.join(after, "listing_id").join(record_counts, "listing_id", "left")
    report = report.selectExpr(
        "listing_id",
        "file_state",
        f"if(body IS NULL, 0, {_count_pages_in_range('pages')}) AS n_skipped",
        "coalesce(n_records, 0) AS n_records",
        "done_pages",
        f"greatest(total_pages, 0) - {_count_pages_in_range('done_pages')} AS n_pending",
    )
    return materialize(report, "takeover")


def _read(listings: DataFrame, progress_dir: str) -> DataFrame:
    parsed = parse_progress_files(progress_files.read_files(listings, progress_dir))
    return with_columns(parsed, pages="sort_array(array_distinct(pages))")


def _count_pages_in_range(pages_col: str) -> str:
    return f"bigint(array_size(filter({pages_col}, page -> page BETWEEN 1 AND total_pages)))"
