"""Test queries against their reference SQL, run in DuckDB on the same tables."""

import duckdb
import pytest

from cataloom.plans import (
    crawl_log,
    dataset,
    fetching,
    list_pages,
    people,
    progress,
    quality,
    titles,
)
from cataloom.sources.tables import SCHEMAS, table_path
from tests.support.frames import assert_rows

STATEMENTS = {
    progress.page_frontier: progress.PAGE_FRONTIER_SQL,
    progress.read_progress: progress.READ_PROGRESS_SQL,
    progress.pending_pages: progress.PENDING_PAGES_SQL,
    progress.done_page_ranges: progress.DONE_PAGE_RANGES_SQL,
    progress.pending_page_ranges: progress.PENDING_PAGE_RANGES_SQL,
    progress.completed_page_count: progress.COMPLETED_PAGE_COUNT_SQL,
    progress.sorted_progress: progress.SORTED_PROGRESS_SQL,
    progress.merge_progress: progress.MERGE_PROGRESS_SQL,
    progress.ledger_audit: progress.LEDGER_AUDIT_SQL,
    fetching.read_responses: fetching.READ_RESPONSES_SQL,
    fetching.final_responses: fetching.FINAL_RESPONSES_SQL,
    fetching.usable_responses: fetching.USABLE_RESPONSES_SQL,
    fetching.retry_outcomes: fetching.RETRY_OUTCOMES_SQL,
    fetching.page_versions: fetching.PAGE_VERSIONS_SQL,
    fetching.stream_fetch_health: fetching.FETCH_HEALTH_SQL,
    list_pages.attach_list_pages: list_pages.ATTACH_LIST_PAGES_SQL,
    dataset.read_jsonl: dataset.READ_JSONL_SQL,
    dataset.jsonl_rejects: dataset.JSONL_REJECTS_SQL,
    dataset.export_jsonl: dataset.EXPORTED_RECORDS_SQL,
    dataset.export_csv: dataset.EXPORTED_RECORDS_SQL,
    quality.export_report: quality.QUALITY_COUNTS_SQL,
    quality.flag_missing_strings: quality.MISSING_STRINGS_SQL,
    quality.flag_missing_numbers: quality.MISSING_NUMBERS_SQL,
    quality.flag_missing_lists: quality.MISSING_LISTS_SQL,
    quality.missing_flags: quality.MISSING_FLAGS_SQL,
    quality.record_count: quality.RECORD_COUNT_SQL,
    quality.missing_profile: quality.MISSING_PROFILE_SQL,
    quality.anomaly_counts: quality.ANOMALY_COUNTS_SQL,
    quality.duplicate_count: quality.DUPLICATE_COUNT_SQL,
    quality.duplicate_records: quality.DUPLICATE_RECORDS_SQL,
    quality.quality_by_crawl: quality.QUALITY_BY_CRAWL_SQL,
    quality.quality_by_file: quality.QUALITY_BY_FILE_SQL,
    quality.line_verdicts: quality.LINE_VERDICTS_SQL,
    quality.schema_profile: quality.SCHEMA_PROFILE_SQL,
    quality.stream_quality_report: quality.QUALITY_BY_LISTING_SQL,
    titles.current_catalog: titles.CURRENT_CATALOG_SQL,
    titles.stream_current_catalog: titles.CURRENT_CATALOG_SQL,
    titles.conflicting_fields: titles.CONFLICTING_FIELDS_SQL,
    titles.parse_air_dates: titles.PARSE_AIR_DATES_SQL,
    titles.rating_history: titles.RATING_HISTORY_SQL,
    titles.rank_gaps: titles.RANK_GAPS_SQL,
    titles.rank_changes: titles.RANK_CHANGES_SQL,
    titles.catalog_ranking: titles.CATALOG_RANKING_SQL,
    titles.year_type_summary: titles.YEAR_TYPE_SUMMARY_SQL,
    people.people_summary: people.PEOPLE_SUMMARY_SQL,
    people.costar_pairs: people.COSTAR_PAIRS_SQL,
    people.related_titles: people.RELATED_TITLES_SQL,
    crawl_log.parse_crawl_log: crawl_log.PARSE_CRAWL_LOG_SQL,
    crawl_log.crawl_runs: crawl_log.CRAWL_RUNS_SQL,
    crawl_log.page_timings: crawl_log.PAGE_TIMINGS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(tables, name)).create_view(name)
        reference = conn.sql(STATEMENTS[query])
        expected_columns = reference.columns
        expected_rows = reference.fetchall()
    result_df = query(spark, tables)
    assert expected_rows and result_df.columns == expected_columns
    assert_rows(result_df, expected_rows)
