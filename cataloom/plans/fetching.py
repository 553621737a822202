"""Queries on stored responses and fetch health."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.operators import fetching, responses
from cataloom.sources.tables import read_table, stream_table
from cataloom.streaming.totals import follow_fetch_health
from cataloom.workspace import resolve_output_folder

_KIND_SQL = """CASE WHEN url LIKE '%/characters' THEN 'characters' WHEN url LIKE '%/subject/%' THEN 'detail'
    WHEN url LIKE '%page=%' THEN 'list' ELSE 'other' END"""

READ_RESPONSES_SQL = "FROM responses"


def read_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Read all stored HTTP attempts using the declared schema."""
    return read_table(spark, tables, "responses")


def decode_bodies(spark: SparkSession, tables: str) -> DataFrame:
    """Decode raw response bodies as UTF-8 and flag those with invalid bytes."""
    return responses.decode_bodies(read_table(spark, tables, "captures"))


FINAL_RESPONSES_SQL = """
SELECT url, request_id, attempt, fetched_at, status, coalesce(status = 200, false) AS usable,
    CASE WHEN status = 200 THEN coalesce(html, '') END AS html
FROM responses
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC, attempt DESC) = 1"""


def final_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the final response per URL after retries and refetches, with a ``usable`` flag."""
    return responses.get_final_responses(read_responses(spark, tables))


USABLE_RESPONSES_SQL = (
    f"SELECT url, fetched_at, html FROM ({FINAL_RESPONSES_SQL}) WHERE usable"
)


def usable_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pages usable for extraction: final responses with status 200."""
    return responses.filter_usable_responses(final_responses(spark, tables)).select(
        "url", "fetched_at", "html"
    )


RETRY_OUTCOMES_SQL = f"""
WITH requests AS (
    SELECT *, count(*) OVER request AS n_rows FROM (SELECT DISTINCT * EXCLUDE (html) FROM responses)
    WINDOW request AS (PARTITION BY request_id, url) QUALIFY attempt = max(attempt) OVER request)
SELECT fetched_at::DATE AS fetch_date, {_KIND_SQL} AS kind,
    CASE WHEN status = 200 THEN if(attempt > 1, 'recovered', 'ok')
        WHEN status IS NULL OR status IN (429, 500, 502, 503, 504) THEN if(attempt >= 6, 'exhausted', 'abandoned')
        ELSE 'refused' END AS outcome,
    count(*) AS n_requests, sum(n_rows)::BIGINT AS n_attempts, count(DISTINCT url) AS n_urls
FROM requests GROUP BY ALL"""


def retry_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Report request outcomes and attempt counts per day and page type."""
    return fetching.summarize_retry_outcomes(read_responses(spark, tables))


def markup_health(spark: SparkSession, tables: str) -> DataFrame:
    """Count successful responses missing the expected markup per day, to detect redesigns and block pages."""
    return fetching.summarize_markup_health(read_responses(spark, tables))


PAGE_VERSIONS_SQL = """
WITH fetches AS (
    SELECT *, body <> lag(body) OVER (PARTITION BY url ORDER BY fetched_at, request_id, attempt) AS changed
    FROM (SELECT DISTINCT * EXCLUDE (html), coalesce(html, '') AS body FROM responses WHERE status = 200))
SELECT url, count(*) AS n_fetches, count(DISTINCT body) AS n_versions, count(*) FILTER (changed) AS n_changes,
    min(fetched_at) AS first_fetched_at, max(fetched_at) FILTER (changed) AS last_changed_at
FROM fetches GROUP BY url HAVING n_fetches >= 2"""


def page_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Count content changes in refetched pages, to decide which are worth fetching again."""
    return fetching.count_page_versions(read_responses(spark, tables))


FETCH_HEALTH_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS window_start, {_KIND_SQL} AS kind, count(*) AS n_attempts,
    count(*) FILTER (status = 200) AS n_ok, count(*) FILTER (status = 429) AS n_throttled,
    count(*) FILTER (status BETWEEN 500 AND 599) AS n_server_error, count(*) FILTER (status IS NULL) AS n_no_answer,
    count(*) FILTER (status NOT IN (200, 429) AND status NOT BETWEEN 500 AND 599) AS n_other
FROM (SELECT DISTINCT * EXCLUDE (html) FROM responses) GROUP BY ALL"""


def stream_fetch_health(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate the response stream into hourly windows to monitor throttling and outages."""
    response_stream = stream_table(spark, tables, "responses")
    return follow_fetch_health(
        response_stream, resolve_output_folder(spark, output, "stream_fetch_health")
    )
