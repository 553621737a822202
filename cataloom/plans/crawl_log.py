"""Queries on the crawler's log."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.operators import crawl_log
from cataloom.operators.records import parse_lines
from cataloom.sources.tables import read_table, save_table
from cataloom.workspace import resolve_output_folder

PARSE_CRAWL_LOG_SQL = r"""
WITH entries AS (
    SELECT listing_id, line_no, unnest(regexp_extract(regexp_replace(line, '[\t-\r\x85\p{Z}]+$', ''),
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) \[(INFO|WARNING|ERROR)\] (.+)$', ['stamp', 'level', 'message']))
    FROM crawl_log),
events AS (
    SELECT *, try_strptime(stamp, '%Y-%m-%d %H:%M:%S,%g') AS logged_at, string_split(message, ' ') AS words, CASE
        WHEN message ~ 'run started, \d{1,9} pages already done' THEN 'start'
        WHEN message ~ 'page \d{1,9} already done' THEN 'skip'
        WHEN message ~ 'page \d{1,9} requested: [^ ]+' THEN 'request'
        WHEN message ~ 'page \d{1,9} gave \d{1,9} records' THEN 'parsed'
        WHEN message ~ 'page \d{1,9} has no list' THEN 'no_list'
        WHEN message ~ 'page \d{1,9} left pending' THEN 'pending'
        WHEN message ~ 'status \d{1,9} from [^ ]+' THEN 'bad_status'
        WHEN message ~ '(?s)no answer from [^ ]+ \(.*\)' THEN 'no_answer'
        WHEN message LIKE 'card dropped: %' THEN 'bad_card'
        WHEN message LIKE 'run finished: %' THEN 'finish'
        ELSE 'other' END AS event
    FROM entries)
SELECT listing_id, line_no, logged_at, level, event,
    CASE WHEN event IN ('skip', 'request', 'parsed', 'no_list', 'pending') THEN words[2]::INT END AS page,
    CASE event WHEN 'start' THEN words[3]::INT WHEN 'parsed' THEN words[4]::INT END AS amount,
    CASE event WHEN 'bad_status' THEN words[2]::INT END AS status,
    CASE WHEN event IN ('request', 'bad_status', 'no_answer') THEN words[4] END AS url
FROM events WHERE year(logged_at) > 0"""


def parse_crawl_log(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse the log into typed events, writing unparseable non-blank lines to ``log_quarantine``."""
    log = read_table(spark, tables, "crawl_log")
    save_table(
        crawl_log.find_unparseable_lines(log),
        resolve_output_folder(spark, output, "log_quarantine"),
    )
    return crawl_log.parse_crawl_log(log)


CRAWL_RUNS_SQL = f"""
WITH events AS (
    SELECT *, max(line_no) FILTER (event = 'start') OVER (PARTITION BY listing_id ORDER BY line_no) AS start_line
    FROM ({PARSE_CRAWL_LOG_SQL}))
SELECT listing_id, start_line, arg_min(logged_at, line_no) AS started_at,
    (epoch_ms(arg_max(logged_at, line_no)) - epoch_ms(started_at)) / 1000 AS seconds,
    bool_or(event = 'finish') AS finished,
    count(*) FILTER (event = 'request') AS n_requested, count(*) FILTER (event = 'skip') AS n_skipped,
    coalesce(sum(amount) FILTER (event = 'parsed'), 0)::BIGINT AS n_records,
    count(*) FILTER (level = 'WARNING') AS n_warnings, count(*) FILTER (level = 'ERROR') AS n_errors,
    CASE WHEN seconds > 0 THEN n_records / seconds END AS records_per_second
FROM events WHERE start_line IS NOT NULL GROUP BY listing_id, start_line"""


def crawl_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Report each run's duration, record count, warnings, errors and completion status."""
    return crawl_log.summarize_crawl_runs(
        crawl_log.parse_crawl_log(read_table(spark, tables, "crawl_log"))
    )


PAGE_TIMINGS_SQL = f"""
WITH events AS ({PARSE_CRAWL_LOG_SQL}),
visits AS (
    SELECT *, lead(line_no) OVER file AS end_line, lead(logged_at) OVER file AS ended_at,
        lead(event) OVER file AS ending
    FROM events WHERE event IN ('request', 'skip', 'finish', 'start')
    WINDOW file AS (PARTITION BY listing_id ORDER BY line_no) QUALIFY event = 'request'),
spans AS (
    SELECT logged_at, 'page' AS phase, ended_at FROM visits WHERE ending <> 'start'
    UNION ALL
    SELECT v.logged_at, 'list', arg_min(e.logged_at, e.line_no)
    FROM visits v JOIN events e USING (listing_id, page)
    WHERE e.event = 'parsed' AND e.line_no > v.line_no AND (v.end_line IS NULL OR e.line_no < v.end_line)
    GROUP BY listing_id, v.line_no, v.logged_at)
SELECT logged_at::DATE AS log_date, phase, count(*) AS n_pages, avg(s) AS mean_seconds, median(s) AS median_seconds,
    min(s) AS min_seconds, max(s) AS max_seconds
FROM (SELECT *, (epoch_ms(ended_at) - epoch_ms(logged_at)) / 1000 AS s FROM spans) GROUP BY ALL"""


def page_timings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily latency statistics for fetching and parsing list pages, with and without enrichment."""
    return crawl_log.compute_page_timings(
        crawl_log.parse_crawl_log(read_table(spark, tables, "crawl_log"))
    )


def reconcile_saved_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the dataset with the log to find pages whose parsed records were lost, corrupted or duplicated."""
    events = crawl_log.parse_crawl_log(read_table(spark, tables, "crawl_log"))
    return crawl_log.reconcile_saved_pages(
        events, parse_lines(read_table(spark, tables, "dataset_lines"), [])
    )
