"""Queries on titles: their current state, their history and their rankings."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.jobs.titles import (
    compact_dataset,
    merge_crawl,
    repair_titles,
    title_table,
)
from cataloom.operators import history, rankings, titles
from cataloom.plans.catalog import catalog_records
from cataloom.plans.dataset import READ_JSONL_SQL, WHITE_SPACE_SQL, dataset_lines
from cataloom.record import TITLE_COLUMNS
from cataloom.sources.keyed_table import KeyedTable
from cataloom.sources.tables import stream_table, table_path
from cataloom.streaming.totals import follow_current_catalog
from cataloom.workspace import resolve_output_folder

_TITLE_RECORDS_SQL = f"FROM ({READ_JSONL_SQL}) WHERE detail_url <> ''"


def get_current_titles(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Return the latest record for each title, optionally limited to ``columns``, without writing a table."""
    return titles.build_current_catalog(
        dataset_lines(spark, tables), columns or TITLE_COLUMNS
    )


CURRENT_CATALOG_SQL = f"""
SELECT detail_url, cover_url, title, episodes, air_date, director, writers, score, votes, media_type, voice_actors,
    count(*) OVER same AS n_records, min(appended_at) OVER same AS first_seen, max(appended_at) OVER same AS last_seen
FROM ({_TITLE_RECORDS_SQL}) WINDOW same AS (PARTITION BY detail_url)
QUALIFY row_number() OVER (PARTITION BY detail_url ORDER BY appended_at DESC, file_path DESC, file_pos DESC) = 1"""


def current_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compact the append-only dataset into a saved table with the latest record for each title."""
    return compact_dataset(
        dataset_lines(spark, tables), resolve_output_folder(spark, output, "titles")
    ).read()


def stream_current_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert newly appended records into the saved title table."""
    line_stream = stream_table(spark, tables, "dataset_lines")
    return follow_current_catalog(
        line_stream, resolve_output_folder(spark, output, "stream_titles")
    )


def upsert_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert a new crawl into the title table: insert new titles, update changed ones, keep the rest."""
    merged = merge_crawl(
        _get_or_create_title_table(spark, tables, output),
        catalog_records(spark, tables),
    )
    return merged.drop("n_records", "first_seen", "last_seen")


def repair_enrichment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill titles whose enrichment lookup failed, using pages stored since the failure."""
    repaired = repair_titles(
        _get_or_create_title_table(spark, tables, output),
        table_path(tables, "responses"),
    )
    return repaired.select("detail_url", *titles.REPAIRED_COLUMNS, "outcome")


CONFLICTING_FIELDS_SQL = f"""
WITH fields AS (
    SELECT detail_url, title, nullif(episodes, 0)::VARCHAR AS episodes, air_date, director, media_type
    FROM ({_TITLE_RECORDS_SQL})),
counts AS (
    SELECT detail_url, field, value, count(*) AS n
    FROM (UNPIVOT fields ON COLUMNS(* EXCLUDE (detail_url)) INTO NAME field VALUE value)
    WHERE value NOT IN ('', '未知') GROUP BY ALL)
SELECT detail_url, field, count(*) AS n_values, first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count, sum(n)::BIGINT AS n_known
FROM counts GROUP BY ALL HAVING n_values > 1"""


def conflicting_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Find titles whose records have conflicting values for a field that should be stable."""
    return titles.find_conflicting_fields(dataset_lines(spark, tables))


PARSE_AIR_DATES_SQL = rf"""
WITH trimmed AS (
    SELECT detail_url, air_date,
        regexp_replace(split_part(air_date, '(', 1), '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g') AS text
    FROM ({CURRENT_CATALOG_SQL})),
tried AS (
    SELECT *, regexp_extract(text, '^[1-9]\d\d\d\S*$') AS candidate,
        try_strptime(candidate, ['%Y年%m月%d日', '%Y-%m-%d', '%Y/%m/%d', '%Y.%m.%d']) AS to_day,
        coalesce(to_day, try_strptime(candidate, ['%Y年%m月', '%Y-%m'])) AS to_month,
        coalesce(to_month, try_strptime(candidate, ['%Y年', '%Y'])) AS to_year
    FROM trimmed)
SELECT detail_url, air_date,
    CASE WHEN to_day IS NOT NULL THEN 'day' WHEN to_month IS NOT NULL THEN 'month' WHEN to_year IS NOT NULL THEN 'year'
        WHEN air_date NOT IN ('', '未知') THEN 'invalid' ELSE 'missing' END AS date_state,
    year(to_year)::INT AS air_year, month(to_month)::INT AS air_month, day(to_day)::INT AS air_day
FROM tried"""


def parse_air_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each title's air date into year, month and day, and flag invalid dates."""
    parsed = titles.parse_air_dates(get_current_titles(spark, tables, "air_date"))
    return parsed.select(
        "detail_url", "air_date", "date_state", "air_year", "air_month", "air_day"
    )


RATING_HISTORY_SQL = f"""
WITH observations AS (
    FROM ({_TITLE_RECORDS_SQL}) WHERE score > 0 AND votes > 0
    QUALIFY row_number() OVER (PARTITION BY detail_url, appended_at ORDER BY file_path DESC, file_pos DESC) = 1),
changes AS (
    FROM observations WINDOW earlier AS (PARTITION BY detail_url ORDER BY appended_at)
    QUALIFY score IS DISTINCT FROM lag(score) OVER earlier OR votes <> lag(votes) OVER earlier)
SELECT detail_url, row_number() OVER timeline AS version, score, votes, appended_at AS valid_from,
    lead(appended_at) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY detail_url ORDER BY appended_at)"""


def rating_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build an SCD Type 2 history of each title's score and vote count."""
    return history.build_rating_history(dataset_lines(spark, tables))


RANK_GAPS_SQL = f"""
WITH steps AS (
    SELECT *, lag(rank, 1, 0) OVER (PARTITION BY listing_id, file_path ORDER BY rank) AS previous
    FROM ({READ_JSONL_SQL}) WHERE rank > 0)
SELECT listing_id, file_path, previous + 1 AS from_rank, rank - 1 AS to_rank, rank - previous - 1 AS n_missing
FROM steps WHERE rank - previous > 1"""


def rank_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find rank ranges missing from a crawl due to failed pages, dropped cards or mid-crawl reordering."""
    return history.find_rank_gaps(dataset_lines(spark, tables))


RANK_CHANGES_SQL = f"""
WITH ranked AS (
    SELECT *, max(appended_at) OVER (PARTITION BY listing_id, file_path) AS ended_at
    FROM ({_TITLE_RECORDS_SQL}) WHERE rank > 0),
aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY listing_id ORDER BY ended_at DESC, file_path DESC) AS age FROM ranked)
SELECT listing_id, detail_url, min(rank) FILTER (age = 2) AS old_rank, min(rank) FILTER (age = 1) AS new_rank,
    old_rank - new_rank AS places_gained,
    CASE WHEN places_gained > 0 THEN 'up' WHEN places_gained < 0 THEN 'down' WHEN places_gained = 0 THEN 'same'
        WHEN old_rank IS NULL THEN 'entered' ELSE 'unseen' END AS movement
FROM aged WHERE age <= 2 AND listing_id IN (SELECT listing_id FROM aged WHERE age = 2)
GROUP BY listing_id, detail_url"""


def rank_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute rank changes between each listing's last two crawls, including new and missing titles."""
    return history.compute_rank_changes(dataset_lines(spark, tables))


CATALOG_RANKING_SQL = f"""
SELECT *, rank() OVER (ORDER BY score DESC, votes DESC) AS overall_rank,
    rank() OVER (PARTITION BY media_type ORDER BY score DESC, votes DESC) AS type_rank,
    overall_rank / count(*) OVER () AS top_share
FROM (
    SELECT detail_url, title, coalesce(nullif(media_type, ''), '未知') AS media_type, score, votes
    FROM ({CURRENT_CATALOG_SQL}) WHERE score > 0 AND votes > 0)"""


def catalog_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all rated titles across listings, both overall and within each media type."""
    return rankings.rank_catalog(
        get_current_titles(spark, tables, "title", "media_type", "score", "votes")
    )


YEAR_TYPE_SUMMARY_SQL = f"""
WITH dated AS (
    SELECT coalesce(air_year::VARCHAR, '未知') AS y, coalesce(nullif(media_type, ''), '未知') AS t,
        episodes, score, votes, score > 0 AND votes > 0 AS rated
    FROM ({CURRENT_CATALOG_SQL}) JOIN ({PARSE_AIR_DATES_SQL}) USING (detail_url))
SELECT ['cell', 'year', 'type', 'total'][grouping(y, t) + 1] AS level,
    coalesce(y, 'all') AS air_year, coalesce(t, 'all') AS media_type,
    count(*) AS n_titles, count(*) FILTER (rated) AS n_rated,
    coalesce(sum(votes) FILTER (rated), 0)::BIGINT AS total_votes,
    avg(score) FILTER (rated) AS mean_score, median(episodes) FILTER (episodes > 0) AS median_episodes
FROM dated GROUP BY CUBE (y, t) HAVING n_titles > 0"""


def year_type_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate title counts and ratings by first air year and media type, with subtotals."""
    columns = "air_date", "media_type", "episodes", "score", "votes"
    return rankings.summarize_by_year_and_type(
        get_current_titles(spark, tables, *columns)
    )


def _get_or_create_title_table(
    spark: SparkSession, tables: str, output: str | None
) -> KeyedTable:
    """Return the title table under ``output``, compacting the dataset to create it if it does not exist."""
    table = title_table(spark, resolve_output_folder(spark, output, "titles"))
    return (
        table
        if table.last_batch_id() >= 0
        else compact_dataset(dataset_lines(spark, tables), table.path)
    )
