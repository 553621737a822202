"""Data quality queries on the dataset."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cataloom.jobs.check import check_dataset
from cataloom.operators import quality
from cataloom.operators.records import (
    LINE_KEY,
    load_lines,
    parse_lines,
    with_fingerprint,
)
from cataloom.plans.dataset import (
    JSONL_REJECTS_SQL,
    LOADED_LINES_SQL,
    READ_JSONL_SQL,
    WHITE_SPACE_SQL,
    dataset_lines,
)
from cataloom.record import CHECKED_COLUMNS, FIELD_BY_COLUMN
from cataloom.sources.report import save_report
from cataloom.sources.tables import stream_table
from cataloom.streaming.totals import follow_quality
from cataloom.workspace import resolve_output_folder

_ZERO_VALUES = "'false', '0', '-0', '0.0', '-0.0'"
_EMPTY_VALUES = _ZERO_VALUES + """, 'null', '""', '[]', '{}'"""


def _flags_sql(columns: tuple[str, ...], missing_values: str) -> str:
    return ", ".join(
        f"coalesce(doc['{FIELD_BY_COLUMN[name].key}']::VARCHAR IN ({missing_values}), true) AS missing_{name}"
        for name in columns
    )


_STRING_FLAGS = _flags_sql(
    ("title", "air_date", "director", "media_type"), _EMPTY_VALUES + """, '"未知"'"""
)
_NUMBER_FLAGS = _flags_sql(("episodes", "score", "votes"), _ZERO_VALUES)
_LIST_FLAGS = _flags_sql(("writers", "voice_actors"), _EMPTY_VALUES)

# Each record with its missing-value flags and canonical content: a sorted list of every JSON node's path, type and value.
_CHECKED_SQL = f"""
WITH loaded AS ({LOADED_LINES_SQL}),
members AS (SELECT file_path, file_pos, unnest(map_keys(doc)) AS name, unnest(map_values(doc)) AS member FROM loaded),
contents AS (
    SELECT file_path, file_pos, list_sort(list([name, node.fullkey, node.type, node.atom::VARCHAR])) AS nodes
    FROM members, json_tree(member) AS node GROUP BY ALL)
SELECT * EXCLUDE (doc, nodes), coalesce(nodes, []) AS content, {_STRING_FLAGS}, {_NUMBER_FLAGS}, {_LIST_FLAGS}
FROM loaded LEFT JOIN contents USING (file_path, file_pos)"""

_MISSING_COUNTS = ", ".join(
    f"count(*) FILTER ({flag}) AS {flag}" for flag in quality.MISSING_FLAGS
)
_LINE_COUNTS_SQL = f"""count(content) AS total_count, count(content) - count(DISTINCT content) AS duplicates,
    count(*) FILTER (content IS NULL AND NOT regexp_full_match(line, '{WHITE_SPACE_SQL}*')) AS rejected_lines,
    {_MISSING_COUNTS}
FROM dataset_lines LEFT JOIN ({_CHECKED_SQL}) USING (file_path, file_pos, listing_id, appended_at)"""


def quality_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count missing fields and duplicate records, quarantine invalid lines and save the report."""
    return check_dataset(
        spark,
        dataset_lines(spark, tables),
        resolve_output_folder(spark, output, "quality"),
    )


QUALITY_COUNTS_SQL = f"SELECT {_LINE_COUNTS_SQL}"


def export_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save only the quality counts as JSON, in a single pass and without quarantining lines."""
    counts = quality.quality_counts(quality.check_lines(dataset_lines(spark, tables)))
    return save_report(counts, resolve_output_folder(spark, output, "quality_counts"))


LINE_VERDICTS_SQL = f"""
WITH placed AS (
    SELECT file_path, file_pos, count(*) OVER so_far AS line_no, (sum(strlen(line) + 1) OVER so_far)::BIGINT AS end_byte
    FROM dataset_lines WINDOW so_far AS (PARTITION BY file_path ORDER BY file_pos)),
judged AS (
    SELECT file_path, file_pos, detail_url, {" + ".join(f"{flag}::INTEGER" for flag in quality.MISSING_FLAGS)} AS n_missing,
        if(min(file_pos) OVER (PARTITION BY file_path, content) < file_pos, 'copy', 'record') AS kind
    FROM ({_CHECKED_SQL}) JOIN ({READ_JSONL_SQL}) USING (file_path, file_pos))
SELECT file_path, line_no, end_byte, coalesce(kind, reason, 'blank') AS verdict, detail_url, n_missing
FROM placed LEFT JOIN judged USING (file_path, file_pos) LEFT JOIN ({JSONL_REJECTS_SQL}) USING (file_path, line_no)"""


def line_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each line as a record, duplicate, blank or invalid, with its line number and end byte offset."""
    return quality.compute_line_verdicts(dataset_lines(spark, tables)).drop(
        *quality.MISSING_FLAGS
    )


QUALITY_BY_FILE_SQL = f"SELECT file_path, {_LINE_COUNTS_SQL} GROUP BY file_path"


def quality_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Compute quality counts per file. A job tailing the file reports the same counts once caught up."""
    return quality.quality_counts(
        quality.check_lines(dataset_lines(spark, tables)), "file_path"
    )


MISSING_STRINGS_SQL = (
    f"SELECT file_path, file_pos, {_STRING_FLAGS} FROM ({LOADED_LINES_SQL})"
)


def flag_missing_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Flag missing title, air date, director and media type values in each record."""
    return _compute_missing_flags(
        spark, tables, quality.flag_missing_strings, quality.CHECKED_STRINGS
    )


MISSING_NUMBERS_SQL = (
    f"SELECT file_path, file_pos, {_NUMBER_FLAGS} FROM ({LOADED_LINES_SQL})"
)


def flag_missing_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Flag missing episode count, score and vote count values in each record."""
    return _compute_missing_flags(
        spark, tables, quality.flag_missing_numbers, quality.CHECKED_NUMBERS
    )


MISSING_LISTS_SQL = (
    f"SELECT file_path, file_pos, {_LIST_FLAGS} FROM ({LOADED_LINES_SQL})"
)


def flag_missing_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Flag missing writer and voice actor lists in each record."""
    return _compute_missing_flags(
        spark, tables, quality.flag_missing_lists, quality.CHECKED_LISTS
    )


MISSING_FLAGS_SQL = f"SELECT file_path, file_pos, {', '.join(quality.MISSING_FLAGS)} FROM ({_CHECKED_SQL})"


def missing_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Flag which of the nine checked fields are missing in each record."""
    return _compute_missing_flags(spark, tables, quality.missing_flags, CHECKED_COLUMNS)


RECORD_COUNT_SQL = f"SELECT count(*) AS total_count FROM ({LOADED_LINES_SQL})"


def record_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count successfully parsed records, including duplicates."""
    return quality.count_records(parse_lines(dataset_lines(spark, tables), []))


MISSING_PROFILE_SQL = f"SELECT {_MISSING_COUNTS} FROM ({_CHECKED_SQL})"


def missing_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing values for each of the nine checked fields."""
    return quality.count_missing_fields(missing_flags(spark, tables))


ANOMALY_COUNTS_SQL = f"""
SELECT missing_episodes AS episodes_zero, missing_air_date AS air_date_invalid, missing_score AS score_zero
FROM ({MISSING_PROFILE_SQL})"""


def anomaly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count records with a missing episode count, air date or score, separately for each field."""
    return quality.add_anomaly_counts(missing_profile(spark, tables)).select(
        *quality.ANOMALIES
    )


DUPLICATE_COUNT_SQL = f"SELECT duplicates FROM ({QUALITY_COUNTS_SQL})"


def duplicate_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count exact duplicate records, excluding the first occurrence of each."""
    return quality.count_duplicates(
        with_fingerprint(load_lines(dataset_lines(spark, tables)))
    )


DUPLICATE_RECORDS_SQL = f"""
SELECT first(file_path ORDER BY appended_at, file_path, file_pos) AS file_path,
    first(file_pos ORDER BY appended_at, file_path, file_pos) AS file_pos,
    count(*) AS n_copies, count(DISTINCT file_path) AS n_files
FROM ({_CHECKED_SQL}) GROUP BY content HAVING n_copies > 1"""


def duplicate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Find records with exact duplicates and locate the first occurrence of each."""
    return quality.find_duplicate_records(
        with_fingerprint(load_lines(dataset_lines(spark, tables)))
    )


QUALITY_BY_CRAWL_SQL = f"""
WITH crawls AS (SELECT listing_id, file_path, max(appended_at) AS ended_at, {_LINE_COUNTS_SQL} GROUP BY ALL)
SELECT *, ({" + ".join(quality.MISSING_FLAGS)}) / nullif(9 * total_count, 0) AS missing_share,
    lag(missing_share) OVER (PARTITION BY listing_id ORDER BY ended_at, file_path) AS previous_share
FROM crawls"""


def quality_by_crawl(spark: SparkSession, tables: str) -> DataFrame:
    """Compute quality counts per crawl, alongside the previous crawl's missing-value rate."""
    return quality.summarize_quality_by_crawl(
        quality.check_lines(dataset_lines(spark, tables))
    )


SCHEMA_PROFILE_SQL = f"""
WITH members AS (
    SELECT appended_at, unnest(map_keys(doc)) AS json_key, lower(json_type(unnest(map_values(doc)))) AS stored_as
    FROM ({LOADED_LINES_SQL})),
counts AS (
    SELECT json_key, CASE WHEN stored_as IN ('ubigint', 'bigint', 'double') THEN 'number'
        WHEN stored_as = 'varchar' THEN 'string' ELSE stored_as END AS json_type,
        count(*) AS n_records, min(appended_at) AS first_seen
    FROM members GROUP BY ALL)
SELECT *, CASE json_type
    WHEN 'number' THEN json_key IN ('排名', '话数', '评分', '评分人数')
    WHEN 'array' THEN json_key IN ('脚本', '声优')
    WHEN 'string' THEN json_key IN ('封面', '名称', '放送时间', '导演', '详情页', '类型')
    ELSE false END AS expected
FROM counts"""


def schema_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile schema drift: the observed keys, their JSON types and when each was first seen."""
    return quality.profile_schema(dataset_lines(spark, tables))


QUALITY_BY_LISTING_SQL = f"SELECT listing_id, {_LINE_COUNTS_SQL} GROUP BY ALL"


def stream_quality_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each listing's quality counts from newly appended lines."""
    return follow_quality(
        stream_table(spark, tables, "dataset_lines"),
        resolve_output_folder(spark, output, "stream_quality"),
    )


def _compute_missing_flags(
    spark: SparkSession, tables: str, add_flags: Callable, columns: Sequence[str]
) -> DataFrame:
    flagged = add_flags(load_lines(dataset_lines(spark, tables), columns))
    return flagged.selectExpr(*LINE_KEY, *(f"missing_{name}" for name in columns))
