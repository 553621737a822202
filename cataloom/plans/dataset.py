"""Queries that load, export and clean the JSON Lines dataset."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.jobs import clean
from cataloom.operators import records
from cataloom.record import COUNT, FIELDS, NAMES, NUMBER, TEXT
from cataloom.sources import csv, jsonl
from cataloom.sources.tables import read_table, save_table
from cataloom.workspace import resolve_output_folder

WHITE_SPACE_SQL = r"[\t-\r\x85\p{Z}]"

# Each line with its JSON type. DuckDB accepts trailing commas, NaN and Infinity, which are not valid JSON.
_VALIDATED_LINES_SQL = rf"""
SELECT *, CASE WHEN json_valid(text)
    AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
    THEN json_type(text) END AS line_type
FROM (SELECT *, regexp_replace(line, '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g') AS text FROM dataset_lines)"""

# Each valid line with its JSON object as a map. Duplicate keys resolve to the last value.
LOADED_LINES_SQL = f"""
SELECT file_path, file_pos, listing_id, appended_at, map_from_entries(list_transform(
    list_distinct(json_keys(text)),
    lambda name: (name, json_extract(text, '$.*')[-list_position(list_reverse(json_keys(text)), name)]))) AS doc
FROM ({_VALIDATED_LINES_SQL}) WHERE line_type = 'OBJECT'"""

_TYPED_SQL = {
    TEXT: "CASE WHEN json_type({0}) = 'VARCHAR' THEN {0} ->> '$' END",
    NUMBER: "CASE WHEN json_type({0}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN {0}::DOUBLE END",
    COUNT: """CASE WHEN json_type({0}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND try_cast({0} AS DOUBLE) % 1 = 0
        THEN try_cast({0} AS BIGINT) END""",
    NAMES: """CASE WHEN json_type({0}) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type({0}, '$[*]'))
        THEN {0} ->> '$[*]' END""",
}
_FIELDS_SQL = ", ".join(
    _TYPED_SQL[kind].format(f"doc['{key}']") + f" AS {column}"
    for column, key, kind in FIELDS
)


def dataset_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw lines of the dataset."""
    return read_table(spark, tables, "dataset_lines")


READ_JSONL_SQL = f"SELECT * EXCLUDE (doc), {_FIELDS_SQL} FROM ({LOADED_LINES_SQL})"


def read_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Read the dataset as typed records, skipping blank and malformed lines."""
    return records.read_jsonl(dataset_lines(spark, tables))


JSONL_REJECTS_SQL = f"""
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY file_pos) AS line_no, line AS raw,
    if(line_type IS NULL, 'malformed', 'not_object') AS reason
FROM ({_VALIDATED_LINES_SQL}) QUALIFY text <> '' AND line_type IS DISTINCT FROM 'OBJECT'"""


def jsonl_rejects(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine every line that cannot be loaded, with its line number and rejection reason."""
    flagged = records.with_raw_rejects(
        records.parse_lines(dataset_lines(spark, tables), [])
    )
    return save_table(
        records.jsonl_rejects(flagged),
        resolve_output_folder(spark, output, "line_quarantine"),
    )


EXPORTED_RECORDS_SQL = f"SELECT {_FIELDS_SQL} FROM ({LOADED_LINES_SQL})"


def export_jsonl(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the parsed records as well-formed JSON Lines and read them back."""
    path = resolve_output_folder(spark, output, "jsonl_export")
    jsonl.write_records(read_jsonl(spark, tables), path, mode="overwrite")
    return jsonl.read_records(spark, path)


def export_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the parsed records as CSV and read them back."""
    path = resolve_output_folder(spark, output, "csv_export")
    csv.write_records(read_jsonl(spark, tables), path, mode="overwrite")
    return csv.read_records(spark, path)


def clean_dataset(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean the dataset, and save it as JSON Lines and CSV with a report of what changed."""
    return clean.clean_dataset(
        dataset_lines(spark, tables), resolve_output_folder(spark, output, "cleaned")
    )
