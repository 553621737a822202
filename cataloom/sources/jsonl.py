"""Read and write JSON Lines files, either as catalog records mapped to their JSON keys or as raw lines."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cataloom.functions.sql import comma_join, aliased_columns, with_columns
from cataloom.functions.text import regex_extract, regex_replace
from cataloom.record import FIELDS
from cataloom.session import register_pickle_by_value
from cataloom.sources.filesystem import resolve_path_on_executor, writer
from cataloom.sources.publishing import destination, resolve_readable_path
from cataloom.workspace import materialize

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A row's position in its source file. Tasks read each split sequentially, so the split offset (scaled
# to avoid overlap) plus the row index within the task increases monotonically through the file.
_FILE_PATH_EXPR = "_metadata.file_path AS file_path"
_FILE_POS_EXPR = f"_metadata.file_block_start * 1024 + (monotonically_increasing_id() & {(1 << 33) - 1}) AS file_pos"


def write_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the twelve record fields as UTF-8 JSON Lines, omitting null fields and all other columns."""
    json_df = records.selectExpr(
        *(f"{field.column} AS `{field.key}`" for field in FIELDS)
    )
    with destination(records.sparkSession, path, mode) as folder:
        writer(json_df).json(folder, mode=mode, ignoreNullFields=True)


def replace_partitions(
    records: DataFrame, path: str, partition_by: Sequence[str], is_record: str
) -> None:
    """Overwrite only the partitions present in ``records``, in one job that commits after all are written.

    Rows that fail the ``is_record`` predicate become blank lines, which clears partitions that have no records left.
    """
    fields = comma_join(f"{field.column} AS `{field.key}`" for field in FIELDS)
    line_expr = f"if({is_record}, to_json(struct({fields}), map('ignoreNullFields', 'true')), '')"
    line_writer = writer(
        records.selectExpr(*partition_by, line_expr).hint("rebalance", *partition_by)
    ).partitionBy(*partition_by)
    line_writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(path)


def read_records(
    spark: SparkSession, path: str, with_position: bool = False
) -> DataFrame:
    """Read records written by ``write_records``. Use ``read_lines`` for files of unknown origin."""
    schema = comma_join(f"`{field.key}` {field.type}" for field in FIELDS)
    json_df = spark.read.json(
        resolve_readable_path(spark, path),
        schema,
        lineSep="\n",
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    position_exprs = (_FILE_PATH_EXPR, _FILE_POS_EXPR) if with_position else ()
    return json_df.selectExpr(
        *position_exprs, *(f"`{field.key}` AS {field.column}" for field in FIELDS)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the UTF-8 files under ``path`` as ``file_path``, ``file_pos`` and ``line``."""
    text_df = spark.read.text(
        resolve_readable_path(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    return text_df.selectExpr(
        _FILE_PATH_EXPR, _FILE_POS_EXPR, "make_valid_utf8(value) AS line"
    )


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON Lines files as a table of dataset lines for the validation, cleaning and export jobs.

    ``listing_id`` is always null, and ``appended_at`` is the file modification time. ``batch_id`` is the ingest commit
    that contains the file, if any. A byte order mark (BOM) is preserved and makes its line invalid.
    """
    path = resolve_readable_path(spark, path)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        _FILE_PATH_EXPR,
        _FILE_POS_EXPR,
        "bigint(NULL) AS listing_id",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS appended_at",
        "make_valid_utf8(value) AS line",
        f"try_cast(nullif({regex_extract('_metadata.file_path', '.*/batch_id=([0-9]+)/')}, '') AS bigint) AS batch_id",
    )
    # Spark's reader strips a leading BOM, so check the first bytes of each file separately.
    register_pickle_by_value()
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "path", _FILE_PATH_EXPR
    )
    bom_files = materialize(
        files.mapInArrow(_filter_files_with_bom, "file_path string"), "marked-files"
    )
    if bom_files.isEmpty():
        return lines
    first_lines = (
        lines.groupBy("file_path")
        .agg(*aliased_columns(file_pos="min(file_pos)"))
        .join(bom_files, "file_path")
    )
    joined_df = lines.join(
        first_lines.selectExpr("*", f"'{_BYTE_ORDER_MARK}' AS mark"),
        ["file_path", "file_pos"],
        "left",
    )
    return with_columns(joined_df, line="concat_ws('', mark, line)").drop("mark")


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write raw lines so that each round-trips as a single line that parses, or fails to parse, as before."""
    # Prefix a leading BOM with a space so readers don't strip it. LF can become CR because JSON treats them alike.
    sanitized_expr = regex_replace(r"replace(line, '\n', '\r')", r"\A\x{FEFF}", " $0")
    with destination(lines.sparkSession, path, mode) as folder:
        writer(lines.selectExpr(sanitized_expr)).mode(mode).text(folder)


def _filter_files_with_bom(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def has_bom(location: str) -> bool:
        fs, path = resolve_path_on_executor(location)
        with fs.open_input_stream(path) as stream:
            return stream.read(3) == _BYTE_ORDER_MARK.encode()

    for batch in batches:
        yield batch.select(["file_path"]).filter(
            pa.array(map(has_bom, batch["path"].to_pylist()), pa.bool_())
        )
