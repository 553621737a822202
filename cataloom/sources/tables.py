"""Schemas and I/O for the crawler's input tables, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cataloom.sources.filesystem import batch_folder, exists, size_in_bytes, writer
from cataloom.sources.publishing import claiming, destination

SCHEMAS = {
    "listings": "listing_id bigint, url_template string, total_pages int",
    "responses": "request_id bigint, attempt int, url string, fetched_at timestamp_ntz, status int, html string",
    "captures": "capture_id bigint, url string, content_type string, body binary",
    "progress": "listing_id bigint, page int, batch_id bigint",
    "progress_files": "listing_id bigint, saved_at timestamp_ntz, body string",
    "dataset_lines": "file_path string, file_pos bigint, listing_id bigint, appended_at timestamp_ntz, line string",
    "crawl_log": "listing_id bigint, line_no bigint, line string",
    "pages": "page_id bigint, url string, html string",
}

_ROW_GROUP_BYTES = 128 << 20
_UNLIMITED_FILE_AGE = "36500d"


def table_path(root: str, name: str) -> str:
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_with_min_parallelism(
    spark: SparkSession, root: str, name: str, partition_key: str
) -> DataFrame:
    """Read a table, repartitioning by ``partition_key`` only if it is too small to give every core a row group."""
    df = read_table(spark, root, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = size_in_bytes(spark, table_path(root, name)) < n_cores * _ROW_GROUP_BYTES
    return df.repartition(n_cores, partition_key) if is_small else df


def stream_table(
    spark: SparkSession, root: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a table's files in arrival order."""
    # By default, Spark skips late-arriving files that are over a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    # The file source accepts only a folder or a glob, so use a glob to support single-file tables too.
    return reader.parquet(f"{root}/{{{name}.parquet}}")


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet, then read the table back and return it."""
    with destination(df.sparkSession, path) as folder:
        writer(df).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as JSON Lines."""
    with destination(df.sparkSession, path) as folder:
        df.write.json(folder)


def save_batch_once(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write ``df`` as a batch under ``root`` unless it already exists, then read the batch back and return it."""
    spark = df.sparkSession
    path = batch_folder(root, batch_id)
    if not exists(spark, path):
        with claiming(spark, path) as folder:
            writer(df).parquet(folder)
    return spark.read.schema(df.schema).parquet(path)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read all batches under ``root`` with their ``batch_id``. Uncommitted batches are hidden from the reader."""
    schema = f"{schema}, batch_id bigint"
    return (
        spark.read.schema(schema).parquet(root)
        if exists(spark, root)
        else empty_table(spark, schema)
    )
