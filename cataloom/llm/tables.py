"""Readers for the corpus input tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.sources.filesystem import size_in_bytes
from cataloom.sources.tables import table_path

# Spark's default minimum file split size, which applies even when cores are idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_with_min_parallelism(spark, table_path(tables, "documents"), "doc_id")


def read_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(tables, "pages"))


def read_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Read the benchmark table: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(tables, "benchmark"))


def read_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(tables, "embeddings"))


def _read_with_min_parallelism(
    spark: SparkSession, path: str, partition_key: str
) -> DataFrame:
    """Read a table, repartitioning by ``partition_key`` only if it is too small for the scan to use all cores."""
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, partition_key)
        if size_in_bytes(spark, path) < n_cores * _MIN_SPLIT_BYTES
        else df
    )
