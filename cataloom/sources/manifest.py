"""File manifests that let incremental jobs distinguish already processed files from new or modified ones."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cataloom.functions.sql import quoted

# Maximum number of file paths that a job collects and reads at once.
MAX_FILES_PER_READ = 10_000


def list_files(spark: SparkSession, location: str, rules: str = "") -> DataFrame:
    """Return one row per data file at or under ``location``, without opening any of them.

    ``path`` can be passed to ``read_files``, while ``file_path`` matches ``_metadata.file_path``. ``version`` is a
    hash of the path, ``n_bytes``, ``changed_at`` and ``rules``, which identifies the rules used to read the file.
    """
    files = spark.read.load(
        location, "binaryFile", recursiveFileLookup=True
    ).selectExpr(
        "path",
        "_metadata.file_path AS file_path",
        "_metadata.file_size AS n_bytes",
        "unix_millis(_metadata.file_modification_time) AS changed_at",
        f"{quoted(rules)} AS rules",
    )
    manifest = files.selectExpr(
        "*", "xxhash64(file_path, n_bytes, changed_at, rules) AS version"
    )
    return manifest.coalesce(spark.sparkContext.defaultParallelism)


def read_files(spark: SparkSession, paths: Iterable[str], schema: str) -> DataFrame:
    """Read exactly the given Parquet files, escaping any glob characters in their paths."""
    return spark.read.schema(schema).parquet(
        *(re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
    )
