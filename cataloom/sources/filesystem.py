"""File system utilities for Hadoop-compatible storage."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def resolve_path_on_executor(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to a PyArrow file system and path, for use on executors."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, with the scheme and authority Spark would use."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_path(spark, location)
    fs.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_path(spark, location)
    fs.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises ``FileExistsError`` if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise (
            FileExistsError(target)
            if fs.exists(target_path)
            else OSError(f"Cannot rename {source} to {target}.")
        )


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match a glob pattern. Returns an empty list if the folder is missing."""
    fs, path = _resolve_path(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(path) or ()]


def read_text_file(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_path(spark, location)
    with closing(fs.open(path)) as stream:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    (fs, path), (_, temp_path) = _resolve_path(spark, location), _resolve_path(
        spark, f"{location}.unfinished"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, path):
        raise FileExistsError(location)


def writer(rows: DataFrame, mark_complete: bool = True) -> DataFrameWriter:
    """Return a writer with the ``_SUCCESS`` marker (see ``is_complete``) on or off, overriding the cluster default."""
    return rows.write.option(_SUCCESS_MARKER_OPTION, mark_complete)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def get_last_complete_batch_id(spark: SparkSession, root: str) -> int | None:
    """Return the ID of the latest complete batch folder, if any. Earlier batches are not checked."""
    ids_desc = sorted(
        (int(name.partition("=")[2]) for name in list_names(spark, root, "batch_id=*")),
        reverse=True,
    )
    return next(
        (
            batch_id
            for batch_id in ids_desc
            if is_complete(spark, batch_folder(root, batch_id))
        ),
        None,
    )


def create_new_folder(spark: SparkSession, folder: str) -> None:
    if exists(spark, folder):
        raise FileExistsError(folder)
    make_folder(spark, folder)


def create_with_exit_cleanup(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and register it for deletion on application exit. It must not already exist."""
    create_new_folder(spark, folder)
    fs, path = _resolve_path(spark, folder)
    fs.deleteOnExit(path)


@contextmanager
def temporary_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create ``folder`` and delete it when the context exits. It must not already exist."""
    create_new_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, path = _resolve_path(spark, folder)
        fs.delete(path, True)


class CreatedPathTracker:
    """Tracks the files and folders that a job run created and can therefore safely delete."""

    def __init__(self, spark: SparkSession):
        self._spark, self._locations = spark, set()

    def add(self, *locations: str) -> None:
        self._locations.update(locations)

    def remove_all_but(self, needed: set[str]) -> None:
        for location in self._locations - needed:
            fs, path = _resolve_path(self._spark, location)
            fs.delete(path, True)
        self._locations &= needed
