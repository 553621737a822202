"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession

from cataloom.functions.sql import aliased_columns
from cataloom.sources import filesystem

# Maps each shared folder to this process's scratch folder for intermediate tables.
_scratch_folders: dict[str, str] = {}
# The folder of the innermost ``scratch_scope`` in this thread.
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = f"file:{Path(tempfile.gettempdir(), f'cataloom-{uuid.uuid4().hex}')}"
    filesystem.create_with_exit_cleanup(spark, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the subfolder ``name`` of ``output``, which defaults to a unique path in the shared folder.

    Each job uses its own name, so jobs that share an output folder never overwrite each other's files.
    """
    parent = output or f"{get_shared_folder(spark)}/cataloom-output-{uuid.uuid4().hex}"
    return f"{parent}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique shared path, deleted when the enclosing ``scratch_scope`` (if any) or the application exits."""
    return f"{_scope.get() or _get_scratch_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized within the block on exit, so long-running streams do not accumulate them."""
    with filesystem.temporary_folder(spark, scratch_path(spark, "scope")) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Evaluate ``rows`` once by writing to a ``scratch_path``, and return a table that survives executor loss.

    Unlike caching, writing to Parquet truncates the lineage, allows column pruning for each reader,
    and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    filesystem.writer(rows, mark_complete=False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an ``Observation`` that collects ``n_rows`` and ``aggregates`` when they are written.

    Write the result without further transformations. Only a job's final stage avoids double-counting retried tasks.
    """
    observation = Observation()
    return (
        rows.observe(observation, *aliased_columns(n_rows="count(*)", **aggregates)),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, name: str, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows``, collecting ``n_rows`` and ``aggregates`` during the write to avoid extra Spark jobs."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows, name), observation.get


def _get_scratch_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_folders:
        folder = f"{shared_folder}/cataloom-scratch-{uuid.uuid4().hex}"
        filesystem.create_with_exit_cleanup(spark, folder)
        _scratch_folders[shared_folder] = folder
    return _scratch_folders[shared_folder]
