"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cataloom.sources import filesystem
from cataloom.workspace import materialize, scratch_scope, get_shared_folder


class FakeSparkContext:
    """Stub for a cluster's SparkContext, since tests cannot start a real cluster."""

    def __init__(self, master: str):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir: str):
        self.folder = checkpoint_dir


def session(master: str, conf: dict):
    return SimpleNamespace(conf=conf, sparkContext=FakeSparkContext(master))


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn", {}))


def test_local_session_creates_and_reuses_shared_folder(spark):
    assert (
        get_shared_folder(spark) == get_shared_folder(spark)
        and Path(get_shared_folder(spark).removeprefix("file:")).is_dir()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_files = materialize(spark.range(3), "kept").inputFiles()
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3), "released").inputFiles()
    assert filesystem.exists(spark, unscoped_files[0]) and not filesystem.exists(
        spark, scoped_files[0]
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_create_with_exit_cleanup_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.create_with_exit_cleanup(spark, str(tmp_path))
