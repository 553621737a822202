"""Write output to a hidden staging folder and publish it by renaming once it is complete.

This relies on atomic directory renames, as provided by HDFS, POSIX file systems and hierarchical object stores.
Spark's readers ignore folders whose names start with an underscore.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from cataloom.sources import filesystem

_STAGING_PREFIX = "_staged-"
# Suffix of the empty marker file that exists next to a complete staging folder while it is being swapped in.
_READY_SUFFIX = ".ready"


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder whose entries replace those of the same name in ``folder`` on successful exit.

    Existing outputs are untouched until then, and a failed swap is rolled back. If rollback is impossible, e.g. when
    the process is killed, ``complete_pending_swaps`` or the next writer of these outputs completes the swap. Replaced
    outputs are archived in ``_superseded/<time>`` under ``folder``, for their owner to restore or expire.
    """
    swap_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{folder}/{_STAGING_PREFIX}{swap_id}"
    created_paths = filesystem.CreatedPathTracker(spark)
    filesystem.create_new_folder(spark, staging_path)
    created_paths.add(staging_path)
    completed_renames = []
    try:
        yield staging_path
        complete_pending_swaps(
            spark, folder, filesystem.list_names(spark, staging_path, "*")
        )
        filesystem.touch(spark, staging_path + _READY_SUFFIX)
        created_paths.add(staging_path + _READY_SUFFIX)
        for source, target in _get_pending_renames(spark, folder, swap_id):
            filesystem.move(spark, source, target)
            completed_renames.append((source, target))
    except Exception:
        for source, target in reversed(completed_renames):
            filesystem.move(spark, target, source)
        created_paths.remove_all_but({staging_path})
        raise
    else:
        created_paths.remove_all_but({staging_path})
    finally:
        if not filesystem.exists(spark, staging_path + _READY_SUFFIX):
            created_paths.remove_all_but(set())


def complete_pending_swaps(
    spark: SparkSession, folder: str, output_names: Collection[str] | None = None
) -> list[str]:
    """Complete interrupted swaps in ``folder``, optionally only those involving ``output_names``.

    Returns the published names. The writers of these outputs must have stopped. Safe to retry if interrupted.
    """
    published_names = []
    for swap_id in _list_pending_swaps(spark, folder):
        staged_names = filesystem.list_names(
            spark, f"{folder}/{_STAGING_PREFIX}{swap_id}", "*"
        )
        if output_names is None or not set(staged_names).isdisjoint(output_names):
            for source, target in _get_pending_renames(spark, folder, swap_id):
                filesystem.move(spark, source, target)
            published_names += staged_names
    return published_names


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its archived location if a swap has moved it but not yet published the replacement."""
    if filesystem.exists(spark, path):
        return path
    folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    archived_paths = (
        f"{_superseded_path(folder, swap_id)}/{name}"
        for swap_id in reversed(_list_pending_swaps(spark, folder, holding=name))
    )
    return next(
        (location for location in archived_paths if filesystem.exists(spark, location)),
        path,
    )


@contextmanager
def appending(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose part files are moved into ``path``, one at a time, on exit.

    Concurrent Spark appends to one folder share a temporary directory, which the first job to finish deletes while
    the others are still using it.
    """
    with _create_staging_folder(spark, path) as staging_path:
        yield f"{staging_path}/added"
        for name in filesystem.list_names(spark, f"{staging_path}/added", "part-*"):
            filesystem.move(spark, f"{staging_path}/added/{name}", f"{path}/{name}")


@contextmanager
def destination(
    spark: SparkSession, path: str, mode: str = "overwrite"
) -> Iterator[str]:
    """Yield the write location for ``path`` under the given Spark save mode. Overwrites go through ``staged``."""
    if mode != "overwrite":
        yield path
        return
    folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    with staged(spark, folder) as staging_path:
        yield f"{staging_path}/{name}"


@contextmanager
def claiming(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` on exit. Raises ``FileExistsError`` if ``path`` exists by then.

    Exactly one concurrent writer succeeds, and the others clean up their output. A crash leaves no stale lock.
    """
    name = f"_claim-{uuid.uuid4().hex}"
    with _create_staging_folder(
        spark, filesystem.qualify_path(spark, path).rpartition("/")[0]
    ) as staging_path:
        yield f"{staging_path}/{name}"
        filesystem.move(spark, f"{staging_path}/{name}", path)
        # If another writer creates the target between the existence check and the rename, our folder is moved inside it.
        if filesystem.exists(spark, f"{path}/{name}"):
            filesystem.move(spark, f"{path}/{name}", f"{staging_path}/{name}")
            raise FileExistsError(path)


def _create_staging_folder(spark: SparkSession, folder: str):
    return filesystem.temporary_folder(
        spark, f"{folder}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
    )


def _superseded_path(folder: str, swap_id: str) -> str:
    return f"{folder}/_superseded/{swap_id}"


def _list_pending_swaps(
    spark: SparkSession, folder: str, holding: str = ""
) -> list[str]:
    """List the IDs of swaps whose staging folders are ready and still contain the entry ``holding``, oldest first."""
    ready_folders = sorted(
        name.removesuffix(_READY_SUFFIX)
        for name in filesystem.list_names(
            spark, folder, f"{_STAGING_PREFIX}*{_READY_SUFFIX}"
        )
    )
    return [
        name.removeprefix(_STAGING_PREFIX)
        for name in ready_folders
        if filesystem.exists(spark, f"{folder}/{name}/{holding}")
    ]


def _get_pending_renames(
    spark: SparkSession, folder: str, swap_id: str
) -> Iterator[tuple[str, str]]:
    """Yield a swap's remaining renames. They are derived from its staging folder, so it can resume at any point."""
    staging_path = f"{folder}/{_STAGING_PREFIX}{swap_id}"
    for name in filesystem.list_names(spark, staging_path, "*"):
        if filesystem.exists(spark, f"{folder}/{name}"):
            filesystem.make_folder(spark, _superseded_path(folder, swap_id))
            yield f"{folder}/{name}", f"{_superseded_path(folder, swap_id)}/{name}"
        yield f"{staging_path}/{name}", f"{folder}/{name}"
