"""The progress ledger: an append-only Parquet table of completed pages."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.operators.page_ranges import RANGES_SCHEMA, to_ranges, merge_ranges
from cataloom.record import PAGE_KEY
from cataloom.sources import filesystem
from cataloom.sources.manifest import MAX_FILES_PER_READ, list_files, read_files
from cataloom.sources.publishing import appending, claiming
from cataloom.sources.tables import SCHEMAS, empty_table


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger. A missing ledger is treated as empty, with no completed pages."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, SCHEMAS["progress"])
    return spark.read.schema(SCHEMAS["progress"]).parquet(path)


def done_ranges(spark: SparkSession, path: str, snapshot_root: str) -> DataFrame:
    """Return the ledger's completed pages as merged ranges.

    The ranges are saved under ``snapshot_root`` with the versions of the ledger files they cover, so each call reads
    only the files added since the previous one. A modified or deleted file triggers a full rescan of the ledger.
    """
    if not filesystem.exists(spark, path):
        return empty_table(spark, RANGES_SCHEMA)
    schema = f"{RANGES_SCHEMA}, covered bigint"
    files = list_files(spark, path)
    snapshot_id = filesystem.get_last_complete_batch_id(spark, snapshot_root) or 0
    ranges = None
    if snapshot_id:
        snapshot = spark.read.schema(schema).parquet(
            filesystem.batch_folder(snapshot_root, snapshot_id)
        )
        saved_ranges = snapshot.filter("covered IS NULL").drop("covered")
        covered_files = snapshot.select("covered").dropna()
        unmatched_files = files.join(
            covered_files, files.version == covered_files.covered, "full"
        ).filter("NOT version <=> covered")
        if not (
            changed_paths := [
                row.path
                for row in unmatched_files.select("path")
                .limit(MAX_FILES_PER_READ)
                .collect()
            ]
        ):
            return saved_ranges
        if None not in changed_paths and len(changed_paths) < MAX_FILES_PER_READ:
            ranges = saved_ranges.unionByName(
                to_ranges(read_files(spark, changed_paths, SCHEMAS["progress"]))
            )
    if ranges is None:
        ranges = to_ranges(read_progress(spark, path))

    snapshot = merge_ranges(ranges).unionByName(
        files.selectExpr("version AS covered"), allowMissingColumns=True
    )
    snapshot_path = filesystem.batch_folder(snapshot_root, snapshot_id + 1)
    try:
        with claiming(spark, snapshot_path) as staging_path:
            filesystem.writer(snapshot).parquet(staging_path)
    except FileExistsError:
        return done_ranges(spark, path, snapshot_root)
    return (
        spark.read.schema(schema)
        .parquet(snapshot_path)
        .filter("covered IS NULL")
        .drop("covered")
    )


def write_progress(pages: DataFrame, path: str, batch_id: int) -> None:
    """Mark ``pages`` as completed by ``batch_id``. Their records must already be saved. Concurrent appends are safe."""
    with appending(pages.sparkSession, path) as folder:
        pages.selectExpr(*PAGE_KEY, f"{batch_id}L AS batch_id").write.parquet(folder)


def initialize_ledger(progress: DataFrame, path: str) -> None:
    """Seed the ledger with ``progress``, unless it is already initialized."""
    if not filesystem.is_complete(progress.sparkSession, path):
        filesystem.writer(progress).parquet(path, mode="append")


def next_batch_id(progress: DataFrame) -> int:
    return progress.selectExpr("greatest(max(batch_id), 0) + 1").first()[0]
