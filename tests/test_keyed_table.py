"""Test upserts, cleanup and per-batch I/O of KeyedTable, the state store for streaming and resumable jobs."""

from math import log
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from cataloom.sources.keyed_table import KeyedTable
from tests.support.frames import assert_rows, get_executed_plan, sum_plan_metric


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), StructType.fromDDL("id bigint, version int"), ["id"]
    )


def rows(spark, start: int, end: int, version: int = 0):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"{version} AS version"
    )


def count_scanned_rows(df) -> int:
    return sum_plan_metric(df, "Scan parquet", "numOutputRows")


def test_upserts_keep_latest_row_per_key(spark, table):
    expected = {}
    assert_rows(table.read(), [])
    assert_rows(table.find(spark.range(3)), [])
    for version in range(5):
        table.upsert(rows(spark, version, version + 2, version))
        expected |= {version: version, version + 1: version}
        assert_rows(table.read(), expected.items())
    assert sorted(file.name for file in Path(table.path).glob("commits/[0-9]*")) == [
        "3",
        "4",
    ]
    table.upsert(rows(spark, 0, 9, 7), batch_id=4)
    table.upsert(rows(spark, 0, 0))
    assert_rows(table.find(spark.range(3, 9)), [(3, 3), (4, 4), (5, 4)])
    table.replace(rows(spark, 0, 1, 9))
    assert_rows(table.read(), [(0, 9)])


def test_cleanup_deletes_only_files_written_by_same_instance(spark, table):
    table.replace(rows(spark, 0, 2))
    existing_paths = set(Path(table.path).rglob("*"))
    reopened_table = KeyedTable(spark, table.path, table.schema, ["id"])
    for start in range(2, 10, 2):
        reopened_table.upsert(rows(spark, start, start + 2))
    assert [run.n_rows for run in reopened_table.runs()] == [
        8,
        2,
    ] and reopened_table.read().count() == 10
    assert (
        existing_paths < set(Path(table.path).rglob("*"))
        and len(list(Path(table.path).glob("runs/*"))) == 3
    )


def test_failed_upsert_leaves_table_readable(spark, table):
    table.replace(rows(spark, 0, 2, 1))
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            spark.range(8).selectExpr(
                "id", "if(id = 7, raise_error('stopped'), 2) AS version"
            )
        )
    assert_rows(table.read(), [(0, 1), (1, 1)])
    table.upsert(rows(spark, 0, 1, 3))
    assert_rows(table.read(), [(0, 3), (1, 1)])


def test_write_amplification_is_logarithmic_and_new_keys_scan_no_rows(spark, table):
    row_counts_by_file = {}
    for n_batches in range(1, 61):
        batch_df = rows(spark, 200 * n_batches - 200, 200 * n_batches)
        if n_batches % 15 == 0:
            assert count_scanned_rows(table.find(batch_df)) == 0
        table.upsert(batch_df)
        row_counts_by_file |= {
            file: pq.read_metadata(file).num_rows
            for file in Path(table.path).rglob("*.parquet")
        }
        assert sum(row_counts_by_file.values()) <= 200 * n_batches * (
            1 + log(n_batches, 4)
        )
        assert len(table.runs()) <= 3 * (1 + log(n_batches, 4))
    assert table.read().count() == 12_000


def test_small_lookup_scans_only_matching_slices(spark, tmp_path, table):
    table = KeyedTable(spark, table.path, table.schema, ["id"], rows_per_slice=500)
    table.replace(rows(spark, 0, 10_000))
    table.upsert(rows(spark, 7, 8, 1))
    matched_df = table.find(spark.sql("VALUES (7), (7), (9000), (-1) AS wanted(id)"))
    assert count_scanned_rows(matched_df) < 1200 and len(matched_df.inputFiles()) <= 4
    assert_rows(matched_df, [(7, 1), (9000, 0)])
    assert_rows(table.find(spark.range(0)), [])
    assert table.find(spark.range(5000, 20_000)).count() == 5000


def test_lookup_prunes_row_groups_within_slice(spark, table):
    table.replace(rows(spark, 0, 100_000))
    assert 0 < count_scanned_rows(table.find(spark.range(2))) < 20_000


def test_supports_custom_lookup_columns_and_retention_filter(spark, table):
    table = KeyedTable(
        spark, table.path, table.schema, ["id", "version"], found_by=["id"]
    )
    for version in range(4):
        table.upsert(
            rows(spark, 0, 20, version), needed=lambda df: df.filter("version <> 1")
        )
    assert_rows(table.find(spark.range(5, 6)), [(5, 0), (5, 2), (5, 3)])


def test_large_lookup_is_lazy_and_prunes_columns(spark, table):
    table = KeyedTable(
        spark,
        table.path,
        StructType.fromDDL("id bigint, version int, bulk string"),
        ["id"],
    )
    for version in range(2):
        table.upsert(rows(spark, version, 50, version).selectExpr("*", "'x' AS bulk"))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    matched_df = table.find(spark.range(30), ["version"], n_wanted=30)
    assert set(get_job_ids()) <= job_ids_before and "bulk" not in get_executed_plan(
        matched_df
    )
    assert_rows(matched_df, [(0,)] + [(1,)] * 29)
