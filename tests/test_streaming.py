"""Streaming results match batch results regardless of micro-batch boundaries, failures and replays."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from cataloom.operators.fetching import summarize_fetch_health
from cataloom.operators.quality import check_lines, quality_counts
from cataloom.operators.records import parse_lines
from cataloom.operators.titles import build_current_catalog
from cataloom.plans import fetching, ingest, quality, title_pages, titles
from cataloom.sources import filesystem, jsonl
from cataloom.sources.keyed_table import KeyedTable
from cataloom.sources.tables import read_table, stream_table
from cataloom.streaming.ingest import StreamIngest
from cataloom.streaming.runner import run_available_now
from cataloom.streaming.totals import follow_fetch_health
from cataloom.workspace import materialize
from tests.support import inputs
from tests.support.frames import assert_rows, read_output_json
from tests.support.inputs import (
    add_file,
    card,
    list_page,
    listing,
    response,
    write_tables,
)
from tests.support.plain_site import get_reference_site


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run a query after each third of a table arrives. The second run fails just after its first upsert."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    def run_query(query, table_name: str):
        rows = inputs.make_edge_case_tables()[table_name]
        add_file(tmp_path, table_name, rows[0::3])
        query(spark, str(tmp_path), f"{tmp_path}/out")
        add_file(tmp_path, table_name, rows[1::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            query(spark, str(tmp_path), f"{tmp_path}/out")
        add_file(tmp_path, table_name, rows[2::3])
        return query(spark, str(tmp_path), f"{tmp_path}/out")

    return run_query


def test_current_catalog(spark, odd_tables, feed):
    expected = build_current_catalog(
        read_table(spark, odd_tables, "dataset_lines")
    ).collect()
    assert_rows(feed(titles.stream_current_catalog, "dataset_lines"), expected)


def test_fetch_health(spark, odd_tables, feed):
    expected = summarize_fetch_health(
        read_table(spark, odd_tables, "responses")
    ).collect()
    assert_rows(feed(fetching.stream_fetch_health, "responses"), expected)


def test_quality_report(spark, odd_tables, feed, tmp_path):
    lines_df = read_table(spark, odd_tables, "dataset_lines")
    expected = quality_counts(check_lines(lines_df), "listing_id").collect()
    assert_rows(feed(quality.stream_quality_report, "dataset_lines"), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/stream_quality/quarantine")
    rejected_df = (
        parse_lines(lines_df, [])
        .select("file_path", "file_pos", "line", "reason")
        .dropna()
    )
    assert_rows(
        quarantine_df.select("file_path", "file_pos", "raw", "reason"),
        rejected_df.collect(),
    )


def test_title_details(odd_tables, feed):
    site = get_reference_site(odd_tables)
    assert_rows(
        feed(title_pages.stream_title_details, "responses"),
        map(site.details, site.detail_urls),
    )


def test_late_arriving_file_is_processed(spark, tmp_path):
    add_file(tmp_path, "responses", [response(1, "/a", "")])
    fetching.stream_fetch_health(spark, str(tmp_path), f"{tmp_path}/out")
    a_month_ago = time.time() - 30 * 86_400
    os.utime(
        add_file(tmp_path, "responses", [response(2, "/a", "")]),
        (a_month_ago, a_month_ago),
    )
    assert_rows(
        fetching.stream_fetch_health(spark, str(tmp_path), f"{tmp_path}/out").select(
            "n_attempts"
        ),
        [(2,)],
    )


def test_ingest_handles_multiple_micro_batches_per_run(spark, odd_tables, tmp_path):
    job = StreamIngest(spark, str(tmp_path))
    static_dfs = (
        read_table(spark, odd_tables, name)
        for name in ("listings", "progress", "responses")
    )
    job.run(
        stream_table(spark, odd_tables, "responses", files_per_batch=1), *static_dfs
    )
    assert_rows(job.records(), get_reference_site(odd_tables).new_records)
    assert_rows(
        jsonl.read_records(spark, job.dataset),
        get_reference_site(odd_tables).new_records,
    )


def test_ingest_uses_latest_response_per_page(spark, tmp_path, monkeypatch):
    tables = write_tables(
        tmp_path, listings=[listing(1, 4), listing(2, 1)], progress=[(1, 4, 1)]
    )
    output_dir = f"{tmp_path}/stream_ingest"

    def make_response(page: int, rank: int | None, hour: int) -> tuple:
        return response(
            10 * page + hour,
            f"/a?page={page}",
            list_page(card(rank)),
            200 if rank else 503,
            hour,
        )

    def ingest_batch(*rows) -> list[int]:
        add_file(tmp_path, "responses", rows)
        ranks = sorted(
            row.rank
            for row in ingest.ingest_stream(spark, tables, str(tmp_path)).collect()
        )
        assert (
            sorted(line["排名"] for line in read_output_json(f"{output_dir}/dataset"))
            == ranks
        )
        return ranks

    assert ingest_batch(
        make_response(1, 11, 5),
        make_response(2, 21, 5),
        make_response(3, None, 5),
        make_response(4, 41, 5),
    ) == [11, 11, 21]
    assert ingest_batch(
        make_response(1, 11, 5), make_response(2, 20, 1), make_response(3, 30, 1)
    ) == [11, 11, 21]

    original_replace_partitions = jsonl.replace_partitions

    def write_then_fail(*args, **kwargs):
        original_replace_partitions(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(jsonl, "replace_partitions", write_then_fail)
        ingest_batch(make_response(1, 12, 6), make_response(3, 32, 6))
    assert StreamIngest(spark, output_dir).progress().filter("page = 3").isEmpty()
    assert ingest_batch() == [12, 12, 21, 32]

    assert ingest_batch(make_response(2, None, 7)) == [12, 12, 32]
    assert_rows(
        StreamIngest(spark, output_dir).progress().drop("batch_id"),
        [(1, 1), (2, 1), (1, 3)],
    )


def test_refetched_page_rewrites_one_bucket(spark, tmp_path):
    pages = [
        response(page, f"/a?page={page}", list_page(card(page)))
        for page in range(1, 41)
    ]
    tables = write_tables(tmp_path, listings=[listing(1, 40)], responses=pages)
    output_dir = tmp_path / "stream_ingest"
    ingest.ingest_stream(spark, tables, str(tmp_path))
    files_before = set(output_dir.glob("dataset/*/*/part-*"))
    add_file(
        tmp_path, "responses", [response(99, "/a?page=40", list_page(card(99)), hour=1)]
    )
    ingest.ingest_stream(spark, tables, str(tmp_path))
    assert (
        len(
            {
                file.parent
                for file in files_before ^ set(output_dir.glob("dataset/*/*/part-*"))
            }
        )
        == 1
        < len(files_before)
    )
    assert sorted(
        line["排名"] for line in read_output_json(output_dir / "dataset")
    ) == [*range(1, 40), 99]


def test_long_running_stream_cleans_up_old_files(spark, tmp_path):
    for batch_id in range(22):
        os.utime(
            add_file(tmp_path, "progress", [(1, batch_id % 2, batch_id)]),
            (batch_id + 1e9,) * 2,
        )
    stream_df = stream_table(spark, str(tmp_path), "progress", files_per_batch=1)
    scratch_files = []
    table = KeyedTable(spark, f"{tmp_path}/out", stream_df.schema, ["page"])

    def upsert_batch(batch_df, batch_id):
        materialized_df = materialize(batch_df, "batch")
        scratch_files.extend(materialized_df.inputFiles())
        table.upsert(materialized_df, batch_id)

    run_available_now(stream_df, table.path, upsert_batch)
    assert_rows(table.read(), [(1, 0, 20), (1, 1, 21)])
    assert (
        len(list(tmp_path.glob("out/runs/*"))) <= 9
        and len(list(tmp_path.glob("out/commits/[0-9]*"))) == 2
    )
    assert len(scratch_files) >= 22 and not any(
        filesystem.exists(spark, file) for file in scratch_files
    )


def test_state_partition_count_is_configurable(spark, tmp_path):
    add_file(tmp_path, "responses", [response(1, "/a", "")])
    follow_fetch_health(
        stream_table(spark, str(tmp_path), "responses"),
        f"{tmp_path}/out",
        state_partitions=3,
    )
    assert len(list(tmp_path.glob("out/windows/checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
