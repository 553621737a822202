"""Test batch job output and recovery after interruption. The malformed lines are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from cataloom.jobs import catalog as catalog_job
from cataloom.jobs import ingest as ingest_job
from cataloom.jobs.check import check_dataset
from cataloom.jobs.ingest import Ingest
from cataloom.jobs.takeover import resume_from_progress_files
from cataloom.jobs.titles import title_table
from cataloom.operators.titles import build_current_catalog
from cataloom.plans import catalog, crawl_log, ingest, progress, quality, titles
from cataloom.record import CHECKED_COLUMNS, FIELDS, UNKNOWN
from cataloom.sources import jsonl
from cataloom.sources.ledger import write_progress
from tests.support.frames import assert_rows, read_output_json
from tests.support.inputs import (
    SITE,
    START,
    add_file,
    card,
    detail_page,
    make_dataframe,
    make_line_rows,
    list_page,
    listing,
    record,
    response,
    corrupt_files,
    write_tables,
)

# Page 2 failed, page 3 has no valid cards, and page 5 was never fetched.
LISTINGS = [listing(1, 5)]
RESPONSES = [
    response(1, "/a?page=1", list_page(card(1), card(1), card(2, score="N/A"))),
    response(2, "/a?page=2", None, status=503),
    response(3, "/a?page=3", list_page("<li>advert")),
    response(4, "/a?page=4", list_page(card(4))),
    response(5, "/subject/1", detail_page("OVA")),
]


class SimulatedInterruption(Exception):
    pass


def stop(*arguments, **options):
    raise SimulatedInterruption


def ranks(output_dir) -> list[int]:
    return sorted(line["排名"] for line in read_output_json(output_dir))


@pytest.fixture
def job(spark, tmp_path):
    return Ingest(spark, f"{tmp_path}/out", f"{tmp_path}/ledger")


def run(job: Ingest, responses=RESPONSES):
    return job.run(
        make_dataframe(job.spark, "listings", LISTINGS),
        make_dataframe(job.spark, "responses", responses),
    )


def test_build_catalog_writes_records_rejects_and_page_yield(spark, tmp_path):
    catalog.build_catalog(
        spark,
        write_tables(tmp_path, listings=LISTINGS, responses=RESPONSES),
        f"{tmp_path}/out",
    )
    assert ranks(tmp_path / "out/catalog/dataset") == [1, 1, 4]
    assert list(read_output_json(tmp_path / "out/catalog/dataset")[0]) == [
        field.key for field in FIELDS
    ]
    rejects_df = spark.read.parquet(f"{tmp_path}/out/catalog/card_rejects").select(
        "page", "pos", "reason"
    )
    assert_rows(rejects_df, [(1, 2, "bad_score"), (3, 0, "no_rating_block")])
    outcomes_df = spark.read.parquet(f"{tmp_path}/out/catalog/page_yield").select(
        "page", "outcome"
    )
    assert_rows(
        outcomes_df,
        enumerate(
            ["productive", "failed", "no_records", "productive", "not_stored"], 1
        ),
    )


def test_ordered_export_caps_file_count_to_preserve_filename_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(catalog_job, "_MAX_ORDERED_FILES", 3)
    field_exprs = (
        f"CAST({'id' if field.column == 'rank' else 'NULL'} AS {field.type}) {field.column}"
        for field in FIELDS
    )
    records_df = spark.range(99, -1, -1).selectExpr(
        "id DIV 30 AS listing_id", "id DIV 5 AS page", "id AS pos", *field_exprs
    )
    catalog_job.export_in_order(records_df, f"{tmp_path}/out")
    assert [line["排名"] for line in read_output_json(tmp_path / "out")] == list(
        range(100)
    )
    assert len(list(tmp_path.glob("out/part-*"))) == 3


def test_ingest_resumes_without_modifying_existing_output(job):
    first_run = run(job)
    assert (first_run.n_skipped, first_run.n_records, first_run.n_left_pending) == (
        0,
        3,
        3,
    )
    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(job.dataset).rglob("part-*")
    }

    refetched = [
        response(6, f"/a?page={page}", list_page(card(20 + page)), hour=page)
        for page in (1, 2)
    ]
    second_run = run(job, RESPONSES + refetched)
    assert (second_run.n_skipped, second_run.n_records) == (2, 1)
    assert_rows(second_run.left_pending.select("page"), [(3,), (5,)])
    assert_rows(job.progress(), [(1, 1, 1), (1, 4, 1), (1, 2, 2)])
    assert ranks(job.dataset) == [1, 1, 4, 22]
    assert mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items()
    )


def mark_one_page_and_stop(pages, path, batch_id):
    write_progress(pages.filter("page = 1"), path, batch_id)
    raise SimulatedInterruption


@pytest.mark.parametrize(
    "step",
    [
        (jsonl, "write_records", stop),
        (ingest_job, "write_progress", stop),
        (ingest_job, "write_progress", mark_one_page_and_stop),
    ],
    ids=["before the lines", "before the ledger", "within the ledger"],
)
def test_interrupted_ingest_recovers_without_losing_or_duplicating_pages(
    job, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(*step)
        run(job)
    assert job.progress().count() < 2
    run(job)
    assert ranks(job.dataset) == [1, 1, 4]
    assert_rows(job.progress(), [(1, 1, 1), (1, 4, 1)])


def test_incremental_ingest_reads_only_new_response_files(spark, tmp_path):
    tables = write_tables(tmp_path, listings=LISTINGS, responses=RESPONSES)
    ingest.ingest_incremental(spark, tables, f"{tmp_path}/out", runs=1)
    corrupt_files(tmp_path.glob("responses.parquet/*"))
    add_file(
        tmp_path, "responses", [response(6, "/a?page=2", list_page(card(1)), hour=1)]
    )
    records_df = ingest.ingest_incremental(spark, tables, f"{tmp_path}/out", runs=1)
    assert_rows(
        records_df.select("page", "media_type"),
        [(1, "OVA"), (1, "OVA"), (4, UNKNOWN), (2, "OVA")],
    )


def test_writing_progress_first_loses_no_records(spark, tmp_path):
    tables = write_tables(tmp_path, listings=LISTINGS, responses=RESPONSES)
    assert_rows(
        ingest.write_progress(spark, tables, f"{tmp_path}/out"), [(1, 1, 1), (1, 4, 1)]
    )
    records_df = ingest.ingest_incremental(spark, tables, f"{tmp_path}/out", runs=1)
    assert_rows(records_df.select("rank"), [(1,), (1,), (4,)])


def test_ingest_output_is_cleaned_exported_and_compacted(spark, tmp_path):
    # An exact duplicate, a variant that becomes a duplicate after cleaning, and a card with no title or link.
    cards = card(1), card(1), card(1, href="/subject/1/"), card(2).replace("h3>", "h4>")
    tables = write_tables(
        tmp_path,
        listings=LISTINGS,
        responses=[response(1, "/a?page=1", list_page(*cards))],
    )
    cleaned_df = ingest.crawl_and_clean(spark, tables, f"{tmp_path}/out")
    expected = [
        (url, "2004-04-09", ["Bo"], 2)
        for url in (f"{SITE}/subject/1", f"{SITE}/subject/1", None)
    ]
    assert_rows(
        cleaned_df.select("detail_url", "air_date", "writers", "n_titles"), expected
    )


def test_latest_record_is_selected_by_batch_id_not_file_mtime(spark, tmp_path):
    for batch_id in (10, 9):
        (tmp_path / f"batch_id={batch_id}").mkdir()
        (tmp_path / f"batch_id={batch_id}/a.json").write_text(record(votes=batch_id))
    assert_rows(
        build_current_catalog(jsonl.read_dataset(spark, str(tmp_path))).select(
            "votes", "n_records"
        ),
        [(10, 2)],
    )


def test_crawl_resumes_from_progress_files(spark, job, tmp_path):
    bodies = {1: "[9, 1, 1]", 2: "[1,", 4: " [4, 1] "}
    for listing_id, body in bodies.items():
        (tmp_path / f"{listing_id}.json").write_text(body)
    listings_df = make_dataframe(
        spark, "listings", [*(listing(n, 5) for n in range(1, 5)), listing(5, -1)]
    )
    expected = [
        (1, "valid", 1, 1, [1, 4, 9], 3),
        (2, "invalid", None, 0, None, None),
        (3, "missing", 0, 3, [1, 4], 3),
        (4, "valid", 2, 0, [1, 4], 3),
        (5, "missing", 0, 0, [], 0),
    ]
    assert_rows(
        resume_from_progress_files(
            job,
            listings_df,
            make_dataframe(spark, "responses", RESPONSES),
            str(tmp_path),
        ),
        expected,
    )
    assert {
        int(file.stem): file.read_text() for file in tmp_path.glob("*.json")
    } == bodies | {1: "[1,4,9]", 3: "[1,4]"}


def test_check_dataset_validates_directory_and_overwrites_report(spark, tmp_path):
    lines = [
        '{"名称":"A","话数":12,"放送时间":"soon","导演":"D","脚本":["W"],"声优":["V"],"评分":8.5,"评分人数":10,"类型":"TV"}',
        '{"类型":"TV","名称":"A","话数":12,"放送时间":"soon","导演":"D","脚本":["W"],"声优":["V"],"评分":8.5,"评分人数":10}',
        "",
        '{"名称":"未知","话数":0,"放送时间":"未知","导演":"","脚本":[],"评分":0.0,"评分人数":0}',
        '{"名称":" ","话数":null,"放送时间":null,"导演":"D","脚本":["未知"],"声优":[],"评分":"0","评分人数":3,"类型":"TV"}',
        '{"名称":"cut',
        "[1,2]",
        '{"名称":"B"}{"名称":"C"}',
    ]
    (tmp_path / "in").mkdir()
    assert set(
        check_dataset(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        .drop("stage1_time")
        .first()
    ) == {0}

    (tmp_path / "in/a.json").write_bytes("\n".join(lines).encode())
    check_dataset(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    [report] = read_output_json(tmp_path / "out/report")
    assert datetime.fromisoformat(report.pop("stage1_time")) <= datetime.now()
    assert report == {
        "total_count": 4,
        "duplicates": 1,
        "rejected_lines": 3,
        "missing_fields": dict.fromkeys(CHECKED_COLUMNS, 1)
        | {"air_date": 2, "voice_actors": 2},
        "episodes_zero": 1,
        "air_date_invalid": 2,
        "score_zero": 1,
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line_no", "reason"
    )
    assert_rows(quarantine_df, [(6, "malformed"), (7, "not_object"), (8, "malformed")])


def test_quality_report_counts_match_single_pass_export(spark, sample_tables):
    counts_df = quality.export_report(spark, sample_tables)
    assert_rows(
        quality.quality_report(spark, sample_tables).select(counts_df.columns),
        counts_df.collect(),
    )


def test_crawl_and_check_counts_duplicates_of_existing_records(spark, tmp_path):
    ingested_record = record(
        4, director="AnnLee", score=8.4, votes=1234, media_type=UNKNOWN, voice_actors=[]
    )
    existing_rows = make_line_rows([ingested_record, "", "{broken"])
    tables = write_tables(
        tmp_path, listings=LISTINGS, responses=RESPONSES, dataset_lines=existing_rows
    )
    counts_df = ingest.crawl_and_check(spark, tables, f"{tmp_path}/out")
    actual_df = counts_df.select(
        "stage", "total_count", "duplicates", "rejected_lines", "missing_media_type"
    )
    assert_rows(actual_df, [("before", 1, 0, 1, 1), ("after", 4, 2, 1, 2)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/ingest/ledger").select("page"), [(1,), (4,)]
    )
    assert len(read_output_json(tmp_path / "out/ingest/report")) == 2


def test_upsert_catalog_is_idempotent(spark, tmp_path):
    existing_rows = make_line_rows([record(1), record(9)])
    tables = write_tables(
        tmp_path, listings=LISTINGS, responses=RESPONSES, dataset_lines=existing_rows
    )
    first_df = titles.upsert_catalog(spark, tables, f"{tmp_path}/out")
    second_df = titles.upsert_catalog(spark, tables, f"{tmp_path}/out")
    assert_rows(
        first_df.select("title", "action"),
        [("Title 1", "updated"), ("Title 4", "inserted"), ("Title 9", "kept")],
    )
    assert_rows(second_df.select("action"), [("unchanged",), ("unchanged",), ("kept",)])
    assert_rows(second_df.drop("action"), first_df.drop("action").collect())


def test_repair_enrichment_updates_only_incomplete_titles(spark, tmp_path):
    existing_rows = make_line_rows(
        [record(1, media_type=UNKNOWN), record(2), record(3, media_type="")]
    )
    responses = [response(n, f"/subject/{n}", detail_page("OVA")) for n in (1, 2)]
    titles.repair_enrichment(
        spark,
        write_tables(tmp_path, responses=responses, dataset_lines=existing_rows),
        f"{tmp_path}/out",
    )
    saved_df = (
        title_table(spark, f"{tmp_path}/out/titles")
        .read()
        .select("detail_url", "media_type", "n_records")
    )
    assert_rows(
        saved_df,
        [
            (f"{SITE}/subject/{n}", media_type, 1)
            for n, media_type in enumerate(["OVA", "TV", ""], 1)
        ],
    )


def test_merge_progress_writes_ledger_progress_files_and_quarantine(spark, tmp_path):
    files = [(1, START, "[10, 2, 2]"), (2, START, "[1,")]
    tables = write_tables(
        tmp_path, progress=[(1, 2, 5), (1, 3, 7)], progress_files=files
    )
    progress.merge_progress(spark, tables, f"{tmp_path}/out")
    ledger_df = spark.read.parquet(f"{tmp_path}/out/progress/ledger")
    assert_rows(ledger_df.drop("imported"), [(1, 2, 5), (1, 3, 7), (1, 10, 8)])
    assert_rows(spark.read.parquet(f"{tmp_path}/out/progress/quarantine"), files[1:])
    pages_by_listing = {
        line["listing_id"]: line["done_pages"]
        for line in read_output_json(tmp_path / "out/progress/progress_files")
    }
    assert pages_by_listing == {1: [2, 3, 10], 2: []}


def test_malformed_log_lines_are_quarantined(spark, tmp_path):
    lines = [
        "2025-03-01 10:00:00,000 [INFO] hello",
        " \r",
        "  continued",
        "2025-02-30 10:00:00,000 [INFO] hello",
    ]
    log_rows = [(1, line_no, line) for line_no, line in enumerate(lines, 1)]
    events_df = crawl_log.parse_crawl_log(
        spark, write_tables(tmp_path, crawl_log=log_rows), f"{tmp_path}/out"
    )
    assert_rows(events_df.select("line_no", "event"), [(1, "other")])
    assert_rows(spark.read.parquet(f"{tmp_path}/out/log_quarantine"), log_rows[2:])
