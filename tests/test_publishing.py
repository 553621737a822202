"""Test that a write that fails midway leaves the previously published output intact."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException

from cataloom.functions.sql import with_columns
from cataloom.jobs import clean
from cataloom.operators.quality import check_lines, build_quality_report
from cataloom.operators.records import read_jsonl
from cataloom.sources import csv, filesystem, jsonl, ledger, publishing
from cataloom.sources.publishing import claiming, staged
from cataloom.sources.report import save_report
from tests.support.frames import assert_rows, read_output_json
from tests.support.inputs import make_dataframe, make_line_rows, make_lines_df, record


def contents(folder: Path) -> dict[str, bytes]:
    """Return the bytes of each reader-visible file and its checksum file, keyed by relative path."""
    names = (
        str(file.relative_to(folder)) for file in folder.rglob("*") if file.is_file()
    )
    return {
        name: (folder / name).read_bytes()
        for name in names
        if not name.startswith(("_", "._"))
    }


def write_part_file(folder: str, text: str) -> None:
    Path(folder.removeprefix("file:")).mkdir()
    Path(folder.removeprefix("file:"), "part").write_text(text)


def publish(spark, folder: Path, **outputs: str) -> None:
    with staged(spark, str(folder)) as staging_dir:
        for name, text in outputs.items():
            write_part_file(f"{staging_dir}/{name}", text)


@contextmanager
def cut_off(n_moves: int):
    """Simulate a killed process by failing every rename after the first `n_moves`, which also prevents rollback."""
    original_move = filesystem.move
    move_counter = count()

    def move_or_fail(*args):
        if next(move_counter) >= n_moves:
            raise OSError("cut off")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(filesystem, "move", move_or_fail)
        yield


@pytest.mark.parametrize("files", [jsonl, csv], ids=["jsonl", "csv"])
def test_export_preserves_previous_output_on_failure_and_can_overwrite_its_source(
    spark, tmp_path, files
):
    path = f"{tmp_path}/export"
    files.write_records(
        read_jsonl(make_lines_df(spark, [record(1), record(2)])), path, "overwrite"
    )
    before = contents(tmp_path)
    saved_df = files.read_records(spark, path)
    with pytest.raises(PySparkException, match="stopped"):
        files.write_records(
            with_columns(saved_df, votes="if(rank = 2, raise_error('stopped'), 0)"),
            path,
            "overwrite",
        )
    assert contents(tmp_path) == before
    files.write_records(saved_df.filter("rank = 2"), path, "overwrite")
    assert_rows(files.read_records(spark, path).select("rank"), [(2,)])
    assert [contents(folder) for folder in tmp_path.glob("_superseded/*")] == [before]


def test_failed_report_write_preserves_previous_report(spark, tmp_path):
    report_df = build_quality_report(check_lines(make_lines_df(spark, [record(1)])))
    save_report(report_df, f"{tmp_path}/report")
    with pytest.raises(PySparkException, match="stopped"):
        save_report(
            with_columns(report_df, duplicates="bigint(raise_error('stopped'))"),
            f"{tmp_path}/report",
        )
    assert [line["total_count"] for line in read_output_json(tmp_path / "report")] == [
        1
    ]


def test_cleaned_dataset_outputs_are_replaced_together(spark, tmp_path, monkeypatch):
    clean.clean_dataset(
        make_dataframe(spark, "dataset_lines", make_line_rows([record(1)])),
        str(tmp_path),
    )
    before = contents(tmp_path)
    monkeypatch.setattr(
        clean,
        "jsonl_rejects",
        lambda lines: spark.sql("SELECT int(raise_error('stopped')) AS n"),
    )
    with pytest.raises(PySparkException, match="stopped"):
        clean.clean_dataset(
            make_dataframe(spark, "dataset_lines", make_line_rows([record(2)])),
            str(tmp_path),
        )
    assert contents(tmp_path) == before


@pytest.mark.parametrize("failing_move", range(4))
def test_failed_swap_is_rolled_back(spark, tmp_path, monkeypatch, failing_move):
    for name in ("a", "b", "other"):
        write_part_file(f"{tmp_path}/{name}", "old")
    before = contents(tmp_path)
    original_move = filesystem.move
    move_counter = iter(range(99))

    def move_or_fail(*args):
        if next(move_counter) == failing_move:
            raise OSError("stopped")
        original_move(*args)

    monkeypatch.setattr(filesystem, "move", move_or_fail)
    with pytest.raises(OSError, match="stopped"), staged(
        spark, str(tmp_path)
    ) as staging_dir:
        write_part_file(f"{staging_dir}/a", "new")
        write_part_file(f"{staging_dir}/b", "new")
    assert contents(tmp_path) == before and not list(tmp_path.glob("_staged*"))


@pytest.mark.parametrize("files", [jsonl, csv], ids=["jsonl", "csv"])
def test_export_interrupted_between_renames_keeps_previous_output_readable(
    spark, tmp_path, files
):
    path = f"{tmp_path}/export"
    records_df = read_jsonl(make_lines_df(spark, [record(1), record(2)]))
    files.write_records(records_df.filter("rank = 1"), path, "overwrite")
    with cut_off(1):
        files.write_records(records_df.filter("rank = 2"), path, "overwrite")
    assert_rows(files.read_records(spark, path).select("rank"), [(1,)])
    assert publishing.complete_pending_swaps(spark, str(tmp_path)) == ["export"]
    assert_rows(files.read_records(spark, path).select("rank"), [(2,)])


@pytest.mark.parametrize("n_moves", [1, 2, 3, 4])
def test_interrupted_swap_completes_even_if_recovery_is_interrupted(
    spark, tmp_path, n_moves
):
    publish(spark, tmp_path, a="old", b="old", c="old", other="old")
    with cut_off(n_moves):
        publish(spark, tmp_path, a="new", b="new", c="new")
    with cut_off(1):
        publishing.complete_pending_swaps(spark, str(tmp_path))
    assert publishing.complete_pending_swaps(
        spark, str(tmp_path)
    ) and not publishing.complete_pending_swaps(spark, str(tmp_path))
    assert contents(tmp_path) == {f"{name}/part": b"new" for name in "abc"} | {
        "other/part": b"old"
    }
    assert list(map(contents, tmp_path.glob("_superseded/*"))) == [
        {f"{name}/part": b"old" for name in "abc"}
    ]


def test_interrupted_swap_never_overwrites_newer_output(spark, tmp_path):
    publish(spark, tmp_path, a="first", b="first")
    with cut_off(1):
        publish(spark, tmp_path, a="second", b="second")
    publish(spark, tmp_path, other="third")
    assert b"second" not in contents(tmp_path).values()
    publish(spark, tmp_path, b="third")
    assert publishing.complete_pending_swaps(spark, str(tmp_path)) == []
    assert contents(tmp_path) == {
        "a/part": b"second",
        "b/part": b"third",
        "other/part": b"third",
    }


def test_recovery_does_not_publish_in_progress_write(spark, tmp_path):
    with staged(spark, str(tmp_path)) as staging_dir:
        write_part_file(f"{staging_dir}/a", "half")
        assert (
            publishing.complete_pending_swaps(spark, str(tmp_path)) == []
            and contents(tmp_path) == {}
        )


def test_concurrent_ledger_appends_preserve_all_pages(spark, tmp_path):
    def mark_done(batch_id: int) -> None:
        pages_df = spark.range(40, numPartitions=4).selectExpr(
            f"{batch_id}L AS listing_id", "int(id) AS page"
        )
        ledger.write_progress(pages_df, str(tmp_path), batch_id)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(mark_done, range(12)))
    assert_rows(
        ledger.read_progress(spark, str(tmp_path)),
        [(n, page, n) for n in range(12) for page in range(40)],
    )


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    def claim_path(path: str, writer_id: int, barrier: Barrier) -> int:
        with claiming(spark, path) as folder:
            write_part_file(folder, str(writer_id))
            barrier.wait()
        return writer_id

    for attempt in range(10):
        folder, barrier = tmp_path / str(attempt), Barrier(6, timeout=60)
        with ThreadPoolExecutor(6) as pool:
            futures = [
                pool.submit(claim_path, f"{folder}/batch", writer_id, barrier)
                for writer_id in range(6)
            ]
        [winner] = [
            future.result()
            for future in futures
            if not isinstance(future.exception(), FileExistsError)
        ]
        assert sorted(folder.rglob("*")) == [folder / "batch", folder / "batch/part"]
        assert (folder / "batch/part").read_text() == str(winner)
