"""Tests for the command-line interface."""

import sys

import pytest

from cataloom import cli
from cataloom.sources import filesystem
from cataloom.sources.tables import save_json
from tests.support.frames import assert_rows, read_output_json
from tests.support.inputs import card, list_page, listing, response, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_query_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "JSON Lines" in descriptions["build_catalog"]


def test_ingest_then_check_then_query(spark, tmp_path):
    responses = [response(1, "/a?page=1", list_page(card(1), card(1)))]
    tables = write_tables(tmp_path, listings=[listing(1, 2)], responses=responses)
    cli.main(
        [
            "ingest",
            "--tables",
            tables,
            "--output",
            f"{tmp_path}/out",
            "--ledger",
            f"{tables}/progress.parquet",
        ]
    )
    cli.main(["check", f"{tmp_path}/out/dataset", "--output", f"{tmp_path}/checked"])
    cli.main(
        ["run", "pending_pages", "--tables", tables, "--save", f"{tmp_path}/pending"]
    )
    cli.main(["clean", f"{tmp_path}/out/dataset", "--output", f"{tmp_path}/cleaned"])
    cli.main(
        [
            "titles",
            f"{tmp_path}/out/dataset",
            "--output",
            f"{tmp_path}/titles",
            "--save",
            f"{tmp_path}/shown",
        ]
    )
    assert (
        len(read_output_json(tmp_path / "cleaned/jsonl"))
        == spark.read.parquet(f"{tmp_path}/shown").count()
        == 1
    )
    cli.main(
        [
            "follow",
            f"{tmp_path}/out/dataset",
            "--output",
            f"{tmp_path}/followed",
            "--save",
            f"{tmp_path}/counts",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/counts").select("total_count", "duplicates"),
        [(2, 1)],
    )
    [report] = read_output_json(tmp_path / "checked/report")
    assert (report["total_count"], report["duplicates"]) == (2, 1)
    assert_rows(spark.read.parquet(f"{tmp_path}/pending").select("page"), [(2,)])


def test_rejects_output_option_for_read_only_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "pending_pages", "--tables", "tables", "--output", "out"])
    assert "--save" in capsys.readouterr().err


def test_recover_commits_output_of_interrupted_job(
    spark, tmp_path, monkeypatch, capsys
):
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(filesystem, "move", lambda *_: sys.exit())
        save_json(spark.range(1), f"{tmp_path}/counts")
    cli.main(["recover", str(tmp_path)])
    assert "counts" in capsys.readouterr().out and read_output_json(
        tmp_path / "counts"
    ) == [{"id": 0}]
