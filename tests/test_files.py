"""Round-trip tests for file readers and writers. The edge-case strings are synthetic."""

from random import Random

import pytest

from cataloom.operators import records
from cataloom.operators.progress import parse_progress_files
from cataloom.record import COUNT, FIELDS, NAMES, NUMBER, TEXT
from cataloom.sources import csv, jsonl, progress_files
from tests.support.frames import assert_rows, settings, read_output_lines
from tests.support.inputs import BYTE_ORDER_MARK, make_lines_df, record

RECORD_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in FIELDS)


def make_edge_case_records(count: int) -> list[tuple]:
    rng = Random(2)
    fragments = [
        *",\"'\\\n\r\t #\x00\x85a未𠮷",
        "\r\n",
        '""',
        "null",
        "\\N",
        BYTE_ORDER_MARK,
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    generators = {
        TEXT: random_text,
        COUNT: lambda: rng.choice([0, -1, 2**63 - 1]),
        NUMBER: lambda: rng.choice([0.0, 8.5, 1e-300, 1e21]),
        NAMES: lambda: [random_text() for _ in range(rng.randrange(3))],
    }
    rows = [
        tuple(
            generators[field.type]() if rng.random() < 0.8 else None for field in FIELDS
        )
        for _ in range(count)
    ]
    return [*rows, (None,) * len(FIELDS)]


@pytest.mark.parametrize("files", [jsonl, csv], ids=["jsonl", "csv"])
def test_export_overwrites_and_round_trips_losslessly(spark, tmp_path, files):
    for rows in (make_edge_case_records(3000), make_edge_case_records(2), []):
        files.write_records(
            spark.createDataFrame(rows, RECORD_SCHEMA),
            f"{tmp_path}/export",
            "overwrite",
        )
        assert_rows(files.read_records(spark, f"{tmp_path}/export"), rows)


def test_file_formats(spark, tmp_path):
    row = "", "𠮷", 1, 0, "a,b", None, ["B"], 9.0, 2, "u", None, None
    df = spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1)
    jsonl.write_records(df.selectExpr("*", "1 AS page"), f"{tmp_path}/jsonl")
    csv.write_records(df, f"{tmp_path}/csv")
    assert read_output_lines(tmp_path / "jsonl") == [
        '{"封面":"","名称":"𠮷","排名":1,"话数":0,"放送时间":"a,b","脚本":["B"],"评分":9.0,"评分人数":2,"详情页":"u"}'
    ]
    assert read_output_lines(tmp_path / "csv") == [
        ",".join(df.columns),
        '"",𠮷,1,0,"a,b",,"[""B""]",9.0,2,u,,',
    ]


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    lines = [
        ["", record(line_no), f"bad\r{line_no}"][line_no % 3]
        for line_no in range(1, 3000)
    ]
    for name in ("a.json", "b.json"):
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        parsed_df = records.with_raw_rejects(
            records.parse_lines(jsonl.read_lines(spark, str(tmp_path)), [])
        )
        expected = [(line_no, f"bad\r{line_no}") for line_no in range(2, 3000, 3)]
        assert_rows(
            records.jsonl_rejects(parsed_df).select("line_no", "raw"), expected * 2
        )


def test_raw_lines_parse_the_same_after_round_trip(spark, tmp_path):
    lines = [
        BYTE_ORDER_MARK + record(),
        '{\n"a": 1}',
        '{"a": "\n"}',
        record() + "\r",
        "",
    ]
    jsonl.write_lines(make_lines_df(spark, lines), f"{tmp_path}/lines")
    parsed_df = records.parse_lines(jsonl.read_lines(spark, f"{tmp_path}/lines"), [])
    assert_rows(
        parsed_df.select("loads", "reason"),
        [(False, "malformed"), (True, None)] * 2 + [(False, None)],
    )


def test_progress_reader_handles_multiline_empty_and_missing_files(spark, tmp_path):
    (tmp_path / "0.json").write_text("[\n  3,\n  1\n]\n")
    (tmp_path / "1.json").touch()
    progress_df = parse_progress_files(
        progress_files.read_files(spark.range(3).toDF("listing_id"), str(tmp_path))
    )
    expected = [(0, False, [3, 1]), (1, False, None), (2, True, None)]
    assert_rows(progress_df.selectExpr("listing_id", "body IS NULL", "pages"), expected)


def test_read_dataset_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = [BYTE_ORDER_MARK + record(1), record(2)]
    (tmp_path / "a b.json").write_text("\n".join(lines))
    (tmp_path / "plain.json").write_text(record(3))
    assert_rows(
        jsonl.read_dataset(spark, str(tmp_path)).select("line"),
        zip([*lines, record(3)]),
    )
