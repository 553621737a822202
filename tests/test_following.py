"""Test streaming validation of append-only files across arbitrary splits. The malformed lines are synthetic."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from cataloom.operators.quality import add_anomaly_counts, check_lines, quality_counts
from cataloom.sources import growing_files, jsonl
from cataloom.sources.growing_files import LineReader
from cataloom.sources.keyed_table import KeyedTable
from cataloom.streaming.dataset import DatasetFollower
from tests.support.frames import assert_rows
from tests.support.inputs import ABSENT, BYTE_ORDER_MARK, record
from tests.support.plain_dataset import reference_verdicts

VERDICT_COLUMNS = (
    "file_path",
    "line_no",
    "end_byte",
    "verdict",
    "detail_url",
    "n_missing",
)


def content(seed: int, n_lines: int) -> bytes:
    rng = Random(seed)
    edge_cases = [
        "",
        " \r",
        "{cut",
        "[1]",
        "{}",
        BYTE_ORDER_MARK + record(),
        record() + record(),
        "a\rb\u2028c",
    ]
    edge_cases += [
        f" {record(2).replace(': ', ':')}\r",
        record(3, score=None, writers=[], title=ABSENT),
        record(4, rank=4.0),
    ]
    lines = (
        rng.choice(edge_cases) if rng.random() < 0.4 else record(rng.randrange(25))
        for _ in range(n_lines)
    )
    return "".join(f"{line}\n" for line in lines).encode()


def append(file: Path, data: bytes) -> None:
    file.parent.mkdir(parents=True, exist_ok=True)
    with file.open("ab") as stream:
        stream.write(data)


def read_batch(reader: LineReader, start: dict, end: dict) -> list[tuple]:
    rows = [
        row
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    return [(row["file_path"], row["end_byte"], row["line"]) for row in rows]


def assert_validation_results(
    validator: DatasetFollower, files: dict[str, bytes]
) -> None:
    expected = [
        (name, *row) for name, data in files.items() for row in reference_verdicts(data)
    ]
    assert_rows(validator.lines().select(*VERDICT_COLUMNS), expected)
    assert_rows(
        validator.report().select("file_path", "n_lines"),
        Counter(row[0] for row in expected).items(),
    )
    rejects = [
        (name, line_no, verdict)
        for name, line_no, _, verdict, *_ in expected
        if verdict[0] in "mn"
    ]
    assert_rows(
        validator.quarantine().select("file_path", "line_no", "reason"), rejects
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_reads_lines_exactly_once_across_append_split_and_block_boundaries(
    tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(growing_files, "_BLOCK_BYTES", 16)
    monkeypatch.setattr(growing_files, "_STEP_BACK_BYTES", 3)
    rng = Random(split_bytes)
    reader = LineReader(f"file:{tmp_path}", split_bytes)
    offset, actual = reader.initialOffset(), []
    for _ in range(80):
        name = rng.choice(["a.json", "b c/é.json", "_hidden/a.json", "b c/.a.json.crc"])
        append(
            tmp_path / name, bytes(rng.choices(b"\n\rabcdefg\xff", k=rng.randrange(40)))
        )
        start, offset = offset, reader.latestOffset()
        actual += read_batch(reader, start, offset)
        assert all(
            sum(b - a for _, a, b in partition.value) <= split_bytes
            for partition in reader.partitions(start, offset)
        )
    files = {name: (tmp_path / name).read_bytes() for name in ("a.json", "b c/é.json")}
    lines = (
        (name, zip(reference_verdicts(data), data.split(b"\n")))
        for name, data in files.items()
    )
    assert sorted(actual) == [
        (name, row[1], line) for name, pairs in lines for row, line in pairs
    ]


def test_truncated_file_fails_stream_until_restored_or_removed(tmp_path):
    reader = LineReader(f"file:{tmp_path}", 100)
    file = tmp_path / "a.json"
    file.write_bytes(b"a\n")
    with pytest.raises(ValueError, match="had 4 bytes"):
        read_batch(reader, {"a.json": 4}, {"a.json": 2})
    file.write_bytes(b"a\nb\n")
    assert read_batch(reader, {"a.json": 4}, {"a.json": 2}) == []
    file.unlink()
    assert read_batch(reader, {"a.json": 4}, {"a.json": 2}) == []
    with pytest.raises(FileNotFoundError):
        read_batch(reader, {"a.json": 2}, {"a.json": 4})


def test_streaming_matches_batch_after_partial_appends_and_restart(
    spark, tmp_path, monkeypatch
):
    files = {
        "a.json": content(1, 150),
        "may/b.json": content(2, 40),
        "late.json": content(1, 3),
    }
    mid_char_offset = files["a.json"].index("封".encode(), 5000) + 1
    sizes_by_run = [
        {"a.json": mid_char_offset, "may/b.json": 3},
        {"a.json": 20_000, "may/b.json": 3000},
    ]

    def append_and_validate(sizes: dict[str, int]) -> DatasetFollower:
        for name, size in sizes.items():
            file = tmp_path / "in" / name
            append(
                file, files[name][file.stat().st_size if file.exists() else 0 : size]
            )
        validator = DatasetFollower(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", split_bytes=4000
        )
        validator.catch_up()
        return validator

    assert_validation_results(
        append_and_validate(sizes_by_run[0]),
        {name: files[name][:size] for name, size in sizes_by_run[0].items()},
    )
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        append_and_validate(sizes_by_run[1])
    validator = append_and_validate({name: len(data) for name, data in files.items()})
    assert_validation_results(validator, files)
    batch_report_df = add_anomaly_counts(
        quality_counts(
            check_lines(jsonl.read_dataset(spark, f"{tmp_path}/in")), "file_path"
        )
    )
    assert_rows(
        validator.report().select(batch_report_df.columns[1:]),
        batch_report_df.drop("file_path").collect(),
    )


def test_running_stream_does_not_reprocess_validated_lines(spark, tmp_path):
    file = tmp_path / "in/a.json"
    first_chunk = content(3, 20)
    second_chunk = content(4, 20)
    append(file, first_chunk)
    validator = DatasetFollower(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    query = validator.start(every_seconds=1)
    try:
        query.processAllAvailable()
        moved_file = file.rename(tmp_path / "away")
        query.processAllAvailable()
        moved_file.write_bytes(b"\n" * len(first_chunk) + second_chunk)
        moved_file.rename(file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_validation_results(validator, {"a.json": first_chunk + second_chunk})


def test_rewritten_longer_file_is_not_treated_as_append(spark, tmp_path):
    file = tmp_path / "in/a.json"
    original_data = f"{record(1)}\n".encode()
    append(file, original_data)
    validator = DatasetFollower(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    validator.catch_up()
    file.write_text(f"{record(2000)}\n{record(3)}\n")
    with pytest.raises(StreamingQueryException, match="a.json was rewritten"):
        validator.catch_up()
    assert_validation_results(validator, {"a.json": original_data})
