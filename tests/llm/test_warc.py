import gzip
import random
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pytest

from cataloom.llm.queries import warc_round_trip
from cataloom.llm.warc import read_archives, resolve_payloads, write_archives
from cataloom.llm.warc_chain import _Split
from tests.support.frames import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, payload int"


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def digest(html: str) -> str:
    return b32encode(sha1(html.encode()).digest()).decode()


def test_duplicate_payloads_become_revisits_of_last_page(spark, odd_corpus):
    empty = (0, digest(""))
    short = (9, digest("<p>é</p>"))
    expected = [(n, *empty, "revisit", 4, True) for n in (0, 0, 1, 3)] + [
        (4, *empty, "response", None, True),
        (2, *short, "revisit", 5, True),
        (5, *short, "response", None, True),
        (None, 5, digest("alone"), "response", None, True),
    ]
    assert_rows(warc_round_trip(spark, odd_corpus).drop("url"), expected)


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_round_trip_preserves_payload_bytes(spark, frame, tmp_path, gzip_level):
    # The second page is itself a WARC archive, and the third page's URL attempts header injection.
    bodies = ["é😀\r\n\r\n" * 3000, record(b"inner").decode() * 200, "x", "x", None]
    urls = [
        "http://a/",
        None,
        "http://b/\r\nWARC-Type: revisit",
        "http://c/",
        "http://d/",
    ]
    pages_df = frame(
        [(n, urls[n], body, 0) for n, body in enumerate(bodies)], PAGES_SCHEMA
    )
    folder = tmp_path / "new folder"
    assert (
        write_archives(
            pages_df, str(folder), 2, datetime(2025, 1, 2, tzinfo=UTC), gzip_level
        )
        == 5
    )
    urls[1:3] = "about:blank", "http://b/%0D%0AWARC-Type: revisit"
    actual_df = read_archives(spark, str(folder), 15_000).select(
        "page_id", "url", "date", "record_type", "payload"
    )
    expected = [
        (
            str(n),
            urls[n],
            "2025-01-02T00:00:00Z",
            "response",
            (bodies[n] or "").encode(),
        )
        for n in range(5)
    ]
    assert_rows(actual_df, expected)
    content = min(folder.glob("part-*")).read_bytes()
    assert (gzip.decompress(content) if gzip_level else content).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(folder))


def test_reads_only_records_reachable_from_file_start(spark, tmp_path):
    rng, expected = random.Random(0), []
    for name, encode in (
        ("a.warc", bytes),
        ("b.warc.gz", lambda data: gzip.compress(data, 0)),
    ):
        blocks = [
            encode(record(b"decoy")) * rng.choice([0, 1, 3, 40]) + b"%d" % n
            for n in range(25)
        ]
        # This embedded record ends at the same offset as its enclosing record, so it links into the valid chain.
        blocks.append(record(b"decoy")[:-4])
        complete_records = b"".join(encode(record(block)) for block in blocks)
        # Each file ends with a deliberately truncated record.
        (tmp_path / name).write_bytes(
            complete_records + encode(record(encode(record(b"decoy")) * 30))[:-9]
        )
        expected += [("resource", block) for block in blocks] + [("unreadable", None)]
    (tmp_path / "empty.warc").touch()
    (tmp_path / "other.warc").write_bytes(b"no archive" + record(b"decoy"))
    actual_df = read_archives(spark, str(tmp_path), split_bytes=1500).select(
        "record_type", "payload"
    )
    assert_rows(actual_df, [*expected, ("unreadable", None)])


def test_embedded_version_lines_do_not_cause_repeated_payload_scans():
    # Synthetic input designed to stall a reader: each line would start a header that runs to the end of the payload.
    pathological_record = record(b"WARC/1.1\r\n" * 3000 + record(b"decoy"))
    content = pathological_record + record(b"next")
    # The second record starts one byte into its split, so the preceding blank line spans the split boundary.
    splits = (
        {"file": "a.warc", "size": len(content), "split": index} for index in (0, 1)
    )
    candidates = [
        list(
            _Split(
                pa.BufferReader(content), split, len(pathological_record) - 1
            ).candidates()
        )
        for split in splits
    ]
    # Only the first embedded version line follows a blank line. It is a candidate that chain validation must reject.
    false_positive = (
        pathological_record.index(b"WARC/1.1"),
        len(pathological_record) - 4,
    )
    assert candidates == [
        [(0, len(pathological_record)), false_positive],
        [(len(pathological_record), len(content))],
    ]


def test_empty_table(spark, frame, tmp_path):
    assert write_archives(frame([], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    assert_rows(resolve_payloads(read_archives(spark, str(tmp_path / "none"))), [])


def test_reports_truncated_archive(spark, frame, tmp_path):
    write_archives(
        frame([(n, None, f"page {n}", 0) for n in (1, 2)], PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
    )
    (file,) = tmp_path.glob("out/part-*")
    # Deliberately truncate the archive.
    file.write_bytes(file.read_bytes()[:-20])
    report_df = resolve_payloads(read_archives(spark, str(tmp_path / "out"))).select(
        "page_id", "record_type", "is_intact"
    )
    assert_rows(report_df, [("1", "response", True), (None, "unreadable", False)])
