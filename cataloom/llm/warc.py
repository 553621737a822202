"""Read and write WARC 1.1 archives (ISO 28500), storing duplicate payloads as revisit records."""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.sql import comma_join, aliased_columns, quoted
from cataloom.llm.frames import join_lookup
from cataloom.llm.texts import utf8
from cataloom.llm.warc_chain import GZIP, read_raw_records
from cataloom.session import register_pickle_by_value
from cataloom.sources import filesystem
from cataloom.workspace import materialize

# The standard profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base 32 alphabets of Spark and RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Maps column names to WARC header fields. Page-ID is an extension field that stores the page id.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "stated_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "page_id": "Page-ID",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int | None = 1,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the highest page id become
    responses, and the rest become revisits that refer to them. Null ids sort lowest, null HTML becomes an empty
    payload, and a null URL becomes ``about:blank``. Line breaks in URLs and ids are percent-encoded. Other columns
    are ignored, empty input produces a folder with no archives, and each payload is held fully in memory.

    Each task writes one file, with a gzip member per record unless ``gzip_level`` is None. Files are renamed into
    place only when complete, so task retries create no duplicates. ``_SUCCESS`` is written last.
    """
    register_pickle_by_value()
    spark = pages.sparkSession
    filesystem.create_new_folder(spark, folder)
    payloads = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn(
        "sha1", F.sha1("payload")
    )
    duplicates = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(*aliased_columns(response_id="max(page_id)", n_pages="count(*)"))
        .filter("n_pages > 1")
    )
    joined = join_lookup(
        payloads,
        materialize(duplicates.drop("n_pages"), "repeated-payloads"),
        sha1=F.col("sha1"),
    )
    records = joined.select(
        *aliased_columns(
            record=_record((captured_at or datetime.now(UTC)).astimezone(UTC))
        )
    )
    counts = records.mapInArrow(
        partial(_write_file, filesystem.qualify_path(spark, folder), gzip_level),
        "n bigint",
    )
    n_records = counts.selectExpr("coalesce(sum(n), 0)").first()[0]
    filesystem.touch(spark, f"{folder}/_SUCCESS")
    return n_records


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` in parallel splits, returning one row per record.

    The columns are ``file``, ``offset``, ``n_bytes``, ``record_type``, ``record_id``, ``date``, ``url``,
    ``stated_digest``, ``refers_to_record`` and ``page_id`` (null for missing fields), followed by
    ``header``, ``http_header`` and ``payload``. Records embedded in a payload are never returned.
    If a file's record chain is broken, the rest of the file is reported as one row of type ``unreadable``.
    """
    fields = {
        column: f"nullif(trim(regexp_extract(header, {quoted(rf'(?i)\r\n{name}:[ \t]*([^\r\n]*)')}, 1)), '')"
        for column, name in _FIELDS.items()
    }
    fields["record_type"] = f"if(header IS NULL, 'unreadable', {fields['record_type']})"
    records = read_raw_records(spark, folder, split_bytes)
    return records.select(
        "file",
        "offset",
        "n_bytes",
        *aliased_columns(**fields),
        "header",
        "http_header",
        "payload",
    )


def resolve_payloads(records: DataFrame) -> DataFrame:
    """Return metadata for the resolved payload of each response and revisit in the output of ``read_archives``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in base 32), ``record_type``,
    ``refers_to`` (the page that a revisit refers to), ``url`` and ``is_intact`` (whether the computed digest matches
    the declared one). Revisits whose response is missing from ``records`` and ``unreadable`` rows from corrupt
    archives have null payload metadata and are not intact. Empty input produces no rows.
    """
    payload_stats = aliased_columns(
        payload_bytes="bigint(length(payload))", sha1="sha1(payload)"
    )
    captures = records.filter(
        "record_type IN ('response', 'revisit', 'unreadable')"
    ).select(*_FIELDS, *payload_stats)
    captures = materialize(captures, "captures")
    responses = captures.filter("record_type = 'response'")
    originals = responses.filter("record_id IS NOT NULL").groupBy("record_id")
    originals = originals.agg(
        *aliased_columns(first="min(struct(page_id AS refers_to, payload_bytes, sha1))")
    )
    revisits = captures.filter("record_type = 'revisit'")
    revisits = join_lookup(
        revisits,
        originals.select("record_id", "first.*"),
        record_id=F.col("refers_to_record"),
    )
    return (
        captures.filter("record_type <> 'revisit'")
        .unionByName(revisits, allowMissingColumns=True)
        .withColumn("payload_digest", F.expr(_sha1_to_base32("sha1")))
        .withColumn(
            "is_intact",
            F.expr("coalesce(stated_digest = concat('sha1:', payload_digest), false)"),
        )
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
            "is_intact",
        )
    )


def _sha1_to_base32(sha1: str) -> str:
    """Build SQL that converts a SHA-1 digest to base 32, mapping every ten hex digits to eight base 32 digits."""
    parts = (
        f"lpad(conv(substring({sha1}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    return f"translate(concat({comma_join(parts)}), {comma_join(map(quoted, _BASE32_DIGITS))})"


def _record_id(page_id: str) -> str:
    """Build SQL for a UUID derived from the page id and payload, so a revisit can compute its response's record id."""
    regex_args = "'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '<urn:uuid:$1-$2-8$3-8$4-$5>'"
    return f"regexp_replace(md5(concat_ws(' ', sha1, string({page_id}))), {regex_args})"


def _record(captured_at: datetime) -> str:
    """Build SQL that serializes a page to a binary WARC record."""

    def escape_newlines(value: str) -> str:
        return rf"replace(replace({value}, '\r', '%0D'), '\n', '%0A')"

    is_revisit = "response_id IS NOT NULL AND NOT response_id <=> page_id"
    http_prefix = r"'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: '"
    http_header = rf"concat({http_prefix}, string(length(payload)), '\r\n\r\n')"
    fields = {
        "WARC-Type": f"if({is_revisit}, 'revisit', 'response')",
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": quoted(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": escape_newlines("coalesce(url, 'about:blank')"),
        "WARC-Payload-Digest": f"concat('sha1:', {_sha1_to_base32('sha1')})",
        "WARC-Profile": f"if({is_revisit}, {quoted(_REVISIT_PROFILE)}, NULL)",
        "WARC-Refers-To": f"if({is_revisit}, {_record_id('response_id')}, NULL)",
        "Page-ID": escape_newlines("string(page_id)"),
        "Content-Type": quoted("application/http; msgtype=response"),
        "Content-Length": f"string(length({http_header}) + if({is_revisit}, 0, length(payload)))",
    }
    lines = comma_join(f"concat('{name}: ', {value})" for name, value in fields.items())
    headers = rf"binary(concat_ws('\r\n', 'WARC/1.1', {lines}, '', {http_header}))"
    return (
        rf"concat({headers}, if({is_revisit}, binary(''), payload), binary('\r\n\r\n'))"
    )


def _write_file(
    folder: str, gzip_level: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    task, (fs, path), n_records = (
        TaskContext.get(),
        filesystem.resolve_path_on_executor(folder),
        0,
    )
    temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for batch in chain([first_batch], batches):
            for record in map(pa.BinaryScalar.as_buffer, batch["record"]):
                stream.write(
                    record
                    if gzip_level is None
                    else zlib.compress(record, gzip_level, GZIP)
                )
            n_records += len(batch)
    fs.move(
        temp_path,
        f"{path}/part-{task.partitionId():05}.warc{'' if gzip_level is None else '.gz'}",
    )
    yield pa.record_batch({"n": [n_records]})
