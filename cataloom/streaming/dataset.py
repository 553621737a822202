"""Streaming validation of JSON Lines files that a crawler is still appending to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cataloom.functions.sql import comma_join, aliased_columns, with_columns
from cataloom.operators.quality import (
    ANOMALIES,
    MISSING_FLAGS,
    add_anomaly_counts,
    check_lines,
    assign_verdicts,
)
from cataloom.operators.skew import skew_join
from cataloom.sources.growing_files import stream_lines
from cataloom.sources.keyed_table import KeyedTable
from cataloom.sources.tables import read_batches, save_batch_once
from cataloom.streaming.runner import (
    has_uncommitted_batch,
    start_background_stream,
    run_available_now,
)
from cataloom.workspace import materialize, materialize_with_metrics

_LINES_SCHEMA = f"""file_path string, line_no bigint, end_byte bigint, verdict string, detail_url string, n_missing int,
    {comma_join(f"{flag} boolean" for flag in MISSING_FLAGS)}"""
_QUARANTINE_SCHEMA = "file_path string, line_no bigint, raw string, reason string"
_DEDUP_KEYS = ["file_path", "fingerprint"]
_FIRST_OCCURRENCES_SCHEMA = "file_path string, fingerprint binary, first_byte bigint"
# Per-file counts that are additive across batches.
_COUNT_EXPRS = {
    "n_lines": "count(*)",
    "total_count": "count(n_missing)",
    "duplicates": "count_if(verdict = 'copy')",
    "rejected_lines": "count_if(verdict IN ('malformed', 'not_object'))",
    **{flag: f"count_if({flag})" for flag in MISSING_FLAGS},
}
_REPORT_SCHEMA = f"file_path string, {comma_join(f'{name} bigint' for name in ('n_bytes', *_COUNT_EXPRS, *ANOMALIES))}"


class DatasetFollower:
    """Validates each complete line of the files under ``folder`` once and stores the results under ``output``.

    Each batch writes verdicts to ``lines``, rejected lines to ``quarantine`` and fingerprints of new records to
    ``first_copies``. It commits by adding its counts to each file's row in ``report``, which the next batch uses to
    continue the line numbering. A batch interrupted before the commit is replayed idempotently.

    Files are identified by path, so the path of a deleted file must not be reused. If the last validated offset is no
    longer a line boundary, the file was rewritten, and the batch fails without writing any output.
    """

    def __init__(
        self, spark: SparkSession, folder: str, output: str, split_bytes: int = 64 << 20
    ):
        self._spark = spark
        self._folder = folder
        self._output = output
        self._split_bytes = split_bytes
        self._first_copies = KeyedTable(
            spark,
            f"{output}/first_copies",
            StructType.fromDDL(_FIRST_OCCURRENCES_SCHEMA),
            _DEDUP_KEYS,
        )
        self._report = KeyedTable(
            spark, f"{output}/report", StructType.fromDDL(_REPORT_SCHEMA), ["file_path"]
        )

    def catch_up(self) -> None:
        """Validate all complete lines currently available, then return."""
        validated_df = self._checked_lines()
        # Spark runs one batch per query start for this source. After an interruption, that is the uncommitted batch.
        for _ in range(1 + has_uncommitted_batch(self._spark, self._output)):
            run_available_now(validated_df, self._output, self._save_batch)

    def start(self, every_seconds: int) -> StreamingQuery:
        """Poll for new lines at the given interval until the returned query is stopped."""
        return start_background_stream(
            self._checked_lines(), self._output, self._save_batch, every_seconds
        )

    def lines(self) -> DataFrame:
        """Return one row per validated line, with its per-file ``line_no``, ``end_byte`` and ``verdict``.

        The verdict is ``blank``, ``malformed``, ``not_object``, ``copy`` (duplicates an earlier record in the file)
        or ``record``. Only the last two have a ``detail_url``, the nine missing flags and their sum ``n_missing``.
        """
        return read_batches(self._spark, f"{self._output}/lines", _LINES_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the lines that failed to parse as records, with their line numbers and rejection reasons."""
        return read_batches(
            self._spark, f"{self._output}/quarantine", _QUARANTINE_SCHEMA
        )

    def report(self) -> DataFrame:
        """Return per-file quality metrics, with the ``n_bytes`` and ``n_lines`` they cover."""
        return self._report.read()

    def _checked_lines(self) -> DataFrame:
        return check_lines(
            stream_lines(self._spark, self._folder, self._split_bytes), "detail_url"
        )

    def _save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._report.last_batch_id():
            return
        batch_df, metrics = materialize_with_metrics(
            batch_df, "checked-lines", n_rejected="count(reason)"
        )
        if not metrics["n_rows"]:
            return
        previous_counts = materialize(self._report.find(batch_df), "counts-before")
        first_occurrences = materialize(
            self._firsts(batch_df.filter("fingerprint IS NOT NULL")), "first-copies"
        )
        numbered_lines = _add_line_numbers(batch_df, previous_counts)

        lines = assign_verdicts(
            numbered_lines, first_occurrences, is_copy="first_byte < end_byte"
        )
        lines = save_batch_once(lines, f"{self._output}/lines", batch_id)
        if metrics["n_rejected"]:
            rejected_df = numbered_lines.filter("reason IS NOT NULL").select(
                "file_path", "line_no", "raw", "reason"
            )
            save_batch_once(rejected_df, f"{self._output}/quarantine", batch_id)
        self._first_copies.upsert(first_occurrences.filter("is_new"), batch_id)
        self._report.upsert(_accumulate_counts(previous_counts, lines), batch_id)

    def _firsts(self, records: DataFrame) -> DataFrame:
        """Return the end offset of each record's first occurrence, with ``is_new`` set if it is in this batch."""
        return (
            records.selectExpr(*_DEDUP_KEYS, "end_byte AS first_byte", "true AS is_new")
            .union(self._first_copies.find(records).selectExpr("*", "false"))
            .groupBy(*_DEDUP_KEYS)
            .agg(
                *aliased_columns(
                    first_byte="min(first_byte)", is_new="bool_and(is_new)"
                )
            )
        )


def _add_line_numbers(batch_df: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Add ``line_no`` using the line counts of earlier batches and splits. The window has only one row per split."""
    progress = previous_counts.selectExpr(
        "file_path", "n_bytes AS bytes_done", "n_lines AS lines_done"
    )
    # Skip processed lines: a file that was missing from one directory listing is streamed from the start again.
    new_lines = skew_join(batch_df, progress, "file_path").filter(
        "end_byte > coalesce(bytes_done, 0)"
    )
    error_expr = "raise_error(file_path || ' was rewritten after it was checked. Follow it into a new output folder.')"
    count_expr = f"if(bool_or(start_byte < bytes_done), {error_expr}, count(*))"
    splits = new_lines.groupBy("file_path", "split", "lines_done").agg(
        *aliased_columns(n=count_expr, last_place="max(place)")
    )
    running_total_expr = (
        "coalesce(lines_done, 0) + sum(n) OVER (PARTITION BY file_path ORDER BY split)"
    )
    offsets = splits.selectExpr(
        "file_path", "split", f"{running_total_expr} - last_place AS shift"
    )
    return with_columns(
        skew_join(new_lines, offsets, ["file_path", "split"], "inner"),
        line_no="place + shift",
    )


def _accumulate_counts(previous_counts: DataFrame, lines: DataFrame) -> DataFrame:
    batch_counts = lines.groupBy("file_path").agg(
        *aliased_columns(n_bytes="max(end_byte)", **_COUNT_EXPRS)
    )
    by_file = batch_counts.unionByName(previous_counts.drop(*ANOMALIES)).groupBy(
        "file_path"
    )
    return add_anomaly_counts(
        by_file.agg(
            *aliased_columns(
                n_bytes="max(n_bytes)",
                **{name: f"sum({name})" for name in _COUNT_EXPRS},
            )
        )
    )
