"""Resumable ingest job that writes the records of pending pages, then marks those pages as done."""

import json
import logging
import uuid
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cataloom.functions import extractors
from cataloom.functions.sql import comma_join
from cataloom.jobs.pages import Responses, load_parsed_pages
from cataloom.operators.cards import base_records
from cataloom.operators.catalog import build_catalog_records
from cataloom.operators.page_ranges import find_gaps, explode_gap_pages
from cataloom.operators.progress import pending_pages, get_pages_with_records
from cataloom.record import KEYED_RECORD_SCHEMA
from cataloom.site import CATALOG_SITE, Site
from cataloom.sources import filesystem, jsonl
from cataloom.sources.ledger import (
    done_ranges,
    next_batch_id,
    read_progress,
    write_progress,
)
from cataloom.sources.publishing import claiming
from cataloom.sources.tables import empty_table, read_batches, save_table
from cataloom.workspace import materialize_with_metrics, observe_metrics

logger = logging.getLogger(__name__)

_PAGES_PER_TASK = 1_000_000
_REPORT_COLUMNS = (
    "batch_id",
    "n_skipped",
    "n_completed",
    "n_records",
    "n_left_pending",
)
_HISTORY_SCHEMA = f"started_at timestamp, finished_at timestamp, {comma_join(f'{name} bigint' for name in _REPORT_COLUMNS)}"


class OverlappingRunError(RuntimeError):
    """A concurrent run committed after this run selected its pages. This run wrote no records and is safe to retry."""


@dataclass(frozen=True)
class IngestReport:
    """Summary of one run. ``batch_id`` is None if no batch was written, and ``left_pending`` holds the remaining pages."""

    batch_id: int | None
    n_skipped: int
    n_completed: int
    n_records: int
    n_left_pending: int
    left_pending: DataFrame


@dataclass(frozen=True)
class PendingPages:
    """Snapshot of the requested ``pages`` outside the ``done`` ranges, taken when ``after_batch`` was the latest batch."""

    pages: DataFrame
    n_pages: int
    n_skipped: int
    done: DataFrame
    after_batch: int | None


@dataclass(frozen=True)
class Ingest:
    """Appends catalog records under ``output`` and tracks completed pages in ``ledger``.

    A batch is committed in three steps: write its records and page keys to ``records/batch_id=N``,
    publish them as JSON Lines to ``dataset/batch_id=N``, and add its pages to the ledger. The last two
    steps can be replayed from the first, so a run recovers a partially committed batch
    without losing or duplicating pages.

    The first step also claims the batch ID, and each preceding write of parsed pages makes its own claim. When
    concurrent runs share an ``output``, the first to acquire a claim wins and the others raise ``OverlappingRunError``.
    """

    spark: SparkSession
    output: str
    ledger: str
    site: Site = CATALOG_SITE

    @property
    def dataset(self) -> str:
        """Path of the JSON Lines output folder."""
        return f"{self.output}/dataset"

    def run(self, listings: DataFrame, responses: Responses) -> IngestReport:
        """Ingest every pending page that yields a record, and write the remaining pages to ``left_pending``.

        Pending pages are evaluated against the current responses and ``site``; completed pages are never reprocessed.
        Pass ``responses`` as a path to parse incrementally: a file is reparsed only if it or ``site`` has changed.
        """
        started_at = datetime.now(UTC)
        pending = self.pending(listings)
        batch_id, n_records = self.save_records(pending, responses)
        remaining = pending.pages
        if batch_id is not None:
            completed = get_pages_with_records(self._batch(batch_id))
            self._mark_done(completed, batch_id)
            remaining = pending_pages(remaining, completed)

        remaining, metrics = observe_metrics(remaining)
        remaining = save_table(remaining, f"{self.output}/left_pending")
        n_remaining = metrics.get["n_rows"]
        counts = (
            pending.n_skipped,
            pending.n_pages - n_remaining,
            n_records,
            n_remaining,
        )
        logger.info(
            "Skipped %d done pages, completed %d with %d records, left %d pending",
            *counts,
        )
        report = IngestReport(batch_id, *counts, remaining)
        self._add_to_history(report, started_at)
        return report

    def pending(self, listings: DataFrame) -> PendingPages:
        """Recover any partially committed batch, then return the requested pages that are missing from the ledger."""
        filesystem.make_folder(self.spark, self.dataset)
        if (latest_id := self._last_batch_id()) is not None:
            self._finish(latest_id)
        done = done_ranges(self.spark, self.ledger, f"{self.output}/done_ranges")
        sums = {name: f"coalesce(sum({name}), 0)" for name in ("n_wanted", "n_pending")}
        gaps, sums = materialize_with_metrics(find_gaps(listings, done), "gaps", **sums)
        if n_extra_partitions := sums["n_pending"] // _PAGES_PER_TASK:
            gaps = gaps.repartition(n_extra_partitions + 1, "listing_id", "block")
        return PendingPages(
            explode_gap_pages(gaps),
            sums["n_pending"],
            sums["n_wanted"] - sums["n_pending"],
            done,
            latest_id,
        )

    def save_records(
        self, pending: PendingPages, responses: Responses
    ) -> tuple[int | None, int]:
        """Write the records of the ``pending`` pages, if any, as a new batch. Return the batch ID and record count."""
        try:
            return self._save_records(pending, responses)
        except FileExistsError as error:
            raise OverlappingRunError(
                f"Another run has written to {self.output} since this one began."
            ) from error

    def records(self) -> DataFrame:
        """Return all saved records with their card keys and ``batch_id``."""
        return read_batches(self.spark, f"{self.output}/records", KEYED_RECORD_SCHEMA)

    def progress(self) -> DataFrame:
        return read_progress(self.spark, self.ledger)

    def history(self) -> DataFrame:
        """Return one row per finished run, with its 1-based ``run`` number, timestamps and report counts.

        Runs that were interrupted or lost a write conflict have no row. Pages they saved count as skipped in the next run.
        """
        folder = f"{self.output}/history"
        runs = empty_table(self.spark, _HISTORY_SCHEMA)
        if filesystem.exists(self.spark, folder):
            runs = self.spark.read.json(
                folder, _HISTORY_SCHEMA, mode="FAILFAST", pathGlobFilter="*.json"
            )
        return runs.selectExpr("row_number() OVER (ORDER BY finished_at) AS run", "*")

    def _add_to_history(self, report: IngestReport, started_at: datetime) -> None:
        entry = {
            "started_at": started_at.isoformat(),
            "finished_at": datetime.now(UTC).isoformat(),
        }
        entry |= {name: getattr(report, name) for name in _REPORT_COLUMNS}
        filesystem.write_text_atomically(
            self.spark,
            f"{self.output}/history/{uuid.uuid4().hex}.json",
            json.dumps(entry),
        )

    def _save_records(
        self, pending: PendingPages, responses: Responses
    ) -> tuple[int | None, int]:
        site = self.site
        pages = load_parsed_pages(
            self.spark,
            responses,
            f"{self.output}/pages",
            site,
            extractors.cards(site.cards),
        )
        list_pages = pages.list_pages(pending.pages, pending.n_pages)
        records, metrics = materialize_with_metrics(
            base_records(pending.pages, list_pages, site), "base-records"
        )
        if not metrics["n_rows"]:
            return None, 0
        batch_id = max(next_batch_id(pending.done), (pending.after_batch or 0) + 1)
        with claiming(self.spark, self._records_folder(batch_id)) as staging_dir:
            filesystem.writer(
                build_catalog_records(records, pages.details(records))
            ).parquet(staging_dir)
            if (latest_id := self._last_batch_id()) != pending.after_batch:
                raise FileExistsError(self._records_folder(latest_id))
        self._publish(batch_id)
        return batch_id, metrics["n_rows"]

    def _finish(self, batch_id: int) -> None:
        """Recover a partially committed batch by writing any missing JSON Lines output and ledger rows."""
        if not filesystem.exists(self.spark, self._done_marker(batch_id)):
            self._publish(batch_id)
            committed_pages = self.progress().filter(f"batch_id = {batch_id}")
            self._mark_done(
                pending_pages(
                    get_pages_with_records(self._batch(batch_id)), committed_pages
                ),
                batch_id,
            )

    def _publish(self, batch_id: int) -> None:
        folder = filesystem.batch_folder(self.dataset, batch_id)
        if not filesystem.exists(self.spark, folder):
            # A concurrent run may recover this batch on startup. Its output is identical, so ignore the conflict.
            with suppress(FileExistsError), claiming(self.spark, folder) as staging_dir:
                jsonl.write_records(self._batch(batch_id), staging_dir)

    def _mark_done(self, pages: DataFrame, batch_id: int) -> None:
        write_progress(pages, self.ledger, batch_id)
        filesystem.touch(self.spark, self._done_marker(batch_id))

    def _batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(KEYED_RECORD_SCHEMA).parquet(
            self._records_folder(batch_id)
        )

    def _last_batch_id(self) -> int | None:
        return filesystem.get_last_complete_batch_id(
            self.spark, f"{self.output}/records"
        )

    def _records_folder(self, batch_id: int) -> str:
        return filesystem.batch_folder(f"{self.output}/records", batch_id)

    def _done_marker(self, batch_id: int) -> str:
        return f"{self._records_folder(batch_id)}/_MARKED_DONE"
