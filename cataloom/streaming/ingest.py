"""Streaming ingestion of list pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cataloom.functions import extractors
from cataloom.functions.sql import comma_join, aliased_columns, with_columns
from cataloom.jobs.pages import ParsedPages, Responses, load_parsed_pages
from cataloom.operators.cards import (
    attach_list_pages,
    parse_list_pages,
    extract_page_records,
)
from cataloom.operators.catalog import build_catalog_records
from cataloom.operators.progress import build_page_frontier, pending_pages
from cataloom.operators.responses import FETCH_ORDER
from cataloom.record import COLUMNS, FIELDS, PAGE_KEY
from cataloom.site import CATALOG_SITE, Site
from cataloom.sources import filesystem, jsonl
from cataloom.sources.keyed_table import KeyedTable
from cataloom.sources.publishing import claiming
from cataloom.streaming.runner import run_available_now
from cataloom.workspace import (
    materialize_with_metrics,
    observe_metrics,
    scratch_path,
    scratch_scope,
)

# Identify the dataset partition that holds a page's records.
_PARTITION_COLUMNS = ["batch_id", "bucket"]
_PAGES_PER_BUCKET = 1000

_PAGE_LOCATION_SCHEMA = "listing_id bigint, page int, batch_id bigint, bucket bigint"
_LEDGER_SCHEMA = f"""{_PAGE_LOCATION_SCHEMA}, is_done boolean,
    response struct<fetched_at: timestamp_ntz, request_id: bigint, attempt: int>"""
_RECORDS_SCHEMA = f"{_PAGE_LOCATION_SCHEMA}, records array<struct<pos: int, {comma_join(f'{f.column}: {f.type}' for f in FIELDS)}>>"


class StreamIngest:
    """Maintains the records from each list page's latest response in ``dataset`` under ``output``.

    The ``ledger`` tracks the latest response and output partition of every page seen. A page stays in one bucket of
    the batch that first produced records for it. Each batch has at least ``n_buckets`` buckets of up to roughly 1,000
    pages, and a newer response rewrites only its own bucket from the ``records`` table. A page therefore never appears
    in two partitions, and a batch looks up only its own pages, their titles and their buckets.

    The ``journal`` is a write-ahead log: each batch is written there in full, then to the dataset, and finally to the
    ledger. The next run replays an interrupted batch unchanged, even if files, listings or selectors have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        site: Site = CATALOG_SITE,
        n_buckets: int = 16,
    ):
        self._spark = spark
        self._output = output
        self._site = site
        self._n_buckets = n_buckets
        self._ledger = KeyedTable(
            spark, f"{output}/ledger", StructType.fromDDL(_LEDGER_SCHEMA), PAGE_KEY
        )
        self._records = KeyedTable(
            spark,
            f"{output}/records",
            StructType.fromDDL(_RECORDS_SCHEMA),
            PAGE_KEY,
            _PARTITION_COLUMNS,
        )
        self.dataset = f"{output}/dataset"

    def run(
        self,
        stream_df: DataFrame,
        listings: DataFrame,
        progress: DataFrame,
        responses: Responses,
    ) -> None:
        """Ingest the list pages in ``stream_df`` that are not in ``progress``, with details from ``responses``.

        The stream delivers each file only once, so a resumed run also rescans ``responses``. Pending pages are
        backfilled if a selector was fixed or a listing has grown, and a newer response in a replaced file is
        treated like one from the stream.

        Pass ``responses`` as a path so that later runs parse only new and modified files.
        """
        spark, site = self._spark, self._site
        is_resumed = filesystem.exists(spark, f"{self._output}/checkpoint")
        self._finish_stopped_batch()
        pending_df = pending_pages(build_page_frontier(listings), progress)
        pending_table = KeyedTable(
            spark, scratch_path(spark, "pending"), pending_df.schema, PAGE_KEY, ["url"]
        )
        pending_table.replace(pending_df)
        parsed_pages = load_parsed_pages(
            spark,
            responses,
            f"{self._output}/pages",
            site,
            extractors.cards(site.cards),
        )

        def save_batch(batch_df: DataFrame, _: int) -> None:
            batch_df, metrics = materialize_with_metrics(
                parse_list_pages(batch_df, site), "arrived-pages"
            )
            self._take(
                attach_list_pages(
                    pending_table.find(batch_df, n_wanted=metrics["n_rows"]), batch_df
                ),
                parsed_pages,
            )

        run_available_now(stream_df, self._output, save_batch)
        if is_resumed:
            self._look_again(pending_table.read(), parsed_pages)

    def records(self) -> DataFrame:
        """Return the dataset's current records with their card keys."""
        return self._records.read().selectExpr(*PAGE_KEY, "inline(records)")

    def progress(self) -> DataFrame:
        """Return the pages this stream has completed."""
        return self._ledger.read().filter("is_done").select(*PAGE_KEY, "batch_id")

    def _look_again(self, candidates: DataFrame, parsed_pages: ParsedPages) -> None:
        """Reprocess stored responses for pending pages and, once per source revision, for completed pages too."""
        marker_path = f"{self._output}/revisions_seen/{parsed_pages.revision}"
        if parsed_pages.revision == 0 or filesystem.exists(self._spark, marker_path):
            candidates = pending_pages(candidates, self.progress())
        with scratch_scope(self._spark):
            candidates, metrics = materialize_with_metrics(
                candidates, "revisited-pages"
            )
            if metrics["n_rows"]:
                self._take(
                    attach_list_pages(
                        candidates,
                        parsed_pages.list_pages(candidates, metrics["n_rows"]),
                    ),
                    parsed_pages,
                )
        if parsed_pages.revision:
            filesystem.touch(self._spark, marker_path)

    def _take(self, pages: DataFrame, parsed_pages: ParsedPages) -> None:
        """Commit the pages whose response is newer than the ledger's, or is unchanged but now yields records."""
        pages = pages.selectExpr(
            *PAGE_KEY, "cards", f"struct({comma_join(FETCH_ORDER)}) AS response"
        )
        pages, metrics = materialize_with_metrics(pages, "list-pages")
        if not metrics["n_rows"]:
            return
        batch_id = self._ledger.last_batch_id() + 1
        changes = self._changes(pages, metrics["n_rows"], parsed_pages, batch_id)
        changes, observation = observe_metrics(
            changes, n_revised=f"count_if(batch_id < {batch_id})"
        )
        journal_path = self._journal_entry(batch_id)
        created_paths = filesystem.CreatedPathTracker(self._spark)
        with claiming(self._spark, journal_path) as folder:
            filesystem.writer(changes).parquet(folder)
        created_paths.add(journal_path)
        if observation.get["n_rows"]:
            self._apply(
                self._spark.read.schema(changes.schema).parquet(journal_path),
                batch_id,
                observation.get["n_revised"] > 0,
            )
        created_paths.remove_all_but(set())

    def _changes(
        self, pages: DataFrame, n_pages: int, parsed_pages: ParsedPages, batch_id: int
    ) -> DataFrame:
        """Return the ledger rows to upsert for ``pages``, with their records and target partitions."""
        ledger_df = self._ledger.find(pages).selectExpr(
            *PAGE_KEY, "response AS seen", "is_done AS was_done", *_PARTITION_COLUMNS
        )
        base_records = extract_page_records(pages, self._site)
        records = build_catalog_records(
            base_records, parsed_pages.details(base_records)
        )
        records = records.groupBy(*PAGE_KEY).agg(
            *aliased_columns(
                records=f"collect_list(struct(pos, {comma_join(COLUMNS)}))"
            )
        )
        changed_pages = (
            pages.join(ledger_df, list(PAGE_KEY), "left")
            .join(records, list(PAGE_KEY), "left")
            .filter(
                "seen IS NULL OR response > seen OR response = seen AND NOT was_done AND records IS NOT NULL"
            )
            .drop("cards", "seen", "was_done")
        )
        n_buckets = max(self._n_buckets, n_pages // _PAGES_PER_BUCKET)
        return with_columns(
            changed_pages,
            is_done="records IS NOT NULL",
            batch_id=f"coalesce(batch_id, if(records IS NULL, NULL, {batch_id}L))",
            bucket=f"if(batch_id IS NULL, pmod(xxhash64({comma_join(PAGE_KEY)}), {n_buckets}), bucket)",
        )

    def _finish_stopped_batch(self) -> None:
        batch_id = self._ledger.last_batch_id() + 1
        if filesystem.exists(
            self._spark, journal_path := self._journal_entry(batch_id)
        ):
            self._apply(
                self._spark.read.parquet(journal_path), batch_id, may_revise=True
            )

    def _apply(self, changes: DataFrame, batch_id: int, may_revise: bool) -> None:
        pages_to_write = updates = changes.filter("batch_id IS NOT NULL").select(
            *self._records.schema.names
        )
        if may_revise:
            existing_pages = self._records.find(
                updates.filter(f"batch_id < {batch_id}")
            )
            pages_to_write = updates.unionByName(
                existing_pages.join(updates, list(PAGE_KEY), "left_anti")
            )
        empty_partitions = (
            pages_to_write.groupBy(*_PARTITION_COLUMNS)
            .agg(*aliased_columns(n_done="count(records)"))
            .filter("n_done = 0")
        )
        lines = pages_to_write.selectExpr(
            *_PARTITION_COLUMNS, "inline(records)"
        ).unionByName(empty_partitions, allowMissingColumns=True)
        jsonl.replace_partitions(
            lines, self.dataset, _PARTITION_COLUMNS, is_record="n_done IS NULL"
        )
        self._records.upsert(updates)
        self._ledger.upsert(changes, batch_id)

    def _journal_entry(self, batch_id: int) -> str:
        return f"{self._output}/journal/{batch_id}"
