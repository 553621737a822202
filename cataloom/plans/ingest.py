"""Queries that resume a crawl. Each keeps its own ledger under ``output``, seeded from ``progress``."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.jobs import check, clean
from cataloom.jobs.ingest import Ingest
from cataloom.operators.progress import done_pages
from cataloom.plans.progress import read_input_ledger
from cataloom.record import PAGE_KEY
from cataloom.sources import jsonl, ledger
from cataloom.sources.tables import read_table, stream_table, table_path
from cataloom.streaming.ingest import StreamIngest
from cataloom.workspace import resolve_output_folder


def ingest_incremental(
    spark: SparkSession, tables: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Append the records of pending pages and mark those pages done. Repeated runs are idempotent."""
    job = _create_ingest(spark, tables, output)
    for _ in range(runs):
        job.run(*_get_ingest_inputs(spark, tables))
    return job.records()


def ingest_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Resume the crawl and return the skipped, completed and pending page counts for this and all earlier runs."""
    job = _create_ingest(spark, tables, output)
    job.run(*_get_ingest_inputs(spark, tables))
    return job.history().drop("started_at", "finished_at")


def ingest_restart(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Simulate a crash between writing records and updating the ledger, then restart and return the ledger."""
    listings, responses = _get_ingest_inputs(spark, tables)
    interrupted_job = _create_ingest(spark, tables, output)
    interrupted_job.save_records(interrupted_job.pending(listings), responses)

    restarted_job = Ingest(spark, interrupted_job.output, interrupted_job.ledger)
    restarted_job.run(listings, responses)
    n_lines = jsonl.read_lines(spark, restarted_job.dataset).count()
    previously_done = done_pages(read_input_ledger(spark, tables)).selectExpr(
        "*", "true AS was_done"
    )
    return (
        done_pages(restarted_job.progress())
        .join(previously_done, list(PAGE_KEY), "left")
        .selectExpr(
            *PAGE_KEY, "was_done IS TRUE AS done_before", f"{n_lines}L AS output_lines"
        )
    )


def ingest_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest new list pages as a stream, committing records and progress per micro-batch."""
    listings, responses = _get_ingest_inputs(spark, tables)
    job = StreamIngest(spark, resolve_output_folder(spark, output, "stream_ingest"))
    job.run(
        stream_table(spark, tables, "responses"),
        listings,
        read_input_ledger(spark, tables),
        responses,
    )
    return job.records()


def crawl_and_check(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Resume the crawl into the existing dataset, and report data quality before and after."""
    existing = read_table(spark, tables, "dataset_lines")
    return check.crawl_and_check(
        _create_ingest(spark, tables, output),
        *_get_ingest_inputs(spark, tables),
        existing,
    )


def append_jsonl(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the pending pages and read the records back from the appended JSON Lines."""
    job = _create_ingest(spark, tables, output)
    job.run(*_get_ingest_inputs(spark, tables))
    return jsonl.read_records(spark, job.dataset)


def write_progress(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save the records of the pending pages, mark exactly those pages done, and return the ledger."""
    job = _create_ingest(spark, tables, output)
    job.run(*_get_ingest_inputs(spark, tables))
    return job.progress()


def crawl_and_clean(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest every page, then clean, export and compact the resulting JSON Lines files."""
    output = resolve_output_folder(spark, output, "crawl")
    return clean.crawl_and_clean(
        Ingest(spark, output, f"{output}/ledger"), *_get_ingest_inputs(spark, tables)
    )


def _create_ingest(spark: SparkSession, tables: str, output: str | None) -> Ingest:
    output = resolve_output_folder(spark, output, "ingest")
    ledger.initialize_ledger(read_input_ledger(spark, tables), f"{output}/ledger")
    return Ingest(spark, output, f"{output}/ledger")


def _get_ingest_inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, str]:
    return read_table(spark, tables, "listings"), table_path(tables, "responses")
