"""Jobs that clean a dataset and export it for analysis."""

from pyspark.sql import DataFrame

from cataloom.jobs.ingest import Ingest
from cataloom.jobs.pages import Responses
from cataloom.jobs.titles import compact_dataset
from cataloom.operators.cleaning import (
    HAS_IDENTIFIER,
    clean_records,
    build_cleaning_report,
    distinct_records,
)
from cataloom.operators.records import (
    jsonl_rejects,
    parse_lines,
    with_fingerprint,
    with_raw_rejects,
)
from cataloom.site import CATALOG_SITE, Site
from cataloom.sources import csv, jsonl
from cataloom.sources.publishing import staged
from cataloom.sources.tables import save_table
from cataloom.workspace import observe_metrics


def clean_dataset(
    lines: DataFrame,
    output: str,
    site: Site = CATALOG_SITE,
    keep_variants: bool = False,
) -> DataFrame:
    """Clean and deduplicate the records, and return them with their source location and ``changes``.

    By default, records are deduplicated on their cleaned values, and those with neither a title nor a URL
    are dropped. With ``keep_variants``, only records that were duplicates before cleaning are dropped.

    Writes ``jsonl``, ``csv``, ``records`` (the returned rows), ``quarantine`` (lines that fail to parse)
    and ``report`` (JSON that accounts for every line) under ``output``. Previous outputs are
    replaced only after all five have been written.
    """
    parsed = with_raw_rejects(parse_lines(lines))
    extra_dedup_keys = []
    keep_condition = HAS_IDENTIFIER
    if keep_variants:
        parsed = with_fingerprint(parsed)
        extra_dedup_keys = ["fingerprint"]
        keep_condition = "loads"
    cleaned = clean_records(parsed, site)
    with staged(lines.sparkSession, output) as staging_dir:
        deduplicated, metrics = observe_metrics(
            distinct_records(cleaned, extra_dedup_keys, keep_condition)
        )
        deduplicated = save_table(deduplicated, f"{staging_dir}/records")
        jsonl.write_records(deduplicated, f"{staging_dir}/jsonl")
        csv.write_records(deduplicated, f"{staging_dir}/csv")
        save_table(jsonl_rejects(cleaned), f"{staging_dir}/quarantine")
        build_cleaning_report(
            cleaned, metrics.get["n_rows"], keep_condition
        ).write.json(f"{staging_dir}/report")
    return lines.sparkSession.read.schema(deduplicated.schema).parquet(
        f"{output}/records"
    )


def crawl_and_clean(
    ingest: Ingest, listings: DataFrame, responses: Responses
) -> DataFrame:
    """Run the ingest, then build ``cleaned`` and the ``titles`` table under its output from the ingested files.

    Returns the cleaned records read back from CSV, with the title count in ``n_titles``.
    """
    ingest.run(listings, responses)
    lines = jsonl.read_dataset(ingest.spark, ingest.dataset)
    clean_dataset(lines, f"{ingest.output}/cleaned", ingest.site, keep_variants=True)
    n_titles = compact_dataset(lines, f"{ingest.output}/titles").read().count()
    return csv.read_records(ingest.spark, f"{ingest.output}/cleaned/csv").selectExpr(
        "*", f"{n_titles}L AS n_titles"
    )
