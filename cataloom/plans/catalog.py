"""Queries that build the catalog from stored pages and report on missing data."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.functions import extractors
from cataloom.functions.urls import is_detail_url
from cataloom.jobs.catalog import export_in_order, save_catalog
from cataloom.operators import cards, catalog, coverage, details
from cataloom.operators.responses import keep_final_attempts, parse_attempts
from cataloom.operators.titles import get_title_records
from cataloom.plans.fetching import read_responses
from cataloom.plans.list_pages import base_records, list_pages
from cataloom.plans.progress import page_frontier, read_progress
from cataloom.record import CARD_KEY
from cataloom.site import CATALOG_SITE
from cataloom.sources.tables import read_table
from cataloom.workspace import materialize, resolve_output_folder


def catalog_records(spark: SparkSession, tables: str) -> DataFrame:
    """Build the catalog records for every listing without saving them."""
    return catalog.build_catalog(
        page_frontier(spark, tables), catalog.parse_site(read_responses(spark, tables))
    )


def build_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build catalog records from every listing's stored pages and save them as JSON Lines."""
    listings = read_table(spark, tables, "listings")
    return save_catalog(
        listings,
        read_responses(spark, tables),
        resolve_output_folder(spark, output, "catalog"),
    )


def listing_order(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the catalog in crawl order: by listing, then page, then position."""
    exported = export_in_order(
        catalog_records(spark, tables),
        resolve_output_folder(spark, output, "ordered_catalog"),
    )
    return exported.select("line_no", "rank", "title", "detail_url")


def enrich_details(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record's media type: null if it has no detail URL, or the sentinel if the lookup failed."""
    return catalog_records(spark, tables).select(*CARD_KEY, "detail_url", "media_type")


def enrich_cast(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record's cast, which is looked up only if its detail page is usable."""
    return catalog_records(spark, tables).select(
        *CARD_KEY, "detail_url", "voice_actors"
    )


def override_staff(spark: SparkSession, tables: str) -> DataFrame:
    """Return each record's director and writers from the infobox, falling back to the list page."""
    return catalog_records(spark, tables).select(
        *CARD_KEY, "detail_url", "director", "writers"
    )


def enrichment_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report, per listing, the records missing a URL, detail page or cast, and those enriched with infobox staff."""
    pages = catalog.parse_site(read_responses(spark, tables))
    base = cards.base_records(page_frontier(spark, tables), pages)
    return coverage.compute_enrichment_coverage(
        read_table(spark, tables, "listings"), base, details.enrich_cast(pages, pages)
    )


def list_guess_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how often the staff inferred from list pages matches the infobox."""
    parsers = [extractors.cards(CATALOG_SITE.cards), extractors.infobox(CATALOG_SITE)]
    pages = materialize(
        keep_final_attempts(
            details.pivot_staff(parse_attempts(read_responses(spark, tables), parsers))
        ),
        "pages",
    )
    base = cards.base_records(page_frontier(spark, tables), pages)
    return coverage.compute_list_staff_accuracy(
        base, pages.filter(is_detail_url("url", CATALOG_SITE))
    )


def refetch_queue(spark: SparkSession, tables: str) -> DataFrame:
    """List the pages still missing from the catalog and whether each is retryable."""
    frontier = page_frontier(spark, tables)
    pages = materialize(list_pages(spark, tables), "pages")
    return coverage.build_refetch_queue(
        frontier, cards.base_records(frontier, pages), pages
    )


def missed_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Find the titles that a resumed crawl will never save because they now appear only on completed pages."""
    saved = get_title_records(read_table(spark, tables, "dataset_lines"), [])
    return coverage.find_missed_titles(
        base_records(spark, tables), read_progress(spark, tables), saved
    )
