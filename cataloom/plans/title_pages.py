"""Queries on detail and characters pages."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.functions import extractors
from cataloom.functions.extractors import Extractor
from cataloom.functions.urls import is_characters_url, is_detail_url
from cataloom.operators import credits, details
from cataloom.operators.responses import parse_final_responses, filter_usable_responses
from cataloom.plans.fetching import read_responses
from cataloom.site import CATALOG_SITE
from cataloom.sources.tables import stream_table
from cataloom.streaming.details import follow_title_details
from cataloom.workspace import resolve_output_folder


def extract_media_type(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each title's media type, such as TV, from its detail page."""
    pages = _parse_detail_pages(spark, tables, extractors.header_type(CATALOG_SITE))
    return details.extract_media_type(pages).select("url", "media_type")


def extract_infobox(spark: SparkSession, tables: str) -> DataFrame:
    """Extract every labelled infobox row and the people it links to."""
    return details.extract_infobox(
        _parse_detail_pages(spark, tables, extractors.infobox(CATALOG_SITE))
    )


def pivot_staff(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot each title's infobox rows into director and writers columns."""
    pages = _parse_detail_pages(spark, tables, extractors.infobox(CATALOG_SITE))
    return details.pivot_staff(pages).select("url", "director", "writers")


def extract_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract every link on the characters pages, with the context used to determine its role."""
    return details.extract_links(
        _parse_characters_pages(
            spark, tables, extractors.all_links_extractor(CATALOG_SITE)
        )
    )


def person_links(spark: SparkSession, tables: str) -> DataFrame:
    """Return actor links with their roles."""
    links = details.extract_links(
        details.filter_person_links(_parse_cast_pages(spark, tables))
    )
    role = details.link_role("sibling_labels", CATALOG_SITE)
    return links.selectExpr("url", "pos", "href", "text", f"{role} AS role")


def filter_role(
    spark: SparkSession, tables: str, role: str = CATALOG_SITE.original_role
) -> DataFrame:
    """Filter actor links by ``role``, which defaults to the original voice cast."""
    pages = details.filter_role(
        details.filter_person_links(_parse_cast_pages(spark, tables)), role
    )
    return details.extract_links(pages).select("url", "pos", "href", "text")


def collect_cast(spark: SparkSession, tables: str) -> DataFrame:
    """Return each title's original voice actors in page order."""
    return details.collect_cast(_parse_cast_pages(spark, tables)).select(
        "url", "voice_actors"
    )


def person_credits(spark: SparkSession, tables: str) -> DataFrame:
    """Extract all linked staff and actor credits per title, identified by person ID."""
    return credits.extract_person_credits(read_responses(spark, tables))


def person_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Return each linked person's canonical name, spelling variants and name collisions."""
    return credits.build_person_directory(person_credits(spark, tables))


def stream_title_details(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join incoming detail and characters pages to maintain one up-to-date row per title."""
    response_stream = stream_table(spark, tables, "responses")
    return follow_title_details(
        response_stream, resolve_output_folder(spark, output, "stream_details")
    )


def _parse_detail_pages(
    spark: SparkSession, tables: str, extractor: Extractor
) -> DataFrame:
    responses = read_responses(spark, tables).filter(is_detail_url("url", CATALOG_SITE))
    return filter_usable_responses(parse_final_responses(responses, extractor))


def _parse_characters_pages(
    spark: SparkSession, tables: str, extractor: Extractor
) -> DataFrame:
    responses = read_responses(spark, tables).filter(
        is_characters_url("url", CATALOG_SITE)
    )
    return filter_usable_responses(parse_final_responses(responses, extractor))


def _parse_cast_pages(spark: SparkSession, tables: str) -> DataFrame:
    return _parse_characters_pages(
        spark, tables, extractors.person_links_extractor(CATALOG_SITE)
    )
