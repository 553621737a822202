"""Join base records with title details to build catalog records."""

from pyspark.sql import DataFrame

from cataloom.functions import extractors
from cataloom.functions.sql import quoted, with_columns
from cataloom.operators.cards import base_records
from cataloom.operators.details import enrich_cast, parse_title_attempts
from cataloom.operators.responses import keep_final_attempts
from cataloom.operators.skew import skew_join
from cataloom.record import CARD_KEY, COLUMNS, UNKNOWN
from cataloom.site import CATALOG_SITE, Site
from cataloom.workspace import materialize


def parse_site(responses: DataFrame, site: Site = CATALOG_SITE) -> DataFrame:
    """Extract all catalog data from each URL's final response, with a single scan and one parse per page."""
    return materialize(
        keep_final_attempts(
            parse_title_attempts(responses, site, extractors.cards(site.cards))
        ),
        "pages",
    )


def attach_details(records: DataFrame, details: DataFrame) -> DataFrame:
    """Left join a ``details`` struct, null if there is no usable detail page. The row count is preserved."""
    details_by_url = details.filter("url <> ''").selectExpr(
        "url AS detail_url", "struct(* EXCEPT (url)) AS details"
    )
    return skew_join(records, details_by_url, "detail_url")


def enrich_details(records: DataFrame) -> DataFrame:
    """Add ``media_type`` and ``voice_actors``: null if there is no detail URL, defaults if the lookup failed."""
    return with_columns(
        records,
        media_type=f"if(detail_url = '', NULL, coalesce(details.media_type, {quoted(UNKNOWN)}))",
        voice_actors="if(detail_url = '', NULL, coalesce(details.voice_actors, array()))",
    )


def override_staff(records: DataFrame) -> DataFrame:
    """Override ``director`` and ``writers`` independently with the infobox values, where present."""
    return with_columns(
        records,
        director="coalesce(details.director, director)",
        writers="coalesce(details.writers, writers)",
    )


def build_catalog_records(base: DataFrame, details: DataFrame) -> DataFrame:
    """Enrich each base record and return its card key and the twelve catalog fields."""
    return override_staff(enrich_details(attach_details(base, details))).selectExpr(
        *CARD_KEY, *COLUMNS
    )


def build_catalog(
    target_pages: DataFrame, pages: DataFrame, site: Site = CATALOG_SITE
) -> DataFrame:
    """Build catalog records for the list pages in ``target_pages``. ``pages`` is the output of ``parse_site``."""
    return build_catalog_records(
        base_records(target_pages, pages, site), enrich_cast(pages, pages, site)
    )
