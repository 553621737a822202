"""Extract a title's media type, staff and cast from its detail and characters pages.

The transformations operate on per-page arrays, so each page is reduced to four fields before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions import extractors
from cataloom.functions.extractors import Extractor
from cataloom.functions.sql import quoted, with_columns
from cataloom.functions.urls import characters_url
from cataloom.operators.responses import parse_attempts, filter_usable_responses
from cataloom.record import NAME_SEPARATOR, UNKNOWN
from cataloom.site import CATALOG_SITE, Site


def extract_media_type(pages: DataFrame) -> DataFrame:
    """Replace ``header_type`` with ``media_type``, defaulting to ``UNKNOWN`` if the header has no type."""
    return with_columns(
        pages, media_type=f"coalesce(header_type, {quoted(UNKNOWN)})"
    ).drop("header_type")


def extract_infobox(pages: DataFrame) -> DataFrame:
    """Explode ``infobox`` into one row per labelled entry, with the names of its linked people."""
    return pages.selectExpr("url", "inline(infobox)").selectExpr(
        "url", "pos", "label", "people.text AS names"
    )


def pivot_staff(pages: DataFrame, site: Site = CATALOG_SITE) -> DataFrame:
    """Pivot ``infobox`` into ``director`` and ``writers``, using each label's last entry that has links."""

    def get_linked_names(label: str) -> str:
        entries = f"filter(infobox, entry -> entry.label = {quoted(label)} AND size(entry.people) > 0)"
        return f"try_element_at({entries}, -1).people.text"

    return with_columns(
        pages,
        director=f"array_join({get_linked_names(site.director_label)}, {quoted(NAME_SEPARATOR)})",
        writers=get_linked_names(site.writers_label),
    ).drop("infobox")


def extract_links(pages: DataFrame) -> DataFrame:
    """Explode ``links`` into one row per link."""
    return pages.selectExpr("url", "inline(links)")


def link_role(sibling_labels: str, site: Site) -> str:
    """Return an expression for a link's role: the first label after it, defaulting to ``site.original_role``."""
    return f"coalesce(get({sibling_labels}, 0), {quoted(site.original_role)})"


def filter_person_links(pages: DataFrame, site: Site = CATALOG_SITE) -> DataFrame:
    """Filter ``links`` to actor links, excluding avatars, which are outside a paragraph or have no text."""
    is_actor_link = f"contains(link.href, {quoted(site.person_marker)}) AND link.parent_tag = 'p' AND link.text <> ''"
    return with_columns(pages, links=f"filter(links, link -> {is_actor_link})")


def filter_role(pages: DataFrame, role: str, site: Site = CATALOG_SITE) -> DataFrame:
    """Filter ``links`` to those with the given ``role``."""
    has_role = f"{link_role('link.sibling_labels', site)} = {quoted(role)}"
    return with_columns(pages, links=f"filter(links, link -> {has_role})")


def collect_cast(pages: DataFrame, site: Site = CATALOG_SITE) -> DataFrame:
    """Replace ``links`` with ``voice_actors``: the original cast in page order, including duplicates."""
    actors = filter_role(filter_person_links(pages, site), site.original_role, site)
    return with_columns(actors, voice_actors="links.text").drop("links")


def parse_title_attempts(
    responses: DataFrame,
    site: Site = CATALOG_SITE,
    *extra_extractors: Extractor,
    within: Sequence[str] = (),
) -> DataFrame:
    """Parse each response into ``media_type``, ``director``, ``writers`` and ``voice_actors``.

    ``extra_extractors`` reuse the same parsed page. ``within`` is passed through to ``parse_attempts``.
    """
    all_extractors = [
        extractors.header_type(site),
        extractors.infobox(site),
        extractors.person_links_extractor(site),
        *extra_extractors,
    ]
    return collect_cast(
        pivot_staff(
            extract_media_type(parse_attempts(responses, all_extractors, within)), site
        ),
        site,
    )


def enrich_cast(
    detail_pages: DataFrame, cast_pages: DataFrame, site: Site = CATALOG_SITE
) -> DataFrame:
    """Left join each usable detail page with the cast from its characters page.

    Both inputs must hold final responses. Characters pages without a usable detail page are ignored.
    """
    casts = (
        filter_usable_responses(cast_pages)
        .filter("voice_actors IS NOT NULL")
        .selectExpr("url AS cast_url", "voice_actors")
    )
    return (
        filter_usable_responses(detail_pages)
        .select("url", "media_type", "director", "writers")
        .join(casts, F.expr(f"{characters_url('url', site)} = cast_url"), "left")
        .selectExpr(
            "url",
            "media_type",
            "director",
            "writers",
            "cast_url IS NOT NULL AS cast_ok",
            "coalesce(voice_actors, array()) AS voice_actors",
        )
    )
