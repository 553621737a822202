"""Field extractors for each page type.

Extractors return raw strings. Casts, defaults and filters are applied downstream as Spark expressions.
"""

from collections.abc import Callable
from typing import NamedTuple

from cataloom.functions.html_page import Page
from cataloom.functions.sql import quoted
from cataloom.functions.text import matches
from cataloom.functions.urls import is_characters_url
from cataloom.site import CardLayout, Selector, Site


class Extractor(NamedTuple):
    """Populates ``column`` with ``read(page)`` where the SQL predicate ``applies`` is true, and null elsewhere."""

    column: str
    type: str
    applies: str
    read: Callable[[Page], object]


def cards(layout: CardLayout) -> Extractor:
    """Build an extractor for each card's raw fields; it returns null if the page has no card container."""

    def extract_card(page: Page, pos: int, item: int) -> tuple:
        link = page.find(item, layout.link)
        rating = page.find(item, layout.rating)
        return (
            pos,
            page.attribute(page.find(item, layout.image), "src"),
            page.text(link),
            page.attribute(link, "href"),
            page.text(page.find(item, layout.rank)),
            page.text(page.find(item, layout.info)),
            rating is not None,
            page.text(page.find(rating, layout.score_in_rating)),
            page.text(page.find(rating, layout.votes_in_rating)),
        )

    def extract(page: Page) -> list | None:
        container = page.find(page.root, layout.container)
        return container and [
            extract_card(page, *item)
            for item in enumerate(page.find_all(container, layout.item))
        ]

    card_schema = """pos: int, img_src: string, link_text: string, href: string, rank_text: string,
        info_text: string, has_rating: boolean, score_text: string, votes_text: string"""
    return Extractor(
        "cards",
        f"array<struct<{card_schema}>>",
        _selector_prefilter(layout.container[0]),
        extract,
    )


def header_type(site: Site) -> Extractor:
    """Build an extractor for the media format in a detail page's header."""

    def extract(page: Page) -> str | None:
        return page.tight_text(page.find(page.root, (site.header, site.header_type)))

    return Extractor("header_type", "string", _selector_prefilter(site.header), extract)


def infobox(site: Site) -> Extractor:
    """Build an extractor for a detail page's labelled infobox rows and their person links."""
    person_selector = Selector(
        "a", has_class=site.infobox_link_class, href_contains=site.person_marker
    )

    def extract(page: Page) -> list | None:
        container = page.find(page.root, (site.infobox,))
        if container is None:
            return None
        rows = []
        for pos, row in enumerate(page.find_all(container, site.infobox_row)):
            if label := page.find(row, (site.infobox_label,)):
                people = [
                    (page.attribute(link, "href"), page.tight_text(link))
                    for link in page.find_all(row, person_selector)
                ]
                rows.append((pos, page.tight_text(label), people))
        return rows

    row_schema = (
        "pos: int, label: string, people: array<struct<href: string, text: string>>"
    )
    return Extractor(
        "infobox",
        f"array<struct<{row_schema}>>",
        _selector_prefilter(site.infobox),
        extract,
    )


def all_links_extractor(site: Site) -> Extractor:
    """Build an extractor for every anchor on a characters page, with all role labels after its parent."""
    return _build_links_extractor(site, href_part="", labels_wanted=None)


def person_links_extractor(site: Site) -> Extractor:
    """Like ``all_links_extractor``, but limited to what the cast needs: person links and their nearest label."""
    return _build_links_extractor(site, href_part=site.person_marker, labels_wanted=1)


def presence_extractor(column: str, selector: Selector, predicate: str) -> Extractor:
    """Build an extractor that returns true if the page has a matching element, otherwise false or null."""

    def extract(page: Page) -> bool:
        return page.find(page.root, (selector,)) is not None

    return Extractor(
        column, "boolean", f"{predicate} AND {_selector_prefilter(selector)}", extract
    )


def _build_links_extractor(
    site: Site, href_part: str, labels_wanted: int | None
) -> Extractor:
    anchor_selector = Selector("a")

    def extract(page: Page) -> list:
        # Iterate in reverse so each scan can stop where a later link's scan started and reuse its labels.
        label_cache: dict[int, list[str]] = {}
        links = []
        for pos, link in reversed(
            list(enumerate(page.find_all(page.root, anchor_selector)))
        ):
            if not page.may_hold(link, href_part):
                continue
            labels, start_index = [], None
            for index, text in page.texts_after_parent(link):
                start_index = start_index or index
                if index in label_cache:
                    labels += label_cache[index]
                    break
                if text in site.role_labels:
                    labels.append(text)
                    if len(labels) == labels_wanted:
                        break
            labels = label_cache[start_index] = labels[:labels_wanted]
            links.append(
                (
                    pos,
                    page.attribute(link, "href"),
                    page.tight_text(link),
                    page.parent_name(link),
                    labels,
                )
            )
        return links[::-1]

    link_schema = "pos: int, href: string, text: string, parent_tag: string, sibling_labels: array<string>"
    return Extractor(
        "links",
        f"array<struct<{link_schema}>>",
        is_characters_url("url", site),
        extract,
    )


def _selector_prefilter(selector: Selector) -> str:
    """Build a cheap predicate to skip parsing: the HTML must contain the id or an entity for one of its characters."""
    if selector.id is None:
        return "true"
    code_points = sorted(set(map(ord, selector.id)))
    decimal, hexadecimal = (
        "|".join(format(code_point, base) for code_point in code_points)
        for base in "dx"
    )
    has_encoded_char = matches(
        "html", f"(?i)&#(?:0*+(?:{decimal})(?![0-9])|x0*+(?:{hexadecimal})(?![0-9a-f]))"
    )
    return f"(contains(html, {quoted(selector.id)}) OR contains(html, '&#') AND {has_encoded_char})"
