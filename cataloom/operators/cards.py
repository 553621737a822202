"""Parse the raw text of list page cards into typed base records."""

from pyspark.sql import DataFrame

from cataloom.functions import extractors
from cataloom.functions.sql import aliased_columns, quoted, with_columns
from cataloom.functions.text import (
    parse_digits_or_zero,
    parse_finite_number,
    last_token,
)
from cataloom.functions.urls import absolute_url, remove_dot_segments
from cataloom.operators.markup import read_markup
from cataloom.operators.responses import IS_USABLE, parse_final_responses
from cataloom.operators.skew import first_per_key, skew_join
from cataloom.record import CARD_KEY, LIST_COLUMNS, PAGE_KEY, UNKNOWN
from cataloom.site import CATALOG_SITE, CardLayout, Site

_SCORE = f"if(score_text IS NULL, 0D, {parse_finite_number('score_text')})"

# The reason a card is rejected, or null if it is valid.
_REJECT_REASON = f"""CASE
    WHEN link_text IS NOT NULL AND href IS NULL THEN 'missing_href'
    WHEN NOT has_rating THEN 'no_rating_block'
    WHEN {_SCORE} IS NULL THEN 'bad_score' END"""


def parse_list_pages(responses: DataFrame, site: Site = CATALOG_SITE) -> DataFrame:
    """Return one row per URL with its final ``status`` and ``cards`` (null if the page has no list)."""
    return parse_final_responses(responses, extractors.cards(site.cards))


def parse_plain_pages(pages: DataFrame, layout: CardLayout) -> DataFrame:
    """Replace ``html`` with parsed ``cards`` in any DataFrame of pages, without selecting final responses."""
    return read_markup(pages, [extractors.cards(layout)])


def extract_cards(list_pages: DataFrame, *keys: str) -> DataFrame:
    """Explode pages into one row per card, with the page's ``keys`` and the card's raw fields."""
    return list_pages.selectExpr(*keys, "inline(cards)")


def add_card_identity(cards: DataFrame, site: Site = CATALOG_SITE) -> DataFrame:
    """Add ``cover_url``, ``title``, the absolute ``detail_url`` and ``rank``."""
    with_identity = with_columns(
        cards,
        cover_url=f"if(img_src <> '', concat({quoted(site.cover_prefix)}, img_src), '')",
        title=f"coalesce(link_text, {quoted(UNKNOWN)})",
        detail_url=f"if(link_text IS NULL, '', {absolute_url('href', site.base_url)})",
        rank=parse_digits_or_zero(last_token("rank_text")),
    )
    return with_columns(with_identity, detail_url=remove_dot_segments("detail_url"))


def split_info_line(cards: DataFrame) -> DataFrame:
    """Add ``episodes``, ``air_date`` and provisional values for ``director`` and ``writers``.

    The info line has no labels, so fields are parsed by position and a missing field shifts the rest.
    """
    split = with_columns(
        cards,
        pieces="array_remove(split(replace(coalesce(info_text, ''), ' ', ''), '/'), '')",
    )
    return with_columns(
        split,
        episodes=parse_digits_or_zero(
            "left(get(pieces, 0), length(get(pieces, 0)) - 1)"
        ),
        air_date=f"coalesce(get(pieces, 1), {quoted(UNKNOWN)})",
        director=f"coalesce(get(pieces, 2), {quoted(UNKNOWN)})",
        writers="slice(pieces, 4, size(pieces))",
    ).drop("pieces")


def parse_rating(cards: DataFrame, site: Site = CATALOG_SITE) -> DataFrame:
    """Add ``score`` (null if its text is not numeric) and ``votes``."""
    vote_digits = f"replace(replace(btrim(votes_text, '()'), {quoted(site.votes_caption)}, ''), ',', '')"
    return with_columns(cards, score=_SCORE, votes=parse_digits_or_zero(vote_digits))


def card_rejects(cards: DataFrame) -> DataFrame:
    """Return the rejected cards with their ``reason``. A rejected card never causes its page to fail."""
    return with_columns(cards, reason=_REJECT_REASON).filter("reason IS NOT NULL")


def attach_list_pages(
    requested_pages: DataFrame, list_pages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join requested pages to stored list pages on URL. Multiple listings may share a URL."""
    # Spark underestimates the size of the requested pages from their listings and would otherwise broadcast them.
    return skew_join(requested_pages.hint("merge"), list_pages, "url", how)


def extract_page_records(pages: DataFrame, site: Site = CATALOG_SITE) -> DataFrame:
    """Extract the ten list-page fields of each valid card from pages already joined to their listings."""
    accepted = extract_cards(pages, *PAGE_KEY).filter(f"{_REJECT_REASON} IS NULL")
    return parse_rating(
        split_info_line(add_card_identity(accepted, site)), site
    ).selectExpr(*CARD_KEY, *LIST_COLUMNS)


def base_records(
    requested_pages: DataFrame, list_pages: DataFrame, site: Site = CATALOG_SITE
) -> DataFrame:
    """Build the base records for the requested pages, before enrichment from detail pages."""
    return extract_page_records(
        attach_list_pages(requested_pages, list_pages.filter("cards IS NOT NULL")), site
    )


def page_yield(requested_pages: DataFrame, list_pages: DataFrame) -> DataFrame:
    """Count the records of each requested page, with an ``outcome`` that explains pages without records."""
    counts = (
        list_pages.selectExpr(
            "url",
            f"{IS_USABLE} AS usable",
            "cards IS NOT NULL AS has_list",
            "inline_outer(cards)",
        )
        .groupBy("url", "usable", "has_list")
        .agg(
            *aliased_columns(n_cards="count(pos)", n_rejects=f"count({_REJECT_REASON})")
        )
    )
    return attach_list_pages(requested_pages, counts, "left").selectExpr(
        *PAGE_KEY,
        "coalesce(n_cards, 0) AS n_cards",
        "coalesce(n_rejects, 0) AS n_rejects",
        "coalesce(n_cards - n_rejects, 0) AS n_records",
        """CASE
            WHEN usable IS NULL THEN 'not_stored'
            WHEN NOT usable THEN 'failed'
            WHEN NOT has_list THEN 'no_list'
            WHEN n_cards = n_rejects THEN 'no_records'
            ELSE 'productive' END AS outcome""",
    )


def get_top_titles(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each listing's top titles by score, deduplicated by detail URL. Unlinked cards are never deduplicated."""
    order_by = ("-score", "page", "pos")
    cards = records.selectExpr(
        *CARD_KEY,
        "title",
        "detail_url",
        "score",
        "votes",
        "if(detail_url = '', struct(page, pos), NULL) AS unlinked",
    )
    # Spark pushes the rank filter down as a per-listing limit within each task, before the shuffle.
    rank_expr = "row_number() OVER (PARTITION BY listing_id ORDER BY score DESC, page, pos) AS place"
    return (
        first_per_key(cards, ["listing_id", "detail_url", "unlinked"], order_by)
        .selectExpr("listing_id", rank_expr, "title", "detail_url", "score", "votes")
        .filter(f"place <= {top_n}")
    )
