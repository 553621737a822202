"""Queries on list pages and their cards."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.operators import cards, progress
from cataloom.operators.responses import attach_markup
from cataloom.plans.fetching import USABLE_RESPONSES_SQL, read_responses
from cataloom.plans.progress import PENDING_PAGES_SQL, page_frontier, pending_pages
from cataloom.site import NAVIGATION_CARDS
from cataloom.sources.tables import read_with_min_parallelism


def list_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the final status and parsed cards for each URL."""
    return cards.parse_list_pages(read_responses(spark, tables))


def extract_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the raw fields of every card on the stored list pages."""
    return cards.extract_cards(list_pages(spark, tables), "url")


def extract_nav_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Extract cards from other sites' pages using the navigation list selectors."""
    pages = cards.parse_plain_pages(
        read_with_min_parallelism(spark, tables, "pages", "page_id").drop("url"),
        NAVIGATION_CARDS,
    )
    return cards.extract_cards(pages, "page_id").select(
        "page_id", "pos", "link_text", "href"
    )


def card_identity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each card's cover URL, title, absolute detail URL and rank."""
    identity_df = cards.add_card_identity(extract_cards(spark, tables))
    return identity_df.select("url", "pos", "cover_url", "title", "detail_url", "rank")


def split_info_line(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each card's info line into episode count, air date and provisional staff credits."""
    parsed = cards.split_info_line(extract_cards(spark, tables))
    return parsed.select("url", "pos", "episodes", "air_date", "director", "writers")


def parse_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the score and vote count of each card that has a rating block."""
    return cards.parse_rating(extract_cards(spark, tables).filter("has_rating")).select(
        "url", "pos", "score", "votes"
    )


def card_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Return rejected cards with their rejection reasons."""
    return cards.card_rejects(extract_cards(spark, tables)).select(
        "url", "pos", "reason"
    )


ATTACH_LIST_PAGES_SQL = (
    f"FROM ({PENDING_PAGES_SQL}) JOIN ({USABLE_RESPONSES_SQL}) USING (url)"
)


def attach_list_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored HTML of every pending page that has a usable response."""
    pages_with_html = attach_markup(
        pending_pages(spark, tables), read_responses(spark, tables)
    )
    return pages_with_html.select("listing_id", "page", "url", "fetched_at", "html")


def base_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten list-page fields of every accepted card across all listings."""
    return cards.base_records(page_frontier(spark, tables), list_pages(spark, tables))


def productive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return pending pages with at least one record, which the next ingest will mark as completed."""
    return progress.get_pages_with_records(
        cards.base_records(pending_pages(spark, tables), list_pages(spark, tables))
    )


def page_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Count records per frontier page, with a reason for pages that produce none."""
    return cards.page_yield(page_frontier(spark, tables), list_pages(spark, tables))


def top_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten highest-scoring titles per listing, with their vote counts."""
    return cards.get_top_titles(base_records(spark, tables))
