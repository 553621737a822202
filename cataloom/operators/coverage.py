"""Catalog coverage reports: missing data, its causes and the accuracy of fallback values."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import comma_join, aliased_columns, quoted
from cataloom.functions.urls import characters_url
from cataloom.operators.catalog import attach_details
from cataloom.operators.progress import done_pages
from cataloom.operators.responses import RETRIED_STATUSES, IS_USABLE
from cataloom.record import PAGE_KEY, UNKNOWN
from cataloom.site import CATALOG_SITE, Site


def compute_enrichment_coverage(
    listings: DataFrame, base: DataFrame, details: DataFrame
) -> DataFrame:
    """Count, per listing, the records missing a detail URL, detail page or cast, and those with infobox staff."""
    count_exprs = {
        "n_records": "count(*)",
        "n_no_url": "count_if(detail_url = '')",
        "n_no_detail": "count_if(detail_url <> '' AND details.cast_ok IS NULL)",
        "n_no_cast": "count_if(NOT details.cast_ok)",
        "n_complete": "count_if(details.cast_ok)",
        "n_infobox_director": "count_if(details.has_director)",
        "n_infobox_writers": "count_if(details.has_writers)",
    }
    detail_flags = details.selectExpr(
        "url",
        "cast_ok",
        "director IS NOT NULL AS has_director",
        "writers IS NOT NULL AS has_writers",
    )
    coverage = (
        attach_details(base, detail_flags)
        .groupBy("listing_id")
        .agg(*aliased_columns(**count_exprs))
    )
    return (
        listings.select("listing_id")
        .join(coverage, "listing_id", "left")
        .fillna(0, list(count_exprs))
    )


def compute_list_staff_accuracy(base: DataFrame, staff: DataFrame) -> DataFrame:
    """Compare staff inferred from list pages with the infobox, counting outcomes per listing and field."""

    def build_verdict_expr(field: str, is_missing: str, without_spaces: str) -> str:
        return f"""CASE
            WHEN details.{field} IS NULL THEN 'unchecked'
            WHEN {is_missing} THEN 'no_guess'
            WHEN {field} = details.{field} THEN 'same'
            WHEN {field} = {without_spaces} THEN 'spaces_only'
            ELSE 'different' END"""

    director = build_verdict_expr(
        "director",
        f"director = {quoted(UNKNOWN)}",
        "replace(details.director, ' ', '')",
    )
    writers = build_verdict_expr(
        "writers",
        "size(writers) = 0",
        "transform(details.writers, name -> replace(name, ' ', ''))",
    )
    return (
        attach_details(base, staff.select("url", "director", "writers"))
        .selectExpr(
            "listing_id",
            f"stack(2, 'director', {director}, 'writers', {writers}) AS (field, verdict)",
        )
        .groupBy("listing_id", "field", "verdict")
        .agg(*aliased_columns(n_records="count(*)"))
    )


def build_refetch_queue(
    target_pages: DataFrame,
    base: DataFrame,
    final_responses: DataFrame,
    site: Site = CATALOG_SITE,
) -> DataFrame:
    """Return the required list, detail and characters URLs that have no usable response.

    ``final_responses`` holds each stored URL's final status. Required URLs are aggregated before the join
    to avoid skew, so a title pinned to every page contributes only one row to each join.
    """
    statuses = final_responses.selectExpr("url", "status", "true AS stored")

    def with_status(required_urls: DataFrame) -> DataFrame:
        return (
            required_urls.groupBy("kind", "url")
            .agg(*aliased_columns(n_waiting="sum(n_waiting)"))
            .join(statuses, "url", "left")
        )

    list_urls = with_status(
        target_pages.selectExpr("'list' AS kind", "url", "1 AS n_waiting")
    )
    detail_urls = with_status(
        base.filter("detail_url <> ''").selectExpr(
            "'detail' AS kind", "detail_url AS url", "1 AS n_waiting"
        )
    )
    cast_urls = with_status(
        detail_urls.filter(IS_USABLE).selectExpr(
            "'characters' AS kind", f"{characters_url('url', site)} AS url", "n_waiting"
        )
    )
    return (
        list_urls.unionByName(detail_urls)
        .unionByName(cast_urls)
        .filter(f"NOT ({IS_USABLE})")
        .selectExpr(
            "kind",
            "url",
            "n_waiting",
            "stored IS NOT NULL AS stored",
            "status AS last_status",
            f"coalesce(status IN ({comma_join(RETRIED_STATUSES)}), true) AS retryable",
        )
    )


def find_missed_titles(
    base: DataFrame, progress: DataFrame, saved_records: DataFrame
) -> DataFrame:
    """Return titles that were never saved for a listing and now appear only on its completed pages."""
    key_columns = ["listing_id", "detail_url"]
    return (
        base.filter("detail_url <> ''")
        .join(
            done_pages(progress).selectExpr("*", "true AS done"), list(PAGE_KEY), "left"
        )
        .groupBy(*key_columns)
        .agg(
            *aliased_columns(
                first_card="min(struct(page, pos, rank, title))",
                n_pending="count_if(done IS NULL)",
            )
        )
        .filter("n_pending = 0")
        .join(saved_records.select(*key_columns).distinct(), key_columns, "left_anti")
        .selectExpr(*key_columns, "first_card.*")
    )
