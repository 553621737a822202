"""Fetcher and site health metrics: retries, outages, markup drift and content changes."""

from pyspark.sql import DataFrame

from cataloom.functions import extractors
from cataloom.functions.sql import comma_join, aliased_columns, quoted
from cataloom.functions.urls import page_kind
from cataloom.operators.markup import read_markup
from cataloom.operators.ordering import last_before, scan_ordered
from cataloom.operators.responses import (
    ATTEMPT_KEY,
    FETCH_ORDER,
    MAX_ATTEMPTS,
    RETRIED_STATUSES,
    filter_usable_responses,
)
from cataloom.site import CATALOG_SITE, Site


def summarize_retry_outcomes(
    responses: DataFrame, site: Site = CATALOG_SITE
) -> DataFrame:
    """Count requests, attempts and URLs by day, page kind and final outcome."""
    outcome = f"""CASE
        WHEN status = 200 THEN if(attempt > 1, 'recovered', 'ok')
        WHEN status NOT IN ({comma_join(RETRIED_STATUSES)}) THEN 'refused'
        ELSE if(attempt >= {MAX_ATTEMPTS}, 'exhausted', 'abandoned') END"""
    requests = (
        responses.drop("html")
        .distinct()
        .groupBy("request_id", "url")
        .agg(
            *aliased_columns(
                n_attempts="count(*)",
                status="max_by(status, attempt)",
                fetched_at="max_by(fetched_at, attempt)",
                attempt="max(attempt)",
            )
        )
    )
    return requests.groupBy(
        *aliased_columns(
            fetch_date="date(fetched_at)", kind=page_kind("url", site), outcome=outcome
        )
    ).agg(
        *aliased_columns(
            n_requests="count(*)",
            n_attempts="sum(n_attempts)",
            n_urls="count(DISTINCT url)",
        )
    )


def summarize_fetch_health(
    responses: DataFrame, site: Site = CATALOG_SITE
) -> DataFrame:
    """Count attempts by status per hourly window and page kind. Supports batch and streaming input."""
    window_start = (
        "timestampadd(HOUR, hour(fetched_at), CAST(date(fetched_at) AS TIMESTAMP_NTZ))"
    )
    return (
        responses.selectExpr(
            *ATTEMPT_KEY,
            f"{window_start} AS window_start",
            f"{page_kind('url', site)} AS kind",
            "status",
        )
        .distinct()
        .groupBy("window_start", "kind")
        .agg(
            *aliased_columns(
                n_attempts="count(*)",
                n_ok="count_if(status = 200)",
                n_throttled="count_if(status = 429)",
                n_server_error="count_if(status BETWEEN 500 AND 599)",
                n_no_answer="count_if(status IS NULL)",
            )
        )
        .selectExpr(
            "*",
            "n_attempts - n_ok - n_throttled - n_server_error - n_no_answer AS n_other",
        )
    )


def summarize_markup_health(
    responses: DataFrame, site: Site = CATALOG_SITE
) -> DataFrame:
    """Count, per day and selector, the successful responses missing an element required for extraction."""
    required_selectors = [
        ("list", site.cards.container[0]),
        ("detail", site.header),
        ("detail", site.infobox),
    ]
    presence_extractors = [
        extractors.presence_extractor(f"found_{index}", selector, f"kind = '{kind}'")
        for index, (kind, selector) in enumerate(required_selectors)
    ]
    checks = comma_join(
        f"{quoted(str(selector))}, kind = '{kind}', {extractor.column}"
        for extractor, (kind, selector) in zip(presence_extractors, required_selectors)
    )
    pages = (
        filter_usable_responses(responses)
        .selectExpr(
            *ATTEMPT_KEY,
            "date(fetched_at) AS fetch_date",
            f"{page_kind('url', site)} AS kind",
            "html",
        )
        .filter("kind IN ('list', 'detail')")
    )
    return (
        read_markup(pages, presence_extractors)
        .distinct()
        .selectExpr(
            "fetch_date",
            f"stack({len(presence_extractors)}, {checks}) AS (selector, checked, found)",
        )
        .filter("checked")
        .groupBy("fetch_date", "selector")
        .agg(
            *aliased_columns(
                n_pages="count(*)", n_lacking="count_if(found IS NOT TRUE)"
            )
        )
        .selectExpr("*", "n_lacking / n_pages AS lacking_share")
    )


def count_page_versions(responses: DataFrame) -> DataFrame:
    """Count content versions and changes for each URL fetched successfully more than once.

    Bodies are compared by SHA-256 digest, computed during the scan to avoid shuffling the HTML.
    """
    fetches = filter_usable_responses(responses).selectExpr(
        "url", *FETCH_ORDER, "unhex(sha2(coalesce(html, ''), 256)) AS version"
    )
    versions = (
        scan_ordered(
            fetches.distinct(), ["url"], FETCH_ORDER, previous=last_before("version")
        )
        .selectExpr(
            "url",
            "version",
            "fetched_at",
            "if(version <> previous, fetched_at, NULL) AS changed_at",
        )
        .groupBy("url")
        .agg(
            *aliased_columns(
                n_fetches="count(*)",
                n_versions="count(DISTINCT version)",
                n_changes="count(changed_at)",
                first_fetched_at="min(fetched_at)",
                last_changed_at="max(changed_at)",
            )
        )
    )
    return versions.filter("n_fetches >= 2")
