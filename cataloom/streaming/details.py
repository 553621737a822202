"""Build title details from detail and characters pages that arrive separately and in any order."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import with_columns
from cataloom.functions.urls import is_characters_url, is_detail_url, title_url
from cataloom.operators.details import enrich_cast, parse_title_attempts
from cataloom.operators.responses import IS_USABLE, keep_final_attempts
from cataloom.site import CATALOG_SITE, Site
from cataloom.sources.keyed_table import KeyedTable
from cataloom.streaming.runner import run_available_now
from cataloom.workspace import materialize_with_metrics


def follow_title_details(
    responses: DataFrame, output: str, site: Site = CATALOG_SITE
) -> DataFrame:
    """Maintain one current row per usable detail page in ``details`` under ``output``, and return those rows.

    A stream-stream join cannot retract a row after a later fetch fails. Instead, ``pages`` stores
    each URL's latest parsed response, however late the matching page arrives, and each batch
    recomputes the join for the affected titles only.
    """
    spark = responses.sparkSession
    is_detail = is_detail_url("url", site)
    attempts = parse_title_attempts(
        responses.filter(f"{is_detail} OR {is_characters_url('url', site)}"), site
    )
    attempts = with_columns(attempts, title_url=title_url("url", site))
    pages_table = KeyedTable(
        spark, f"{output}/pages", attempts.schema, ["url"], found_by=["title_url"]
    )

    def join_pages(latest_df: DataFrame) -> DataFrame:
        # A URL-only row is a tombstone for a title whose detail page failed.
        tombstones = latest_df.filter(f"{is_detail} AND NOT ({IS_USABLE})").select(
            "url"
        )
        return enrich_cast(latest_df.filter(is_detail), latest_df, site).unionByName(
            tombstones, allowMissingColumns=True
        )

    details_table = KeyedTable(
        spark, f"{output}/details", join_pages(pages_table.read()).schema, ["url"]
    )

    def save_batch(batch_df: DataFrame, batch_id: int) -> None:
        title_count_expr = f"count_if({is_detail})"
        affected_df, metrics = materialize_with_metrics(
            keep_final_attempts(batch_df), "arrived-pages", n_titles=title_count_expr
        )
        if pages_table.last_batch_id() >= 0:
            affected_df = keep_final_attempts(
                affected_df.unionByName(
                    pages_table.find(affected_df, n_wanted=metrics["n_titles"])
                )
            )
            affected_df, metrics = materialize_with_metrics(
                affected_df, "touched-pages", n_titles=title_count_expr
            )
        pages_table.upsert(affected_df, batch_id, metrics["n_rows"])
        details_table.upsert(join_pages(affected_df), batch_id, metrics["n_titles"])

    run_available_now(attempts, output, save_batch)
    return details_table.read().filter("cast_ok IS NOT NULL")
