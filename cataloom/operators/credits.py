"""Extract credits keyed by person id from the links on title pages."""

from pyspark.sql import DataFrame

from cataloom.functions import extractors
from cataloom.functions.sql import aliased_columns, with_columns
from cataloom.functions.urls import (
    is_characters_url,
    is_detail_url,
    person_id,
    title_url,
)
from cataloom.operators.details import link_role, filter_person_links
from cataloom.operators.responses import keep_final_attempts, parse_attempts
from cataloom.operators.skew import skew_join
from cataloom.site import CATALOG_SITE, Site
from cataloom.workspace import materialize


def extract_person_credits(
    responses: DataFrame, site: Site = CATALOG_SITE
) -> DataFrame:
    """Return one row per title, role and linked person, including all staff roles and dubs."""
    is_cast_page = is_characters_url("url", site)
    cast_expr = f"transform(links, link -> struct({link_role('link.sibling_labels', site)} AS role, link.href, link.text))"
    staff_expr = """flatten(transform(infobox, entry ->
        transform(entry.people, link -> struct(entry.label AS role, link.href, link.text))))"""
    attempts = parse_attempts(
        responses.filter(f"{is_cast_page} OR {is_detail_url('url', site)}"),
        [extractors.infobox(site), extractors.person_links_extractor(site)],
    )
    mentions = with_columns(
        filter_person_links(attempts, site),
        mentions=f"if({is_cast_page}, {cast_expr}, {staff_expr})",
    )
    return (
        keep_final_attempts(mentions.drop("infobox", "links"))
        .selectExpr(f"{title_url('url', site)} AS title_url", "inline(mentions)")
        .selectExpr(
            "title_url", "role", f"{person_id('href', site)} AS person_id", "text"
        )
        .filter("person_id <> '' AND text <> ''")
        .groupBy("title_url", "role", "person_id")
        .agg(*aliased_columns(name="min(text)", n_mentions="count(*)"))
    )


def build_person_directory(credits: DataFrame) -> DataFrame:
    """Return each person's canonical name, spelling variants and the number of other people with that name.

    Credits are pre-aggregated by title and then by spelling, so people with many credits do not cause skew.
    """
    spellings = (
        credits.groupBy("person_id", "title_url")
        .agg(*aliased_columns(names="sort_array(collect_list(name))"))
        .selectExpr("person_id", "posexplode(names) AS (nth_in_title, name)")
        .groupBy("person_id", "name")
        .agg(
            *aliased_columns(
                n_credits="count(*)", n_titles="count_if(nth_in_title = 0)"
            )
        )
    )
    people = spellings.groupBy("person_id").agg(
        *aliased_columns(
            spellings="sort_array(collect_list(name))",
            name="min_by(name, struct(-n_credits, name))",
            n_titles="sum(n_titles)",
        )
    )
    people = materialize(people, "people")
    duplicate_names = (
        people.groupBy("name")
        .agg(*aliased_columns(n_namesakes="count(*) - 1"))
        .filter("n_namesakes > 0")
    )
    return skew_join(people, duplicate_names, "name").selectExpr(
        "person_id",
        "name",
        "spellings",
        "n_titles",
        "coalesce(n_namesakes, 0) AS n_namesakes",
    )
