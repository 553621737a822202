"""Rankings and summaries over the title table."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import comma_join, aliased_columns, quoted, with_columns
from cataloom.functions.text import filter_known_names, fill_unknown
from cataloom.operators.ordering import (
    group_total,
    flag_median_rows,
    scan_ordered,
    sum_before,
)
from cataloom.operators.skew import skew_join
from cataloom.operators.titles import parse_air_dates
from cataloom.record import NAME_SEPARATOR
from cataloom.workspace import materialize

IS_RATED = "score > 0 AND votes > 0"

# SQL expressions for a title's distinct known names in each role.
NAMES_BY_ROLE = {
    "director": f"array_distinct({filter_known_names(f'split(director, {quoted(NAME_SEPARATOR)})')})",
    "writer": f"array_distinct({filter_known_names('writers')})",
    "actor": f"array_distinct({filter_known_names('voice_actors')})",
}


def rank_catalog(titles: DataFrame) -> DataFrame:
    """Rank the rated titles by score and then votes, overall and within their media type.

    Only distinct ratings are ranked, which avoids skew from many ties or a dominant media type.
    """
    rating_keys = ["media_type", "score", "votes"]
    rated = titles.filter(IS_RATED).selectExpr(
        "detail_url",
        "title",
        f"{fill_unknown('media_type')} AS media_type",
        "score",
        "votes",
    )
    rated = materialize(rated, "rated-titles")
    # Media types are never empty, so the empty string can serve as the key for the overall ranking.
    counts = (
        rated.selectExpr(
            "explode(array('', media_type)) AS media_type", "score", "votes"
        )
        .groupBy(*rating_keys)
        .agg(*aliased_columns(n="count(*)", score_down="-score", votes_down="-votes"))
    )
    ranks = scan_ordered(
        counts,
        ["media_type"],
        ["score_down", "votes_down"],
        n_better=sum_before("n"),
        n_rated=group_total("n"),
    )
    overall_ranks = ranks.filter("media_type = ''").selectExpr(
        "score", "votes", "n_better + 1 AS overall_rank", "n_rated"
    )
    type_ranks = ranks.filter("media_type <> ''").selectExpr(
        *rating_keys, "n_better + 1 AS type_rank"
    )
    return skew_join(
        rated, skew_join(type_ranks, overall_ranks, ["score", "votes"]), rating_keys
    ).selectExpr(
        *rated.columns,
        "overall_rank",
        "type_rank",
        "overall_rank / n_rated AS top_share",
    )


def summarize_by_year_and_type(titles: DataFrame) -> DataFrame:
    """Aggregate title counts and ratings by first air year and media type, with subtotals and exact median episodes."""
    group_keys = ["level", "air_year", "media_type"]
    measures = {
        "n_titles": "1",
        "n_rated": f"if({IS_RATED}, 1, 0)",
        "total_votes": f"if({IS_RATED}, votes, 0)",
    }
    measures["total_score"] = f"if({IS_RATED}, score, 0)"
    rollup_sums = aliased_columns(**{name: f"sum({name})" for name in measures})
    base_totals = (
        parse_air_dates(titles)
        .groupBy(
            *aliased_columns(
                air_year=fill_unknown("string(air_year)"),
                media_type=fill_unknown("media_type"),
            ),
            "episodes",
        )
        .agg(
            *aliased_columns(
                **{name: f"sum({value})" for name, value in measures.items()}
            )
        )
    )
    grouping_sets = """stack(4, 'cell', air_year, media_type, 'year', air_year, 'all', 'type', 'all', media_type,
        'total', 'all', 'all') AS (level, air_year, media_type)"""
    histogram = (
        base_totals.selectExpr(
            grouping_sets, "greatest(episodes, 0) AS episodes", *measures
        )
        .groupBy(*group_keys, "episodes")
        .agg(*rollup_sums)
    )
    histogram = with_columns(histogram, n_counted="if(episodes > 0, n_titles, 0)")
    return (
        flag_median_rows(histogram, group_keys, "episodes", "n_counted")
        .groupBy(*group_keys)
        .agg(
            *rollup_sums,
            *aliased_columns(median_episodes="avg(episodes) FILTER (WHERE is_middle)"),
        )
        .selectExpr(
            *group_keys,
            "n_titles",
            "n_rated",
            "total_votes",
            "try_divide(total_score, n_rated) AS mean_score",
            "median_episodes",
        )
    )


def explode_credits(titles: DataFrame, *columns: str) -> DataFrame:
    """Return one row per title, ``role`` and distinct known ``name``, keeping the given title ``columns``."""
    role_entries = comma_join(
        f"'{role}', {names}" for role, names in NAMES_BY_ROLE.items()
    )
    by_role = titles.selectExpr(
        *columns, f"explode(map({role_entries})) AS (role, names)"
    )
    return by_role.selectExpr(*columns, "role", "explode(names) AS name")


def summarize_people(titles: DataFrame) -> DataFrame:
    """Compute the title counts, mean score and top-scoring title for each director, writer and voice actor."""
    return (
        explode_credits(
            with_columns(titles, score="if(score > 0, score, NULL)"),
            "detail_url",
            "score",
        )
        .groupBy("role", "name")
        .agg(
            *aliased_columns(
                n_titles="count(*)",
                n_rated="count(score)",
                mean_score="avg(score)",
                best_url="min_by(detail_url, struct(-score, detail_url)) FILTER (WHERE score IS NOT NULL)",
            )
        )
    )
