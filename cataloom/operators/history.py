"""Track rating and rank changes across crawls. A crawl is the set of lines for one listing in one file."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import aliased_columns
from cataloom.operators.ordering import (
    last_before,
    next_value,
    row_number,
    scan_ordered,
)
from cataloom.operators.records import LINE_KEY, read_jsonl
from cataloom.operators.skew import last_per_key, skew_join
from cataloom.operators.titles import get_title_records
from cataloom.workspace import materialize

CRAWL_KEY = ("listing_id", "file_path")


def build_rating_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each title's score and votes, with one numbered version per change."""
    rated_records = get_title_records(lines, ["score", "votes"]).filter(
        "score > 0 AND votes > 0"
    )
    observations = last_per_key(
        rated_records.selectExpr(
            "detail_url", "appended_at", *LINE_KEY, "struct(score, votes) AS rating"
        ),
        ["detail_url", "appended_at"],
        LINE_KEY,
    ).drop(*LINE_KEY)
    window_keys = ["detail_url"], ["appended_at"]
    changes = scan_ordered(
        observations, *window_keys, previous=last_before("rating")
    ).filter("NOT rating <=> previous")
    versions = scan_ordered(
        changes.drop("previous"),
        *window_keys,
        version=row_number(),
        valid_to=next_value("appended_at")
    )
    return versions.selectExpr(
        "detail_url", "version", "rating.*", "appended_at AS valid_from", "valid_to"
    )


def find_rank_gaps(lines: DataFrame) -> DataFrame:
    """Return the ranges of missing ranks in each crawl, up to its maximum rank."""
    ranks = (
        read_jsonl(lines, ["rank"])
        .filter("rank > 0")
        .select(*CRAWL_KEY, "rank")
        .distinct()
    )
    return (
        scan_ordered(ranks, CRAWL_KEY, ["rank"], previous=last_before("rank"))
        .selectExpr(
            *CRAWL_KEY, "coalesce(previous, 0) + 1 AS from_rank", "rank - 1 AS to_rank"
        )
        .filter("from_rank <= to_rank")
        .selectExpr("*", "to_rank - from_rank + 1 AS n_missing")
    )


def compute_rank_changes(lines: DataFrame) -> DataFrame:
    """Compute and classify each title's rank change between each listing's two latest crawls."""
    ranked_records = materialize(
        get_title_records(lines, ["rank"]).filter("rank > 0").drop("file_pos"), "ranks"
    )
    # Spark pushes the ``age`` filter down as a per-listing window group limit within each task.
    latest_crawls = (
        ranked_records.groupBy(*CRAWL_KEY)
        .agg(*aliased_columns(ended_at="max(appended_at)"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY listing_id ORDER BY ended_at DESC, file_path DESC) AS age",
        )
        .filter("age <= 2")
        .selectExpr(
            *CRAWL_KEY, "age", "count(*) OVER (PARTITION BY listing_id) AS n_crawls"
        )
        .filter("n_crawls = 2")
    )
    return (
        skew_join(ranked_records, latest_crawls, CRAWL_KEY, "inner")
        .groupBy("listing_id", "detail_url")
        .agg(
            *aliased_columns(
                old_rank="min(rank) FILTER (WHERE age = 2)",
                new_rank="min(rank) FILTER (WHERE age = 1)",
            )
        )
        .selectExpr(
            "*",
            "old_rank - new_rank AS places_gained",
            """CASE
                WHEN old_rank IS NULL THEN 'entered'
                WHEN new_rank IS NULL THEN 'unseen'
                WHEN new_rank < old_rank THEN 'up'
                WHEN new_rank > old_rank THEN 'down'
                ELSE 'same' END AS movement""",
        )
    )
