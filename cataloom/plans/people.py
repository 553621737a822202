"""Queries on the people in the dataset and their collaboration graphs."""

from pyspark.sql import DataFrame, SparkSession

from cataloom.operators import identities, networks, overlap, rankings
from cataloom.plans.title_pages import person_credits
from cataloom.plans.titles import CURRENT_CATALOG_SQL, get_current_titles

_CREDITS_CTE = f"""titles AS MATERIALIZED ({CURRENT_CATALOG_SQL}),
credits AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT detail_url, 'director' AS role, unnest(string_split(director, '、')) AS name FROM titles
        UNION ALL SELECT detail_url, 'writer', unnest(writers) FROM titles
        UNION ALL SELECT detail_url, 'actor', unnest(voice_actors) FROM titles)
    WHERE name NOT IN ('', '未知')),
roles AS MATERIALIZED (
    SELECT detail_url, name AS actor, count(*) OVER (PARTITION BY name) AS n_titles,
        count(*) OVER (PARTITION BY detail_url) AS cast_size
    FROM credits WHERE role = 'actor')"""

PEOPLE_SUMMARY_SQL = f"""
WITH {_CREDITS_CTE}
SELECT role, name, count(*) AS n_titles, count(*) FILTER (score > 0) AS n_rated,
    avg(score) FILTER (score > 0) AS mean_score,
    first(detail_url ORDER BY score DESC, detail_url) FILTER (score > 0) AS best_url
FROM credits JOIN titles USING (detail_url) GROUP BY ALL"""


def people_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the title count, mean score and top-rated title for each director, writer and voice actor."""
    return rankings.summarize_people(
        get_current_titles(
            spark, tables, "director", "writers", "voice_actors", "score"
        )
    )


COSTAR_PAIRS_SQL = f"""
WITH {_CREDITS_CTE}
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*) AS n_shared, a.n_titles AS n_titles_a, b.n_titles AS n_titles_b,
    count(*) * (SELECT count(DISTINCT detail_url) FROM roles) / (a.n_titles * b.n_titles) AS lift
FROM roles a JOIN roles b USING (detail_url) WHERE a.actor < b.actor
GROUP BY a.actor, b.actor, a.n_titles, b.n_titles HAVING n_shared >= 3"""


def costar_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of voice actors who are frequently cast together."""
    return overlap.find_costar_pairs(get_current_titles(spark, tables, "voice_actors"))


RELATED_TITLES_SQL = f"""
WITH {_CREDITS_CTE}
SELECT a.detail_url AS url_a, b.detail_url AS url_b, count(*) AS n_shared,
    count(*) / (a.cast_size + b.cast_size - count(*)) AS overlap
FROM roles a JOIN roles b USING (actor) WHERE a.detail_url < b.detail_url
GROUP BY url_a, url_b, a.cast_size, b.cast_size HAVING n_shared >= 3 AND overlap >= 0.5"""


def related_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely sequels and spin-offs by the Jaccard similarity of their casts."""
    return overlap.find_related_titles(
        get_current_titles(spark, tables, "voice_actors")
    )


def staff_circles(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster titles into connected components linked by shared directors and writers."""
    return networks.cluster_titles_by_staff(
        get_current_titles(spark, tables, "director", "writers")
    )


def actor_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each voice actor's PageRank in the graph of shared titles."""
    return networks.compute_actor_pagerank(
        get_current_titles(spark, tables, "voice_actors")
    )


def actor_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each voice actor's shortest-path distance to the most-credited actor via shared titles."""
    return networks.compute_actor_distance(
        get_current_titles(spark, tables, "voice_actors")
    )


def resolve_people(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve plain-text names to people, merging spelling variants and disambiguating shared names."""
    titles = get_current_titles(spark, tables, "director", "writers", "voice_actors")
    return identities.resolve_people(titles, person_credits(spark, tables))
