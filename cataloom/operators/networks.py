"""Graph algorithms over shared staff and casts.

Titles and people are modeled as a bipartite graph, so a cast is never expanded into actor pairs. A
person may have any number of titles, but a window partitioned by title holds only that record's names.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import aliased_columns
from cataloom.operators.components import connected_components
from cataloom.operators.overlap import get_casts
from cataloom.operators.rankings import NAMES_BY_ROLE
from cataloom.operators.skew import skew_join
from cataloom.sources.tables import save_table
from cataloom.workspace import materialize, scratch_path

# Iterations between checkpoints. Checkpointing keeps query plans short and limits the work lost on failure.
_CHECKPOINT_INTERVAL = 5


def cluster_titles_by_staff(titles: DataFrame) -> DataFrame:
    """Cluster titles transitively connected by shared directors and writers. ``circle`` is the cluster's minimum URL."""
    staff_expr = f"array_union({NAMES_BY_ROLE['director']}, {NAMES_BY_ROLE['writer']})"
    nodes = materialize(
        titles.selectExpr(
            "monotonically_increasing_id() AS node",
            "detail_url",
            f"{staff_expr} AS staff",
        ),
        "staff",
    )
    # Linking each title to one anchor title per person gives the same components as linking all pairs.
    credits = nodes.selectExpr("node AS a", "explode(staff) AS name")
    anchors = credits.groupBy("name").agg(*aliased_columns(b="min(a)"))
    components = connected_components(
        skew_join(credits, anchors, "name").filter("a <> b")
    )

    anchor_counts = anchors.groupBy(*aliased_columns(node="b")).agg(
        *aliased_columns(n_people="count(*)")
    )
    members = (
        nodes.join(components, "node", "left")
        .join(anchor_counts, "node", "left")
        .selectExpr(
            "detail_url",
            "coalesce(component, node) AS component",
            "coalesce(n_people, 0) AS n_people",
        )
    )
    members = materialize(members, "circle-members")
    clusters = members.groupBy("component").agg(
        *aliased_columns(
            circle="min(detail_url)", n_titles="count(*)", n_people="sum(n_people)"
        )
    )
    return skew_join(members.drop("n_people"), clusters, "component").drop("component")


def compute_actor_pagerank(
    titles: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for actors, propagating rank from each actor to their titles and then to those titles' casts."""
    edges = materialize(_build_cast_actor_edges(titles), "roles")
    actors = materialize(
        edges.groupBy("actor").agg(*aliased_columns(n_titles="count(*)")), "actors"
    )
    uniform_rank = 1 / max(actors.count(), 1)
    actors = actors.withColumn("influence", F.lit(uniform_rank))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            actors = materialize(actors, "influence")
        actors = (
            skew_join(edges, actors, "actor")
            .selectExpr(
                "actor",
                "avg(influence / n_titles) OVER (PARTITION BY title_id) AS received",
            )
            .groupBy("actor")
            .agg(
                *aliased_columns(
                    n_titles="count(*)",
                    influence=f"{(1 - damping) * uniform_rank}D + {damping}D * sum(received)",
                )
            )
        )
    return actors


def compute_actor_distance(titles: DataFrame) -> DataFrame:
    """Compute each actor's distance, via shared casts, from the ``hub``: the actor who appears in the most casts.

    Runs a breadth-first search. The edges are materialized once, and each level joins them only to its frontier.
    A hop goes back at most one level, so only the last two levels need excluding. Levels are partitions of one table.
    """
    spark = titles.sparkSession
    edges = materialize(_build_cast_actor_edges(titles), "roles")
    hub_row = edges.groupBy("actor").count().orderBy(F.desc("count"), "actor").first()
    hub = F.lit(hub_row and hub_row.actor).cast("string")
    levels_path = scratch_path(spark, "levels")
    discovered = edges.filter(F.col("actor") == hub).select("actor").distinct()
    prev_frontier = edges.select("actor").limit(0)
    for distance in count():
        frontier = save_table(discovered, f"{levels_path}/distance={distance}")
        if frontier.isEmpty():
            break
        casts = materialize(
            edges.join(frontier, "actor", "left_semi").select("title_id").distinct(),
            "casts",
        )
        neighbors = (
            edges.join(casts, "title_id", "left_semi").select("actor").distinct()
        )
        discovered = neighbors.join(frontier.union(prev_frontier), "actor", "left_anti")
        prev_frontier = frontier
    distances = spark.read.schema("actor string, distance int").parquet(levels_path)
    actors = edges.select("actor").distinct()
    return actors.join(distances, "actor", "left").select(
        "actor", hub.alias("hub"), "distance"
    )


def _build_cast_actor_edges(titles: DataFrame) -> DataFrame:
    """Return one row per cast and actor. The generated IDs are stable only after materialization."""
    casts = get_casts(titles).selectExpr(
        "monotonically_increasing_id() AS title_id", "actors"
    )
    return casts.selectExpr("title_id", "explode(actors) AS actor")
