"""Test graph and overlap queries against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pytest

from cataloom.operators import networks, overlap
from cataloom.operators.components import connected_components
from cataloom.plans import people
from tests.support.frames import assert_rows, settings
from tests.support.plain_dataset import filter_known_names, titles


def casts(tables: str) -> list[set[str]]:
    return [
        cast
        for title in titles(tables).values()
        if (cast := filter_known_names(title["voice_actors"]))
    ]


def make_titles_df(spark, casts_by_url: dict):
    rows = [(url, list(cast)) for url, cast in casts_by_url.items()]
    return spark.createDataFrame(rows, "detail_url string, voice_actors array<string>")


def test_staff_clusters_match_reference(spark, tables):
    clusters = []
    for url, title in titles(tables).items():
        urls, names = {url}, filter_known_names(
            (title["director"] or "").split("、")
        ) | filter_known_names(title["writers"])
        for linked in [cluster for cluster in clusters if cluster[1] & names]:
            clusters.remove(linked)
            urls, names = urls | linked[0], names | linked[1]
        clusters.append((urls, names))
    expected = [
        (url, min(urls), len(urls), len(names))
        for urls, names in clusters
        for url in urls
    ]
    assert_rows(people.staff_circles(spark, tables), expected)


def test_actor_pagerank_matches_reference(spark, tables):
    n_titles = Counter(actor for cast in casts(tables) for actor in cast)
    ranks = dict.fromkeys(n_titles, 1 / len(n_titles))
    for _ in range(20):
        contribs = Counter()
        for cast in casts(tables):
            contribs.update(
                dict.fromkeys(
                    cast,
                    sum(ranks[actor] / n_titles[actor] for actor in cast) / len(cast),
                )
            )
        ranks = {
            actor: 0.15 / len(n_titles) + 0.85 * contribs[actor] for actor in n_titles
        }
    rows = people.actor_influence(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(n_titles.items())
    assert {row.actor: row.influence for row in rows} == pytest.approx(ranks, rel=1e-10)


def test_actor_distance_matches_reference(spark, tables):
    n_titles = Counter(actor for cast in casts(tables) for actor in cast)
    hub = max(sorted(n_titles), key=n_titles.get)
    distances, frontier, depth = {}, {hub}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = (
            set().union(*(cast for cast in casts(tables) if cast & frontier))
            - set(distances),
            depth + 1,
        )
    assert_rows(
        people.actor_distance(spark, tables),
        [(actor, hub, distances.get(actor)) for actor in n_titles],
    )


def test_other_actors_are_unreachable_from_isolated_hub(spark):
    result_df = networks.compute_actor_distance(
        make_titles_df(spark, {"1": "a", "2": "a", "3": "bc"})
    )
    assert_rows(result_df, [("a", "a", 0), ("b", "a", None), ("c", "a", None)])


def test_connected_components_merges_long_chains_across_partitions(
    spark, many_partitions
):
    nodes = Random(3).sample(range(-(10**12), 10**12), 6000)
    chains = [nodes[:5000], nodes[5000:5998], nodes[5998:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        rows = connected_components(
            spark.createDataFrame(sorted(edges), "a bigint, b bigint")
        ).collect()
    members = defaultdict(list)
    for node, component in rows:
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, chains))


@pytest.mark.parametrize(("min_shared", "min_overlap"), [(3, 0.5), (1, 0.3), (4, 0.8)])
def test_overlap_joins_find_every_pair(
    spark, many_partitions, monkeypatch, min_shared, min_overlap
):
    monkeypatch.setattr(overlap, "TILE_SIDE", 7)
    rng = Random(min_shared)
    actors = [f"a{number}" for number in range(60)]
    by_url = {
        f"u{n}": {"star", *rng.sample(actors[n % 5 * 8 :][:10], rng.randrange(9))}
        for n in range(150)
    }
    by_url |= {f"copy{n}": {"star", "a1", "a2", "a3"} for n in range(40)} | {
        f"all{n}": set(actors) for n in range(2)
    }

    related = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(by_url.items()), 2)
    ]
    related = [
        pair for pair in related if pair[2] >= min_shared and pair[3] >= min_overlap
    ]
    assert_rows(
        overlap.find_related_titles(
            make_titles_df(spark, by_url), min_shared, min_overlap
        ),
        related,
    )

    pair_counts = Counter(
        pair for cast in by_url.values() for pair in combinations(sorted(cast), 2)
    )
    costars_df = overlap.find_costar_pairs(
        make_titles_df(spark, by_url), min_shared
    ).select("actor_a", "actor_b", "n_shared")
    assert_rows(
        costars_df, [(*pair, n) for pair, n in pair_counts.items() if n >= min_shared]
    )


def test_large_casts_are_not_exploded_into_pairs(spark):
    actors = [f"a{number}" for number in range(60_000)]
    by_url = {"crowd": actors, "same crowd": actors, "duo": actors[:2]} | {
        actor: [actor] for actor in actors
    }
    costars_df = overlap.find_costar_pairs(make_titles_df(spark, by_url))
    assert_rows(costars_df.select("actor_a", "actor_b", "n_shared"), [("a0", "a1", 3)])
    assert_rows(
        overlap.find_related_titles(make_titles_df(spark, by_url)),
        [("crowd", "same crowd", 60_000, 1.0)],
    )


def test_large_casts_with_minimal_overlap_yield_no_candidate_pairs(spark, monkeypatch):
    by_url = defaultdict(list)
    candidate_dfs = []
    original_pair_up = overlap._pair_up
    for row, column in product(range(101), repeat=2):
        for url in (
            f"row {row}",
            f"column {column}",
            f"diagonal {(row + column) % 101}",
        ):
            by_url[url].append(f"{row} {column}")

    def spy_pair_up(*args):
        candidate_dfs.append(original_pair_up(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(overlap, "_pair_up", spy_pair_up)
    assert_rows(overlap.find_costar_pairs(make_titles_df(spark, by_url)), [])
    assert sum(df.count() for df in candidate_dfs) == 0


def test_actor_distance_materializes_credits_once_for_long_chain(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = networks.materialize

    def spy_materialize(*args):
        materialized_dfs.append(original_materialize(*args))
        return materialized_dfs[-1]

    monkeypatch.setattr(networks, "materialize", spy_materialize)
    by_url = {
        str(n): [f"a{n}", f"a{n + 1}", *(f"extra {n} {k}" for k in range(50))]
        for n in range(6)
    }
    result_df = networks.compute_actor_distance(make_titles_df(spark, by_url)).filter(
        "actor LIKE 'a%'"
    )
    assert_rows(result_df, [(f"a{n}", "a1", abs(n - 1)) for n in range(7)])
    assert sum(df.count() for df in materialized_dfs) < 1.1 * 6 * 52
