"""Exact set-similarity joins between actors and between casts, without an all-pairs comparison.

Both use prefix filtering: with all sets in the same order, rarest member first, two sets that share
``t`` members must share one that is not among the last ``t - 1`` of either. The most frequent members,
such as an actor who appears in a third of all titles, therefore never generate candidate pairs.
"""

from pyspark.sql import DataFrame

from cataloom.functions.sql import aliased_columns
from cataloom.operators.rankings import NAMES_BY_ROLE
from cataloom.operators.skew import skew_join
from cataloom.workspace import materialize

# Pairs for a skewed join key are generated in tiles of about this many rows per side.
TILE_SIDE = 1000

# Actors with at most this many titles may be joined on title pairs. This affects only the plan; both plans are exact.
_SHORT_CAREER_THRESHOLD = 64


def get_casts(titles: DataFrame) -> DataFrame:
    """Return the titles with a non-empty cast, each with its distinct ``actors``."""
    return titles.selectExpr(
        "detail_url", f"{NAMES_BY_ROLE['actor']} AS actors"
    ).filter("size(actors) > 0")


def find_costar_pairs(titles: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find the actor pairs that share at least ``min_shared`` titles, with their co-occurrence lift.

    Actors with few titles but large casts are joined to each other on pairs of shared titles. All other
    candidates are joined on a single shared title.
    """
    casts = materialize(
        get_casts(titles).selectExpr("monotonically_increasing_id() AS id", "actors"),
        "casts",
    )
    roles = casts.selectExpr(
        "struct(size(actors) AS cast_size, id) AS title", "explode(actors) AS actor"
    )

    # Exclude each actor's largest casts from the prefix; Spark finds them with a per-task window group limit.
    suffix_filter = f"FILTER (WHERE nth_largest < {min_shared})"
    is_short_career = f"n_titles <= {_SHORT_CAREER_THRESHOLD} AND n_titles * n_titles < n_met - n_set_aside"
    careers = (
        roles.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY actor ORDER BY title DESC) AS nth_largest",
        )
        .filter(f"nth_largest <= {min_shared}")
        .groupBy("actor")
        .agg(
            *aliased_columns(
                prefix_end="min(title)",
                set_aside=f"collect_list(title.id) {suffix_filter}",
                n_set_aside=f"sum(title.cast_size) {suffix_filter}",
            )
        )
        .join(
            roles.groupBy("actor").agg(
                *aliased_columns(n_titles="count(*)", n_met="sum(title.cast_size)")
            ),
            "actor",
        )
        .filter(f"n_titles >= {min_shared}")
        .selectExpr(
            "* EXCEPT (n_met, n_set_aside)", f"({is_short_career}) IS TRUE AS is_short"
        )
    )
    careers = materialize(careers, "careers")
    credits = skew_join(
        roles, careers.select("actor", "prefix_end", "is_short"), "actor", "inner"
    )
    pairs = _find_candidates_by_title(credits, roles, careers).unionByName(
        _find_candidates_by_title_pair(credits, min_shared)
    )
    pairs = pairs.filter(f"n_shared >= {min_shared}")
    return skew_join(
        pairs,
        careers.selectExpr("actor AS partner", "n_titles AS n_partner_titles"),
        "partner",
    ).selectExpr(
        "least(actor, partner) AS actor_a",
        "greatest(actor, partner) AS actor_b",
        "n_shared",
        "if(actor < partner, n_titles, n_partner_titles) AS n_titles_a",
        "if(actor < partner, n_partner_titles, n_titles) AS n_titles_b",
        f"n_shared * {casts.count()}D / (double(n_titles) * n_partner_titles) AS lift",
    )


def find_related_titles(
    titles: DataFrame, min_shared: int = 3, min_jaccard: float = 0.5
) -> DataFrame:
    """Find the title pairs whose casts have at least ``min_shared`` actors in common and ``min_jaccard`` similarity.

    Casts are deduplicated before comparison. They are expanded back into title pairs only at
    the end, when every remaining pair is a match.
    """
    cast_id_expr = "unhex(sha2(to_json(sort_array(actors)), 256)) AS cast_id"
    titles = materialize(
        get_casts(titles)
        .filter(f"size(actors) >= {min_shared}")
        .selectExpr("*", cast_id_expr),
        "casts",
    )
    casts = titles.groupBy("cast_id").agg(
        *aliased_columns(actors="first(actors)", n_titles="count(*)")
    )
    casts = materialize(casts, "distinct-casts")
    self_pairs = casts.filter("n_titles > 1").selectExpr(
        "cast_id AS id_a", "cast_id AS id_b"
    )
    pairs = _find_candidate_cast_pairs(casts, min_shared, min_jaccard).unionByName(
        self_pairs
    )
    for side in "ab":
        side_casts = casts.selectExpr(
            f"cast_id AS id_{side}", f"actors AS actors_{side}", f"n_titles AS n_{side}"
        )
        pairs = skew_join(pairs, side_casts, f"id_{side}")
    similar_casts = (
        pairs.selectExpr(
            "*", "bigint(size(array_intersect(actors_a, actors_b))) AS n_shared"
        )
        .selectExpr(
            "*", "n_shared / (size(actors_a) + size(actors_b) - n_shared) AS overlap"
        )
        .filter(f"n_shared >= {min_shared} AND overlap >= {min_jaccard}D")
    )
    similar_casts = materialize(
        similar_casts.drop("actors_a", "actors_b"), "similar-casts"
    )

    def get_matched_titles(side: str) -> DataFrame:
        matches = similar_casts.selectExpr(
            f"id_{side} AS cast_id", "struct(*) AS shared"
        )
        return skew_join(titles, matches, "cast_id", "inner").selectExpr(
            "shared", "detail_url AS member"
        )

    return (
        _pair_up(
            get_matched_titles("a"), get_matched_titles("b"), "shared.n_a", "shared.n_b"
        )
        .filter("shared.id_a <> shared.id_b OR one < other")
        .selectExpr(
            "least(one, other) AS url_a",
            "greatest(one, other) AS url_b",
            "shared.n_shared",
            "shared.overlap",
        )
    )


def _find_candidates_by_title(
    credits: DataFrame, roles: DataFrame, careers: DataFrame
) -> DataFrame:
    """Find ``actor``/``partner`` candidates where at most one career is short, with ``n_titles`` and ``n_shared``."""
    prefixes = credits.filter("title <= prefix_end").selectExpr(
        "title.id AS shared",
        "title.cast_size",
        "struct(prefix_end, actor, is_short) AS member",
    )
    # Count the shared titles that fall within both prefixes. Any other shared titles are in
    # the short suffix (``set_aside``) of the actor whose prefix ends first.
    candidates = (
        _pair_up(
            prefixes.filter("NOT member.is_short"), prefixes, "cast_size", "cast_size"
        )
        .filter("other.is_short OR one < other")
        .groupBy(
            *aliased_columns(
                actor="least(one, other).actor", partner="greatest(one, other).actor"
            )
        )
        .agg(*aliased_columns(n_in_prefix="count(*)"))
    )
    suffix_probes = skew_join(
        candidates, careers.select("actor", "n_titles", "set_aside"), "actor"
    ).selectExpr("* EXCEPT (set_aside)", "explode_outer(set_aside) AS id")
    partner_roles = roles.selectExpr(
        "actor AS partner", "title.id", "true AS is_shared"
    )
    return (
        skew_join(suffix_probes, partner_roles, ["partner", "id"])
        .groupBy("actor", "partner", "n_titles")
        .agg(*aliased_columns(n_shared="max(n_in_prefix) + count(is_shared)"))
    )


def _find_candidates_by_title_pair(credits: DataFrame, min_shared: int) -> DataFrame:
    """Find ``actor``/``partner`` candidates where both careers are short, with ``n_titles`` and ``n_shared``.

    A qualifying pair must share two titles outside the ``min_shared - 2`` largest casts of either actor.
    """
    careers = (
        credits.filter("is_short")
        .groupBy("actor")
        .agg(*aliased_columns(ids="sort_array(collect_list(title)).id"))
    )
    careers = materialize(careers, "short-careers")
    prefix_length = f"size(ids) - {min_shared - 2}"
    keys = (
        careers.selectExpr(
            "*", f"posexplode(slice(ids, 1, {prefix_length})) AS (place, first)"
        )
        .selectExpr(
            "actor",
            "first",
            f"explode(slice(ids, place + 2, {prefix_length} - place - 1)) AS second",
        )
        .selectExpr("struct(first, second) AS shared", "actor AS member")
    )
    keys = skew_join(
        keys,
        keys.groupBy("shared").agg(*aliased_columns(n="count(*)")).filter("n > 1"),
        "shared",
        "inner",
    )
    candidates = (
        _pair_up(keys, keys, "n", "n")
        .filter("one < other")
        .selectExpr("one AS actor", "other AS partner")
    )
    joined = skew_join(
        skew_join(candidates.distinct(), careers, "actor"),
        careers.toDF("partner", "partner_ids"),
        "partner",
    )
    count_cols = aliased_columns(
        n_titles="bigint(size(ids))",
        n_shared="bigint(size(array_intersect(ids, partner_ids)))",
    )
    return joined.select("actor", "partner", *count_cols)


def _find_candidate_cast_pairs(
    casts: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Find candidate ``id_a``/``id_b`` pairs of different casts: a superset of the pairs that meet both thresholds."""
    roles = casts.selectExpr(
        "cast_id", "size(actors) AS cast_size", "explode(actors) AS actor"
    )
    ranked = skew_join(
        roles, roles.groupBy("actor").agg(*aliased_columns(n_casts="count(*)")), "actor"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY cast_id ORDER BY n_casts DESC, actor DESC) AS n_from_here",
    )

    def meets_thresholds(n_shared: str, size_a: str, size_b: str) -> str:
        return f"{n_shared} >= {min_shared} AND {n_shared} / ({size_a} + {size_b} - {n_shared}) >= {min_jaccard}D"

    # If this is the rarest shared actor, at most ``n_from_here`` actors are shared. Similarity is highest when
    # the larger cast is paired with exactly those actors, or the smaller cast with one of equal size.
    prefixes = ranked.filter(
        f"n_casts > 1 AND {meets_thresholds('n_from_here', 'cast_size', 'n_from_here')}"
    ).selectExpr(
        "actor AS shared",
        "n_casts",
        "struct(cast_size, cast_id, n_from_here) AS member",
    )
    larger_side = materialize(prefixes, "cast-prefixes")
    smaller_side = larger_side.filter(
        meets_thresholds("member.n_from_here", "member.cast_size", "member.cast_size")
    )
    return (
        _pair_up(smaller_side, larger_side, "n_casts", "n_casts")
        .filter("one < other")
        .filter(
            meets_thresholds(
                "least(one.n_from_here, other.n_from_here)",
                "one.cast_size",
                "other.cast_size",
            )
        )
        .selectExpr("one.cast_id AS id_a", "other.cast_id AS id_b")
        .distinct()
    )


def _pair_up(left: DataFrame, right: DataFrame, n_left: str, n_right: str) -> DataFrame:
    """Run a salted join on ``shared``, returning the left ``member`` as ``one`` and the right as ``other``.

    ``n_left`` and ``n_right`` are upper bounds on a key's row count on each side and determine its number of tiles.
    """

    def hash_to_tile(n_rows: str) -> str:
        return f"pmod(xxhash64(member), {n_rows} DIV {TILE_SIDE} + 1)"

    def explode_tiles(n_rows: str) -> str:
        return f"explode(sequence(0, {n_rows} DIV {TILE_SIDE}))"

    lhs = left.select(
        "shared",
        *aliased_columns(
            one="member",
            tile_row=hash_to_tile(n_left),
            tile_column=explode_tiles(n_right),
        ),
    )
    rhs = right.select(
        "shared",
        *aliased_columns(
            other="member",
            tile_row=explode_tiles(n_left),
            tile_column=hash_to_tile(n_right),
        ),
    )
    # Force a sort-merge join: a broadcast join skips the shuffle that spreads a key's tiles across tasks.
    return (
        lhs.hint("merge")
        .join(rhs, ["shared", "tile_row", "tile_column"])
        .select("shared", "one", "other")
    )
