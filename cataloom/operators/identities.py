"""Entity resolution: match plain-text names in the dataset to people."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import comma_join, aliased_columns, quoted, with_columns
from cataloom.functions.text import matches, regex_replace
from cataloom.functions.urls import strip_trailing_slashes
from cataloom.operators.rankings import explode_credits
from cataloom.operators.skew import skew_join
from cataloom.site import CATALOG_SITE, Site
from cataloom.workspace import materialize

# Length of the MinHash signature of a title's collaborators. The probability that two titles
# match on a given hash equals the Jaccard similarity of their name sets.
_COLLABORATOR_HASHES = 12

_MENTION_KEY = ("detail_url", "role", "name")


def name_key(name: str) -> str:
    """Normalize a name for matching by lowercasing it and removing whitespace and middle dots."""
    return "lower(" + regex_replace(name, r"(?U)[\s·・･]++") + ")"


def resolve_people(
    titles: DataFrame, credits: DataFrame, site: Site = CATALOG_SITE
) -> DataFrame:
    """Resolve each name in each title to a ``person``, with the match ``evidence`` and ``confidence``.

    ``credits`` holds the person links from stored pages. ``evidence`` is the first rule that applies:

    - ``linked``: the name is linked on the title's own pages;
    - ``sole_bearer``: exactly one linked person has the name;
    - ``company``: the name is ambiguous, and this candidate is linked in titles with similar collaborators;
    - ``commonest``: the name cannot be disambiguated, so the candidate with the most credits is chosen;
    - ``name_only``: no linked person has the name, so all its spelling variants are treated as one person.

    ``confidence`` is the selected person's share of that evidence. Mentions are never compared pairwise.
    """
    mentions = with_columns(
        explode_credits(titles, "detail_url").filter(matches("name", r"\p{L}")),
        title_url=strip_trailing_slashes("detail_url"),
    )
    mentions = materialize(_with_collaborators(mentions), "mentions")
    links = materialize(
        _with_collaborators(with_columns(credits, role=_map_dataset_role(site))),
        "links",
    )

    title_matches = _select_best_match(
        links, ["title_url", "role", "name_key"], "linked"
    )
    name_matches = _select_best_match(links, ["name_key"], "commonest")
    ambiguous_names = name_matches.filter("commonest.share < 1").select("name_key")

    def explode_minhashes(df: DataFrame) -> DataFrame:
        return skew_join(df, ambiguous_names, "name_key", "left_semi").selectExpr(
            "*", "explode(company) AS company_hash"
        )

    minhash_matches = _select_best_match(
        explode_minhashes(links), ["name_key", "company_hash"], "vote"
    )
    votes = skew_join(
        explode_minhashes(mentions),
        minhash_matches,
        ["name_key", "company_hash"],
        "inner",
    )
    collaborator_matches = _select_best_match(
        votes.selectExpr("*", "vote.*"), _MENTION_KEY, "by_company", weight="share"
    )

    candidates = (
        skew_join(mentions.drop("company"), name_matches, "name_key")
        .join(title_matches, ["title_url", "role", "name_key"], "left")
        .join(collaborator_matches, list(_MENTION_KEY), "left")
    )
    best_match = "coalesce(linked, by_company, commonest)"
    return candidates.selectExpr(
        *_MENTION_KEY,
        f"coalesce(concat('id:', {best_match}.person_id), concat('name:', name_key)) AS person",
        """CASE
            WHEN linked IS NOT NULL THEN 'linked'
            WHEN commonest.share = 1 THEN 'sole_bearer'
            WHEN by_company IS NOT NULL THEN 'company'
            WHEN commonest IS NOT NULL THEN 'commonest'
            ELSE 'name_only' END AS evidence""",
        f"{best_match}.share AS confidence",
    )


def _map_dataset_role(site: Site) -> str:
    return f"""CASE role
        WHEN {quoted(site.director_label)} THEN 'director'
        WHEN {quoted(site.writers_label)} THEN 'writer'
        WHEN {quoted(site.original_role)} THEN 'actor' ELSE 'other' END"""


def _with_collaborators(names: DataFrame) -> DataFrame:
    """Add ``name_key`` and ``company``, a MinHash signature of the title's director, writer and actor names."""
    minhashes = comma_join(
        f"min(if(role = 'other', NULL, xxhash64({seed}, name_key))) OVER (PARTITION BY title_url)"
        for seed in range(_COLLABORATOR_HASHES)
    )
    return with_columns(
        with_columns(names, name_key=name_key("name")), company=f"array({minhashes})"
    )


def _select_best_match(
    df: DataFrame, keys, output_column: str, weight: str = "1D"
) -> DataFrame:
    """Select the person with the highest total weight per key.

    ``output_column`` is a struct of the ``person_id`` and its ``share``: that weight divided by the key's row count.
    """
    best_match = "min_by(person_id, struct(-weight, person_id)) AS person_id, max(weight) / sum(n) AS share"
    return (
        df.groupBy(*keys, "person_id")
        .agg(*aliased_columns(n="count(*)", weight=f"sum({weight})"))
        .groupBy(*keys)
        .agg(*aliased_columns(**{output_column: f"struct({best_match})"}))
    )
