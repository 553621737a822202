"""URL allowlists and blocklists, matched on hashed host-suffix and path-prefix expressions.

A rule is the expression ``host + path``. Each URL is expanded into every expression that a matching rule could
have, which turns suffix and prefix matching into an equi-join. The join key is a four-byte prefix of the
SHA-256 digest; matches are then verified against the full digest.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import comma_join, aliased_columns
from cataloom.llm.frames import join_lookup
from cataloom.workspace import materialize

VERDICTS = ("allow", "block")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add or replace each URL's ``host``, ``path``, matched ``rule`` and ``verdict``, keeping all rows and duplicates.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased, and the path
    from there to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties go to the longer
    host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path is
    treated as empty. Rules with a missing host, an invalid verdict or a path that no URL can have are ignored. Empty
    input produces no rows.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes from 1 to 7."
        )
    host, path = (
        F.coalesce(F.regexp_extract(url_column, _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )

    rule_index = materialize(
        _with_digest(_normalize_rules(rules), "rule", prefix_bytes), "url-rules"
    )
    expressions = _with_digest(
        _expand_url_expressions(parsed.select("host", "path").distinct(), rule_index),
        "expression",
        prefix_bytes,
    )
    best_matches = (
        expressions.join(rule_index, "hash_prefix")
        .filter("expression_digest = rule_digest")
        .groupBy("host", "path")
        .agg(
            *aliased_columns(
                best="max(struct(length(rule), length(rule_host), verdict, rule))"
            )
        )
        .select("host", "path", "best.rule", "best.verdict")
    )
    classified = join_lookup(
        parsed, best_matches, host=F.col("host"), path=F.col("path")
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.select(
            F.translate("host", ascii_uppercase, ascii_lowercase).alias("rule_host"),
            F.coalesce("path", F.lit("")).alias("rule_path"),
            "verdict",
        )
        .filter(
            F.col("verdict").isin(*VERDICTS)
            & F.expr("rule_host <> '' AND left(rule_path, 1) IN ('', '/')")
        )
        .distinct()
        .withColumn("rule", F.concat("rule_host", "rule_path"))
    )


def _expand_url_expressions(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Explode each host and path into one row per candidate ``expression``.

    Candidates are limited to the host depths, path lengths and final path characters that occur in the rules.
    These three sets are bounded by the longest rule and the alphabet size, not by the number of rules.
    """
    depths, lengths, last_chars = rule_index.selectExpr(
        "collect_set(size(split(rule_host, '[.]')))",
        "collect_set(length(rule_path))",
        "collect_set(ascii(right(rule_path, 1)))",
    ).first()
    depths, lengths, last_chars = (
        f"CAST(array({comma_join(sorted(values))}) AS array<int>)"
        for values in (depths, lengths, last_chars)
    )
    suffixes = f"transform(filter({depths}, n -> n <= n_labels), n -> substring_index(host, '.', -n))"
    prefixes = (
        f"transform(filter({lengths}, n -> n <= length(path)), n -> left(path, n))"
    )
    prefixes = f"filter({prefixes}, prefix -> array_contains({last_chars}, ascii(right(prefix, 1))))"
    return (
        urls.selectExpr(
            "*",
            "size(split(host, '[.]')) AS n_labels",
            f"explode({prefixes}) AS prefix",
        )
        .selectExpr("*", f"explode({suffixes}) AS suffix")
        .selectExpr("host", "path", "concat(suffix, prefix) AS expression")
    )


def _with_digest(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    hashed = df.selectExpr("*", f"unhex(sha2({column}, 256)) AS {column}_digest")
    prefix = f"bigint(conv(hex(substring({column}_digest, 1, {prefix_bytes})), 16, 10))"
    return hashed.selectExpr("*", f"{prefix} AS hash_prefix")
