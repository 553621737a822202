"""Approximate aggregations over all saved records, using a single scan and shuffling only fixed-size sketches."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import comma_join, aliased_columns
from cataloom.functions.text import filter_known_names, fill_unknown
from cataloom.operators.records import load_lines, read_jsonl, with_fingerprint

# Sketches are merged in two stages, so that no task receives one from every input partition.
_MERGE_GROUP = "spark_partition_id() DIV 1000"

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14

# This size keeps the rank error of a quantile near 0.07%.
_QUANTILE_SKETCH_SIZE = 4096
_PERCENTS = (10, 50, 90, 99)

# This size bounds the count error to about 0.01% of all mentions.
_MAX_TRACKED_NAMES = 24_000


def approx_dataset_profile(lines: DataFrame) -> DataFrame:
    """Count records and estimate distinct records, titles and actors, per month and overall (``all``)."""
    values = with_fingerprint(load_lines(lines)).selectExpr(
        "left(string(date(appended_at)), 7) AS period",
        f"{_MERGE_GROUP} AS merge_group",
        f"""posexplode(concat(
            array(hex(fingerprint), nullif(detail_url, '')), {filter_known_names("voice_actors")})) AS (place, value)""",
    )
    filters = {
        "distinct_records": "place = 0",
        "distinct_titles": "place = 1",
        "distinct_actors": "place > 1",
    }
    sketch = f"hll_sketch_agg(value, {_DISTINCT_PRECISION})"
    monthly_sketches = values.groupBy("period", "merge_group").agg(
        *aliased_columns(
            n_records="count_if(place = 0)",
            **{
                name: f"{sketch} FILTER (WHERE {condition})"
                for name, condition in filters.items()
            },
        )
    )
    # Ensure the "all" row exists even when there are no valid lines.
    default_total = lines.sparkSession.sql("SELECT 'all' AS period, 0L AS n_records")
    return (
        monthly_sketches.selectExpr(
            "explode(array(period, 'all')) AS period", "n_records", *filters
        )
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            *aliased_columns(
                n_records="sum(n_records)",
                **{
                    name: f"hll_sketch_estimate(hll_union_agg({name}))"
                    for name in filters
                },
            )
        )
    )


def approx_rating_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate percentiles of positive scores, votes and episode counts per media type."""
    measures = "stack(3, 'score', score, 'votes', double(votes), 'episodes', double(episodes)) AS (measure, value)"
    ranks = comma_join(f"{percent / 100}D" for percent in _PERCENTS)
    return (
        read_jsonl(lines, ["media_type", "score", "votes", "episodes"])
        .selectExpr(
            f"{fill_unknown('media_type')} AS media_type",
            f"{_MERGE_GROUP} AS merge_group",
            measures,
        )
        .filter("value > 0")
        .groupBy("media_type", "measure", "merge_group")
        .agg(
            *aliased_columns(
                n_values="count(*)",
                sketch=f"kll_sketch_agg_double(value, {_QUANTILE_SKETCH_SIZE})",
            )
        )
        .groupBy("media_type", "measure")
        .agg(
            *aliased_columns(
                n_values="sum(n_values)",
                quantiles=f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch), array({ranks}))",
            )
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{i}] AS p{percent}" for i, percent in enumerate(_PERCENTS)),
        )
    )


def approx_frequent_actors(lines: DataFrame, min_share: float = 0.00075) -> DataFrame:
    """Return the voice actors whose estimated share of all mentions is at least ``min_share``.

    The default includes every actor with at least 0.1% of mentions and excludes those below 0.05%.
    """
    sketches = (
        read_jsonl(lines, ["voice_actors"])
        .selectExpr(
            f"{_MERGE_GROUP} AS merge_group",
            f"explode({filter_known_names('voice_actors')}) AS actor",
        )
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                n="count(*)",
                sketch=f"approx_top_k_accumulate(actor, {_MAX_TRACKED_NAMES})",
            )
        )
    )
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_NAMES}), {int(2 / min_share)})"
    # All sketches share this grouping key. Without a key, Spark fails on the empty sketch of an empty partition.
    return (
        sketches.groupBy(*aliased_columns(has_mentions="n > 0"))
        .agg(*aliased_columns(total_mentions="sum(n)", top=top_k))
        .selectExpr("inline(top) AS (actor, mentions)", "total_mentions")
        .filter(f"mentions >= {min_share}D * total_mentions")
    )
