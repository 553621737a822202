"""Streaming aggregations. Spark manages the state, and each batch upserts only the changed rows.

``state_partitions`` sets the number of state store partitions. It cannot change after the first run,
so size it for the expected data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cataloom.functions.sql import aliased_columns
from cataloom.operators.fetching import summarize_fetch_health
from cataloom.operators.quality import MISSING_FLAGS, check_lines
from cataloom.operators.titles import build_current_catalog
from cataloom.site import CATALOG_SITE, Site
from cataloom.sources.filesystem import make_folder
from cataloom.sources.keyed_table import KeyedTable
from cataloom.sources.tables import save_batch_once
from cataloom.streaming.runner import run_available_now, run_stateful_stream


def follow_current_catalog(
    lines: DataFrame, output: str, state_partitions: int | None = None
) -> DataFrame:
    """Upsert incoming dataset lines into the ``titles`` table under ``output``."""
    return _upsert_totals(
        build_current_catalog(lines),
        ["detail_url"],
        f"{output}/titles",
        state_partitions,
    )


def follow_fetch_health(
    responses: DataFrame,
    output: str,
    site: Site = CATALOG_SITE,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate incoming responses by hour into the ``windows`` table under ``output``."""
    return _upsert_totals(
        summarize_fetch_health(responses, site),
        ["window_start", "kind"],
        f"{output}/windows",
        state_partitions,
    )


def follow_quality(
    lines: DataFrame, output: str, state_partitions: int | None = None
) -> DataFrame:
    """Update per-listing quality metrics in ``report`` and write rejected lines to ``quarantine`` under ``output``.

    The first query parses each line once and writes a narrow verdict row to ``checked``. Once it
    finishes, a second query aggregates the new verdicts.
    """
    spark = lines.sparkSession
    validated_df = check_lines(lines)
    folder = f"{output}/checked"

    def save_verdicts(batch_df: DataFrame, batch_id: int) -> None:
        saved_df = save_batch_once(batch_df, f"{folder}/lines", batch_id)
        rejected_df = saved_df.filter("reason IS NOT NULL").drop(
            "fingerprint", *MISSING_FLAGS
        )
        save_batch_once(rejected_df, f"{output}/quarantine", batch_id)

    make_folder(spark, f"{folder}/lines")
    run_available_now(validated_df, folder, save_verdicts)
    verdicts = spark.readStream.schema(validated_df.schema).parquet(
        f"{folder}/lines", recursiveFileLookup=True
    )

    # Streaming does not support distinct aggregations, so union in one extra row per distinct fingerprint.
    all_lines = verdicts.selectExpr(
        "listing_id", "fingerprint IS NOT NULL AS loads", "reason", *MISSING_FLAGS
    )
    distinct_fingerprints = verdicts.select("listing_id", "fingerprint").distinct()
    counts = (
        all_lines.unionByName(distinct_fingerprints, allowMissingColumns=True)
        .groupBy("listing_id")
        .agg(
            *aliased_columns(
                total_count="count_if(loads)",
                duplicates="count_if(loads) - count(fingerprint)",
                rejected_lines="count(reason)",
                **{flag: f"count_if(loads AND {flag})" for flag in MISSING_FLAGS},
            )
        )
    )
    return _upsert_totals(counts, ["listing_id"], f"{output}/report", state_partitions)


def _upsert_totals(
    totals: DataFrame, keys: Sequence[str], path: str, state_partitions: int | None
) -> DataFrame:
    table = KeyedTable(totals.sparkSession, path, totals.schema, keys)
    run_stateful_stream(totals, path, table.upsert, state_partitions)
    return table.read()
