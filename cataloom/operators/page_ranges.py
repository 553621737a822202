"""Track completed pages as ranges and pending pages as the gaps between them.

A range never crosses a block of ``PAGES_PER_BLOCK`` pages. This keeps long listings from overloading a task, and the
work scales with the number of gaps and blocks rather than the number of completed pages.
"""

from pyspark.sql import DataFrame

from cataloom.functions.sql import aliased_columns, with_columns
from cataloom.functions.urls import page_url
from cataloom.operators.progress import PAGES_PER_BLOCK

RANGES_SCHEMA = (
    "listing_id bigint, first_page bigint, last_page bigint, batch_id bigint"
)

_BLOCK_START = f"first_page - pmod(first_page - 1, {PAGES_PER_BLOCK})"


def to_ranges(progress: DataFrame) -> DataFrame:
    """Convert each progress ledger row to a single-page range."""
    return progress.selectExpr(
        "listing_id",
        "bigint(page) AS first_page",
        "bigint(page) AS last_page",
        "batch_id",
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each block, keeping the maximum ``batch_id`` per merged range."""
    return _merge_contiguous_ranges(ranges, _BLOCK_START, batch_id="max(batch_id)")


def merge_across_blocks(merged: DataFrame) -> DataFrame:
    """Combine per-block merged ranges or gaps into maximal contiguous ranges, and add ``n_pages``.

    Only ranges at a block boundary can extend into another block, so at most two per block share a window partition.
    """
    is_boundary = f"pmod(first_page - 1, {PAGES_PER_BLOCK}) = 0 OR pmod(last_page, {PAGES_PER_BLOCK}) = 0"
    return with_columns(
        _merge_contiguous_ranges(merged, f"if({is_boundary}, NULL, {_BLOCK_START})"),
        n_pages="last_page - first_page + 1",
    )


def _merge_contiguous_ranges(
    ranges: DataFrame, block_expr: str, **aggregates: str
) -> DataFrame:
    agg_exprs = {"last_page": "max(last_page)", **aggregates}
    window_spec = "PARTITION BY listing_id, block ORDER BY first_page"
    prev_max_page = f"max(last_page) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        ranges.groupBy("listing_id", "first_page")
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr("*", f"first_page > {prev_max_page} + 1 AS follows_gap")
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS n_gaps")
        .groupBy("listing_id", "block", "n_gaps")
        .agg(*aliased_columns(first_page="min(first_page)", **agg_exprs))
        .drop("block", "n_gaps")
    )


def find_gaps(listings: DataFrame, merged: DataFrame) -> DataFrame:
    """Return one row per block of pages to crawl, with ``n_wanted``, ``n_pending`` and the ``gaps`` in ``merged``."""
    blocks = listings.filter("total_pages >= 1").selectExpr(
        "listing_id",
        "url_template",
        "total_pages",
        f"explode(sequence(1L, total_pages, {PAGES_PER_BLOCK})) AS block",
    )
    completed = merged.groupBy("listing_id", *aliased_columns(block=_BLOCK_START))
    completed = completed.agg(
        *aliased_columns(done="sort_array(collect_list(struct(first_page, last_page)))")
    )
    block_end = f"least(block + {PAGES_PER_BLOCK - 1}, total_pages)"
    candidate_gaps = f"""zip_with(
        concat(array(block - 1), coalesce(done.last_page, array())),
        concat(coalesce(done.first_page, array()), array({block_end} + 1)),
        (before, after) -> struct(before + 1 AS first_page, least(after - 1, {block_end}) AS last_page))"""
    joined = blocks.join(completed, ["listing_id", "block"], "left")
    return with_columns(
        joined, gaps=f"filter({candidate_gaps}, gap -> gap.first_page <= gap.last_page)"
    ).selectExpr(
        "listing_id",
        "url_template",
        "block",
        "gaps",
        f"{block_end} - block + 1 AS n_wanted",
        "aggregate(gaps, 0L, (n, gap) -> n + gap.last_page - gap.first_page + 1) AS n_pending",
    )


def explode_gap_pages(gaps: DataFrame) -> DataFrame:
    """Explode the output of ``find_gaps`` into one row per pending page, with its URL."""
    return (
        gaps.selectExpr("listing_id", "url_template", "inline(gaps)")
        .selectExpr(
            "listing_id",
            "url_template",
            "explode(sequence(first_page, last_page)) AS page",
        )
        .selectExpr(
            "listing_id",
            "int(page) AS page",
            f"{page_url('url_template', 'page')} AS url",
        )
    )
