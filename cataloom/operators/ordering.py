"""Window functions that scale to groups of any size.

A standard window processes each group in a single task. Here the ordered rows are split into slices.
Each slice is windowed independently and aggregated to one row per group; a second window over those
summaries supplies each slice with the results of the preceding and following slices.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cataloom.functions.sql import comma_join, aliased_columns
from cataloom.workspace import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Scan(NamedTuple):
    """A window function decomposed into SQL templates.

    ``window`` runs over the rows of a slice and again over the slices of a group, after
    ``summary`` aggregates each slice to one value. ``combine`` merges the two results, and
    ``finish`` is applied once to the merged value.
    """

    value: str
    window: str
    summary: str
    combine: str
    finish: str = "{}"


def sum_before(value: str) -> Scan:
    """Build a scan for the sum over the group's preceding rows, or 0 for its first row."""
    return Scan(
        value,
        f"sum({{value}}) OVER ({{over}} {_PRECEDING_ROWS_FRAME})",
        "sum({value})",
        "coalesce({in_slice}, 0) + coalesce({in_group}, 0)",
    )


def row_number() -> Scan:
    """Build a scan for the 1-based row number within the group, as a 64-bit integer."""
    return sum_before("1")._replace(finish="{} + 1")


def last_before(value: str) -> Scan:
    """Build a scan for the last non-null value among the group's preceding rows."""
    return Scan(
        value,
        f"last({{value}}, true) OVER ({{over}} {_PRECEDING_ROWS_FRAME})",
        "max_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)",
        "coalesce({in_slice}, {in_group})",
    )


def next_value(value: str) -> Scan:
    """Build a scan for the value in the group's next row, or null for its last row. ``value`` must not be null."""
    return Scan(
        value,
        "lead({value}) OVER ({over})",
        "min_by({value}, struct({order}))",
        "coalesce({in_slice}, {in_group})",
    )


def group_total(value: str) -> Scan:
    """Build a scan for the sum over the entire group."""
    return Scan(
        value,
        "sum({value}) OVER ({over} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        "sum({value})",
        "coalesce({in_group}, {in_slice})",
    )


def scan_ordered(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and computed in ascending ``order``.

    Keys must not be null, and ``order`` must be unique within a group. By default, slices are range
    partitions, so they stay balanced under skew; they are materialized because their bounds are
    sampled. For very large inputs, ``slice_by`` can instead be a high-cardinality expression that is
    non-decreasing in ``order`` and has few rows per value. Then only the slice summaries are range
    partitioned and materialized, but ``rows`` is read more than once.
    """
    if slice_by:
        sliced = rows.selectExpr("*", f"{slice_by} AS _slice")
        summaries = _aggregate_slices(sliced, keys, order, scans).withColumnRenamed(
            "_slice", "_stretch"
        )
        summary_scans = {
            f"_group_{name}": scan._replace(value=name, finish="{}")
            for name, scan in scans.items()
        }
        group_results = scan_ordered(summaries, keys, ["_stretch"], **summary_scans)
        group_results = group_results.selectExpr(
            *keys, "_stretch AS _slice", *summary_scans
        )
    else:
        partitioned = rows.repartitionByRange(*keys, *order)
        sliced = materialize(
            partitioned.selectExpr("*", "spark_partition_id() AS _slice"), "slices"
        )
        group_results = _scan_cross_partition_groups(
            _aggregate_slices(sliced, keys, order, scans), keys, scans
        )

    window_spec = (
        f"PARTITION BY {comma_join([*keys, '_slice'])} ORDER BY {comma_join(order)}"
    )
    slice_exprs = {
        f"_slice_{name}": scan.window.format(value=scan.value, over=window_spec)
        for name, scan in scans.items()
    }
    result_exprs = {
        name: scan.finish.format(
            scan.combine.format(in_slice=f"_slice_{name}", in_group=f"_group_{name}")
        )
        for name, scan in scans.items()
    }
    windowed = sliced.select("*", *aliased_columns(**slice_exprs))
    return windowed.join(group_results, [*keys, "_slice"], "left").select(
        *rows.columns, *aliased_columns(**result_exprs)
    )


def flag_median_rows(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add an ``is_middle`` flag to a histogram of distinct values and their weights.

    The flag is true for the one or two values whose mean is the group's exact median.
    """
    scanned = scan_ordered(
        histogram,
        keys,
        [value_col],
        _below=sum_before(weight_col),
        _total=group_total(weight_col),
    )
    is_middle = f"{weight_col} > 0 AND 2 * _below <= _total AND 2 * (_below + {weight_col}) >= _total"
    return scanned.selectExpr(*histogram.columns, f"{is_middle} AS is_middle")


def _aggregate_slices(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    summary_exprs = {
        name: scan.summary.format(value=scan.value, order=comma_join(order))
        for name, scan in scans.items()
    }
    return sliced.groupBy(*keys, "_slice").agg(*aliased_columns(**summary_exprs))


def _scan_cross_partition_groups(
    summaries: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Scan the groups that span multiple range partitions. Each window holds at most one row per partition."""
    partition_by = f"PARTITION BY {comma_join(keys)}" if keys else ""
    window_spec = f"{partition_by} ORDER BY _slice"
    group_exprs = {
        f"_group_{name}": scan.window.format(value=name, over=window_spec)
        for name, scan in scans.items()
    }
    scanned = summaries.select(
        *keys,
        "_slice",
        *aliased_columns(**group_exprs, _n_slices=f"count(*) OVER ({partition_by})"),
    )
    return scanned.filter("_n_slices > 1")
