"""Joins and aggregations that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import comma_join, aliased_columns


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key and no null keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not the case for a table just grouped by the join key. Null-safe join keys force a
    separate shuffle on that side. A lookup table that turns out to be small is still broadcast.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return df.join(lookup.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    aggs = aliased_columns(
        _chosen=f"{agg_func}(struct({comma_join(value_columns)}), struct({comma_join(order_by)}))"
    )
    return df.groupBy(*keys).agg(*aggs).selectExpr(*keys, "_chosen.*")
