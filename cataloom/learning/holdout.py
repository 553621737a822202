"""Holdout split of titles into training, test and imputation sets."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import with_columns

TRAIN_FILTER = "split = 'train'"


def with_split(titles: DataFrame, label_col: str) -> DataFrame:
    """Add a ``split`` column, holding out 20% of the labelled titles by URL hash so that the split is deterministic."""
    is_test = "crc32(binary(detail_url)) % 5 = 0"
    split_expr = f"CASE WHEN {label_col} IS NULL THEN 'fill' WHEN {is_test} THEN 'test' ELSE 'train' END"
    return with_columns(titles, split=split_expr)
