"""Helpers for building column expressions as Spark SQL strings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def comma_join(expressions: Iterable[object]) -> str:
    return ", ".join(map(str, expressions))


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument. All expressions resolve against the input columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
