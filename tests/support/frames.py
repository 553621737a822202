"""Helpers for comparing results and inspecting query plans."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path


def to_multiset(rows) -> Counter:
    """Return rows as a multiset, rounding floats to ten significant digits so summation order does not matter."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, (list, tuple)) else value
        )

    return Counter(map(normalize, rows))


def assert_rows(df, expected) -> None:
    """Assert that ``df`` contains exactly the expected rows, ignoring order.

    ``expected`` holds tuples in the DataFrame's column order, or dicts that include all its columns.
    """
    columns = df.columns
    expected_counts = to_multiset(
        [row[name] for name in columns] if isinstance(row, dict) else row
        for row in expected
    )
    actual_counts = to_multiset(df.collect())
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, f"surplus: {extra[:3]}, lacking: {missing[:3]}"


def read_output_lines(folder) -> list[str]:
    """Read the lines of all part files under a folder, in file path order."""
    files = sorted(Path(folder).rglob("part-*"))
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def read_output_json(folder) -> list:
    return [json.loads(line) for line in read_output_lines(folder) if line]


def get_executed_plan(df) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_plan_metric(df, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum a metric over the plan nodes whose names start with ``node_prefix``."""

    def sum_subtree(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value()
            if plan.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(index))
            for index in range(plan.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
