"""Check Spark query results against their reference SQL, run in DuckDB."""

import duckdb
import pytest

from cataloom.llm import queries, statements

CASES = {
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
    queries.backoff_scores: statements.BACKOFF_SCORES_SQL,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
    queries.source_divergence: statements.SOURCE_DIVERGENCE_SQL,
}


def nearly(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def exact_part(row) -> list[str]:
    return [str(value) for value in row if not isinstance(value, float)]


@pytest.mark.parametrize("folder", ["sample_tables", "odd_corpus"])
@pytest.mark.parametrize("query", CASES)
def test_query_matches_reference_sql(spark, request, folder, query):
    tables_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(CASES[query]).fetchall()
    actual, expected = (
        sorted(rows, key=exact_part)
        for rows in (query(spark, tables_dir).collect(), expected)
    )
    assert [tuple(row) for row in actual] == [
        tuple(map(nearly, row)) for row in expected
    ]
