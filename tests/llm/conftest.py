import pytest

from tests.llm.corpus import write_edge_case_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a three-partition DataFrame from tuples."""
    return lambda rows, schema: spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), schema
    )
