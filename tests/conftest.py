import os

import pytest

from cataloom.session import build_session
from tests.support import inputs
from tests.support.frames import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            # Timestamps are timezone-naive, so results must not depend on this zone's half-hour offset or DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return inputs.write_tables(
        tmp_path_factory.mktemp("odd"), **inputs.make_edge_case_tables()
    )


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    """Parametrize over the sample tables and small edge-case tables with ties, duplicates, nulls and hot keys."""
    if request.param == "odd":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_tables")
