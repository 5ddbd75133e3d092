import os
from functools import partial

import pytest

from horma.operators import ordered
from horma.runtime import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, settings, write_tables

# The tests run thousands of jobs too short to amortize full JIT compilation or Spark's bookkeeping.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.ui.explainMode": "simple",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            **TEST_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_chain(data_folder) -> str:
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_chain(data_folder) -> str:
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def awkward_chain(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_chain(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes tables to this test's input directory and returns its path."""
    return partial(write_tables, tmp_path / "input")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Yield the Spark session configured to use large-scale query plans on small inputs."""
    monkeypatch.setattr(ordered, "SMALL_GROUP_ROWS", 0)
    with settings(spark, LARGE_SCALE_CONF):
        yield spark
