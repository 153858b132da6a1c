from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskloom.session import BROADCAST_BYTES, ROWS_PER_TASK, build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import configured

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # Tests are too short to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}

# Force the large-table code paths, even for small inputs.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES: "0",
    ROWS_PER_TASK: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing a realistic sample of all tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward_as_if_huge"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield each dataset directory. The edge-case dataset runs without broadcasts and in multiple range partitions."""
    if request.param == "sample":
        yield request.getfixturevalue("sample_dir")
    else:
        with configured(spark, LARGE_SCALE_SETTINGS):
            yield request.getfixturevalue("awkward_dir")


@pytest.fixture(params=["small", "as_if_huge"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test against both the small-table and large-table code paths."""
    with configured(
        spark, LARGE_SCALE_SETTINGS if request.param == "as_if_huge" else {}
    ):
        yield
