"""Shared test fixtures: the Spark session, sample tables and empty data stores."""

import os
import uuid
from pathlib import Path

import pytest

import nearpass
from nearpass import RawLayer, RunLog, Warehouse, build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session with a deliberately non-UTC time zone, since results must not depend on it."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "2g",
        # Some tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.executorEnv.PYTHONPATH": str(Path(nearpass.__file__).parents[1]),
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_tables):
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(sample_tables):
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture
def table_name():
    return f"test_{uuid.uuid4().hex}.approaches"


@pytest.fixture
def warehouse(spark, table_name, tmp_path):
    return Warehouse.create(spark, table_name, str(tmp_path / "warehouse"))


@pytest.fixture
def raw_layer(spark, tmp_path):
    return RawLayer(spark, str(tmp_path / "raw"))


@pytest.fixture
def run_log(spark, tmp_path):
    return RunLog(spark, str(tmp_path / "runs"))
