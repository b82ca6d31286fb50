import os
from pathlib import Path

import hypothesis
import pytest

from shelfwise.session import build_session
from shelfwise.sources.schemas import TABLE_SCHEMAS
from tests.helpers import add_parquet_files
from tests.odd_tables import generate_edge_case_tables

# Each example runs a Spark job over a whole list of values, so a few examples give enough coverage.
hypothesis.settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that keeps even tiny shuffles in several partitions, as a cluster would."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A data directory of small edge-case tables, each split across several files."""
    directory = tmp_path_factory.mktemp("odd")
    for name, rows in generate_edge_case_tables().items():
        add_parquet_files(directory, name, rows, files=3)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory in which every table is empty."""
    directory = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        add_parquet_files(directory, name, [])
    return str(directory)


@pytest.fixture
def output(tmp_path):
    """An unused output path for a job to publish to."""
    return str(tmp_path / "output")
