"""Shared fixtures for the Spark session and extract folders."""

import os

import pytest

from keymend.session import build_session
from tests.odd_rows import generate_edge_case_extracts
from tests.support import make_table, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # A page and its header must fit in one 1 MB heap region, or they occupy two.
        "spark.buffer.pageSize": "1023k",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("keymend tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: make_table(spark, schema, rows)


@pytest.fixture(scope="session")
def data_folder():
    """Return the folder containing the sample extracts at three scale factors."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return folder


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    """Return a folder of realistic sample extracts."""
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def large_folder(data_folder):
    """Return a folder of extracts at ten times the sample size, for tests that need many documents."""
    return f"{data_folder}/sf0.1"


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Return a folder of edge-case extracts with nulls, duplicates, cycles and unusual text."""
    return write_extracts(
        tmp_path_factory.mktemp("odd"), generate_edge_case_extracts(seed=1)
    )


@pytest.fixture
def extracts(spark, tmp_path):
    """Return a factory that writes the given rows as a folder of extracts. Omitted tables are empty."""
    return lambda **tables: write_extracts(tmp_path / "extracts", tables)
