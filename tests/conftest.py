import os
from pathlib import Path

import pytest

from tests.made_up import make_edge_case_tables, write_landing
from tickerframe import build_session
from tickerframe.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession in a time zone far from UTC, to expose time zone dependencies."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Landing directory with sample tables for about 80 stocks."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small landing directory of edge cases, with each incremental table shuffled across three files."""
    return write_landing(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Landing directory with no price or news rows."""
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if "fetched_at" not in rows[0]
    }
    return write_landing(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
