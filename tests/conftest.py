import os
from pathlib import Path

import pytest

from tests import odd_fleet
from tests.support import large_input_session
from wearwatch.runtime.session import build_session
from wearwatch.schema import INPUT_TABLES
from wearwatch.sources.folder import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_spark(spark):
    """A session that forces the query plans for large, skewed input, even on small test data."""
    return large_input_session(spark)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_fleet.write_tables(
        tmp_path_factory.mktemp("odd"), odd_fleet.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_fleet.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in INPUT_TABLES}
    )
