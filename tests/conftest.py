import os
from pathlib import Path

import pytest

from hireloom.session import build_session
from hireloom.sources.store import Store
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes rows as input tables and returns their directory. Omitted tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), rows)


@pytest.fixture
def store_of(spark, tables, tmp_path_factory):
    """Return a factory that creates a store with the given rows in its input tables."""
    return lambda **rows: Store(
        spark, str(tmp_path_factory.mktemp("store")), tables(**rows)
    )
