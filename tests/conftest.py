import os

import pytest

from earshot.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "20",
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
        # Use a large UTC offset to expose dates that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("earshot tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny():
    """Path to a dataset with all tables for a few dozen users."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample():
    """Path to a dataset with all tables for a few hundred users."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to a full edge-case dataset with nulls, duplicates, ties, unusual IDs and hot keys."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    tables = {name: [] for name in made_up.SCHEMAS}
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)
