import os
from pathlib import Path

import pytest

from almoner.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use neither UTC nor local time, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = build_session("almoner-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_folder) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def small(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_folder) -> str:
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))
