from __future__ import annotations

import os

import pytest

from stocklens import build_session
from tests.messy import generate_messy_tables
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    # Use a zone with daylight saving time to check that results do not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def other_messy_data(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
