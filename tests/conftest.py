import os
from pathlib import Path

import pytest

from closingbell.session import build_session
from tests.dirty_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "closingbell-tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to verify that no result depends on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_tables(tmp_path_factory) -> str:
    """Write small tables with many edge cases and return their directory."""
    folder = tmp_path_factory.mktemp("dirty")
    write_dirty_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["dirty_tables", "sample_tables"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)
