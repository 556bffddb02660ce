import os

import pytest

from airshed.schemas import INPUT_TABLE_SCHEMAS
from airshed.session import build_session
from tests.made_up import EdgeCaseNetwork, write_input_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with a DST change in the sample week, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Directory of small edge-case tables with nulls, duplicates, corrupt records and extreme ids."""
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseNetwork(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Directory in which every input table exists but has no rows."""
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLE_SCHEMAS, ())
    )
