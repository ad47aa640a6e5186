import os
import time

import pytest

from homefeed.session import build_session
from tests.tables import CITIES, write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    # PySpark converts timestamps to naive datetimes in the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with DST and a large UTC offset to expose any use of the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        # Test queries finish too quickly to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(str(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Write tables that are all empty except for the city list."""
    return write_tables(str(tmp_path_factory.mktemp("empty")), cities=CITIES)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
