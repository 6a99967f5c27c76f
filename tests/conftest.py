import os

import pytest

from pulsegrid.session import session_builder
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "8g")
    session = (
        session_builder("pulsegrid-tests")
        # Retry failed tasks, as a cluster would.
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_warehouse() -> str:
    """Realistic tables with about 2,000 beats."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_warehouse(spark, tmp_path_factory) -> str:
    """Small edge-case tables with nulls, ties, duplicates and malformed values."""
    return made_up.write_warehouse(
        tmp_path_factory.mktemp("hostile"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_warehouse(spark, tmp_path_factory) -> str:
    return made_up.write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def modelless_warehouse(spark, tmp_path_factory) -> str:
    """The edge-case tables with no saved models or tuning searches."""
    tables = made_up.make_edge_case_tables() | {
        "saved_models": [],
        "tuning_searches": [],
    }
    return made_up.write_warehouse(tmp_path_factory.mktemp("modelless"), tables)


@pytest.fixture(params=["sample", "hostile"])
def warehouse(request) -> str:
    return request.getfixturevalue(f"{request.param}_warehouse")


@pytest.fixture(params=["sample", "hostile", "empty", "modelless"])
def any_warehouse(request) -> str:
    return request.getfixturevalue(f"{request.param}_warehouse")
