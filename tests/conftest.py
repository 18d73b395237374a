import os
from pathlib import Path

import pytest

from tests import awkward
from tests.builders import write_inputs
from wattbook.session import session_builder
from wattbook.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with a fractional-hour UTC offset to catch results that depend on the session time zone.

    Each task is allowed two attempts to mimic task retries on a cluster.
    """
    session = (
        session_builder("wattbook-tests")
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return awkward.write_edge_case_inputs(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
