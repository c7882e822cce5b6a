import os
from pathlib import Path

import pytest

from starloom.session import TUNING_DEFAULTS, build_session
from tests import awkward
from tests.support import write_tables

# Lower the thresholds so a few hundred rows exercise the code paths for large and skewed tables.
LARGE_DATA_SETTINGS = {
    "spark.starloom.smallInputBytes": 0,
    "spark.starloom.minSliceRows": 2,
    "spark.starloom.broadcastBytes": 0,
    "spark.starloom.longHistoryRecords": 3,
    "spark.starloom.csvPieceBytes": 64,
    "spark.starloom.maxBuckets": 5,
    "spark.starloom.taskGraphRows": 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
assert all(f"spark.starloom.{name}" in LARGE_DATA_SETTINGS for name in TUNING_DEFAULTS)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose time-zone-dependent behaviour.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
