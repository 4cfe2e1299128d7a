"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pytest
from pyspark.sql import SparkSession

from adtally.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from adtally.session import build_session
from adtally.sources.topic import FolderTopic
from adtally.sources.warehouse import Warehouse
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so run the tests in an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(params=["sample", "awkward"])
def any_tables(request: pytest.FixtureRequest) -> str:
    """Run a test on the sample tables, then on the edge-case tables with large-input code paths forced."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topics"))


@pytest.fixture
def fail_once(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Simulate a storage outage by patching a method to fail once, after ``skip`` successful calls."""

    def inject_failure(target: Any, method: str, skip: int = 0) -> None:
        original = getattr(target, method)
        outcomes = iter([True] * skip + [False])

        def flaky_method(*args: Any) -> Any:
            if not next(outcomes, True):
                raise OSError("outage made up for the test")
            return original(*args)

        monkeypatch.setattr(target, method, flaky_method)

    return inject_failure


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small inputs: split hot keys and disable broadcast joins."""
    overrides = {
        HOT_KEY_ROWS_SETTING: "5",
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
