from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import golden
from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_json_logs
from viewmart.session import build_session
from viewmart.sources.database import Database


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST to expose unintended conversions of wall-clock timestamps."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("viewmart tests", settings)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopped_at(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[..., AbstractContextManager]:
    """Return a context manager that makes the named function raise after ``passes`` calls and expects that failure."""

    @contextmanager
    def inject_failure(target: object, name: str, passes: int = 0) -> Iterator[None]:
        original = getattr(target, name)
        call_counter = itertools.count()

        def failing_wrapper(*args: object, **kwargs: object) -> object:
            if next(call_counter) >= passes:
                raise RuntimeError("stopped by the test")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, name, failing_wrapper)
            yield

    return inject_failure


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return Database.embedded(spark)


@pytest.fixture(scope="session")
def golden_logs(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_json_logs(tmp_path_factory.mktemp("logs"), golden.LOG)


def _get_data_folder(name: str) -> str:
    data_root = os.environ.get("TEST_DATA_DIR")
    if not data_root or not os.path.isdir(f"{data_root}/{name}"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{data_root}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def data(request: pytest.FixtureRequest) -> str:
    """Return the data folder selected by indirect parametrization: ``small``, ``medium`` or ``awkward``."""
    return request.getfixturevalue(f"{request.param}_data")
