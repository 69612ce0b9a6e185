"""Shared fixtures: the Spark session, data directories and concurrently computed query results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from riskloom.plans.catalog import get_named_queries
from riskloom.session import build_session
from tests.market import edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample", default="sf0.01", help="the folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd", "sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    previous_settings = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            previous_settings.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, value)

    yield apply_settings
    for key, previous_value in reversed(previous_settings):
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@pytest.fixture(scope="module")
def _started() -> dict[tuple[str, str], Future]:
    return {}


@pytest.fixture
def result(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str, _started: dict
) -> pa.Table:
    """Return the ``data_dir`` result of the query in the test's ``query`` mark or ``name`` parameter.

    Planning dominates small queries, so the queries for a module's selected tests run concurrently.
    """
    query_names = {
        _get_query_name(item)
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        for name in sorted(query_names - {None}):
            if (name, data_dir) not in _started:
                _started[name, data_dir] = pool.submit(
                    _run_query, spark, name, data_dir
                )
    return _started[_get_query_name(request.node), data_dir].result()


def _get_query_name(item: pytest.Item) -> str | None:
    if mark := item.get_closest_marker("query"):
        return mark.args[0]
    return item.callspec.params.get("name") if hasattr(item, "callspec") else None


def _run_query(spark: SparkSession, name: str, data_dir: str) -> pa.Table:
    return get_named_queries()[name](spark, data_dir).toArrow()
