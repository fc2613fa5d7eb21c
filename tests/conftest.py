import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetgauge.queries.catalog import all_queries
from fleetgauge.runtime import build_session
from fleetgauge.sinks.store import Store
from tests import odd_fleet
from tests.support import force_large_group_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session in a time zone far from UTC with a DST transition in the data range. Neither may affect results."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[6]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_path("sf0.001")


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of recorded tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def progress(tmp_path: Path) -> str:
    return str(tmp_path / "progress")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_fleet.write_tables(tmp_path_factory.mktemp("odd_fleet"))


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Data directory, parametrized over the recorded and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def results(
    spark: SparkSession, any_dir: str, request: pytest.FixtureRequest
) -> dict[str, Future]:
    """Query result futures, keyed by each test's ``name`` parameter."""
    return _run_queries_concurrently(spark, any_dir, request)


@pytest.fixture(scope="session")
def split_results(
    spark: SparkSession, any_dir: str, request: pytest.FixtureRequest
) -> dict[str, Future]:
    """Same as ``results``, but computed using the code paths for very large groups."""
    with force_large_group_paths(spark):
        return _run_queries_concurrently(spark, any_dir, request)


def _run_queries_concurrently(
    spark: SparkSession, folder: str, request: pytest.FixtureRequest
) -> dict[str, Future]:
    """Run the queries for all selected tests concurrently, since planning time dominates small jobs."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = {test.callspec.params["name"] for test in selected_tests}
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda query: query(spark, folder).toArrow(), query)
            for name, query in all_queries().items()
            if name in query_names
        }
