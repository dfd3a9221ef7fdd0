"""Shared fixtures and hooks for running independent tests concurrently.

A small Spark job leaves most cores idle, so tests that need only the session, input tables and an
isolated lakehouse are submitted to a thread pool up front. Results are reported in test order.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from ordermart.session import build_session, configure
from ordermart.sources.lakehouse import Lakehouse
from tests.odd_rows import write_edge_case_tables

INDEPENDENT_FIXTURES = {
    "spark",
    "no_broadcast",
    "sample_dir",
    "odd_dir",
    "lake",
    "tmp_path",
}
OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser):
    parser.addoption(
        "--threads", type=int, default=5, help="tests to run ahead; 0 runs in turn"
    )


def parameters(item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def is_independent(item) -> bool:
    required_fixtures = (
        inspect.signature(item.function).parameters.keys() - parameters(item).keys()
    )
    return bool(required_fixtures) and required_fixtures <= INDEPENDENT_FIXTURES


def pytest_collection_modifyitems(items):
    items.sort(key=is_independent)


def pytest_pyfunc_call(pyfuncitem):
    if OUTCOME_KEY in pyfuncitem.stash:
        pyfuncitem.stash[OUTCOME_KEY].result()
        return True


@pytest.fixture(scope="session", autouse=True)
def run_ahead(request, tmp_path_factory):
    def resolve_argument(item, name):
        if name == "lake":
            return Lakehouse.scratch(request.getfixturevalue("spark"))
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name == "data_dir":
            return request.getfixturevalue(parameters(item)[name])
        return (
            parameters(item)[name]
            if name in parameters(item)
            else request.getfixturevalue(name)
        )

    n_threads = request.config.getoption("--threads")
    pool = ThreadPoolExecutor(max(n_threads, 1))
    for item in request.session.items:
        if n_threads and "run_ahead" in item.fixturenames and is_independent(item):
            names = inspect.signature(item.function).parameters
            arguments = {name: resolve_argument(item, name) for name in names}
            item.stash[OUTCOME_KEY] = pool.submit(item.function, **arguments)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        # Limit compilation and recompilation, which would dominate the runtime of many small jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the generated sample and the handwritten edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture(scope="session")
def no_broadcast(spark):
    """Return a separate session with automatic broadcast joins disabled."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
