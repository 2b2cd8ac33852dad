from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import nullcontext

import pytest
from pyspark.sql import SparkSession

from skyledger.schemas import TABLES
from skyledger.session import RECOMMENDED_SETTINGS
from skyledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.runs import QueryRun, cluster_like, run_queries
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST transition within the sample data, to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    with cluster_like(spark):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.create(spark, f"{tmp_path}/warehouse")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _run_selected_queries(
    request, data_dir: str, session_context=nullcontext
) -> Callable[[str], QueryRun]:
    """Run the queries needed by the selected tests that use this fixture, and return a lookup by query name."""
    spark = request.getfixturevalue("spark")
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with session_context(spark):
        runs = run_queries(
            spark, {item.callspec.params["name"] for item in dependent_tests}, data_dir
        )
    return lambda name: runs[name].result()


@pytest.fixture(scope="session")
def sample_run(request, sample_dir) -> Callable[[str], QueryRun]:
    return _run_selected_queries(request, sample_dir)


@pytest.fixture(scope="session")
def awkward_run(request, awkward_dir) -> Callable[[str], QueryRun]:
    return _run_selected_queries(request, awkward_dir, cluster_like)


@pytest.fixture(scope="session")
def empty_run(request, empty_dir) -> Callable[[str], QueryRun]:
    return _run_selected_queries(request, empty_dir)
