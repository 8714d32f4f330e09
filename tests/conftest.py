import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from feedworks import scratch, session
from tests.odd_snapshot import write_edge_case_snapshot
from tests.support import LOWERED_LIMITS

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, so JIT compilation and process startup would otherwise dominate.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-Djdk.lang.Process.launchMechanism=vfork",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results are defined in UTC. A half-hour offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    spark = session.build_session("feedworks-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch.scope():
        yield


@pytest.fixture
def as_if_large(spark):
    """Lower all size limits so that small inputs exercise the code paths for large and skewed data."""
    with session.overridden(spark, LOWERED_LIMITS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test with both the default and the lowered size limits."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory) -> Path:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(params=["sf0.01", "odd"])
def snapshot(request) -> Path:
    """Run a test against both a standard snapshot and the edge-case snapshot."""
    if request.param == "odd":
        return request.getfixturevalue("odd_snapshot")
    return request.getfixturevalue("data_dir") / request.param


@pytest.fixture
def side_by_side(request, spark):
    """Run a function concurrently for all parametrized cases of a test, each with its own session and parameters.

    A small job uses only one core, so the first case runs all cases in a thread pool and each reports its own result.
    """

    def run_case(test_fn, params):
        with scratch.scope():
            test_fn(spark.newSession(), **params)

    def run_concurrently(test_fn):
        if _OUTCOME_KEY not in request.node.stash:
            ensure_callback_server_started(spark.sparkContext._gateway)
            with ThreadPoolExecutor(os.cpu_count()) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[_OUTCOME_KEY] = pool.submit(
                            run_case, test_fn, item.callspec.params
                        )
        request.node.stash[_OUTCOME_KEY].result()

    return run_concurrently
