"""Shared fixtures for the Spark session and sample tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from riskfeeds.operators.joins import ROWS_PER_KEY_SETTING
from riskfeeds.plans.catalog import PLANS
from riskfeeds.session import build_session, overridden
from riskfeeds.sources import filesystem
from tests.support.compare import get_physical_plan
from tests.support.odd_tables import write_empty_tables, write_corrupted_tables

EDGE_CASE_SETTINGS = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    ROWS_PER_KEY_SETTING: "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The suite runs thousands of queries that are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory of sample landing tables at three scale factors: sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["50000", "10"], ids=["no_hot_keys", "hot_keys"])
def any_skew(request, spark):
    """Run a test without hot keys, then with a per-key row limit low enough to split its most frequent keys."""
    with overridden(spark, {ROWS_PER_KEY_SETTING: request.param}):
        yield


@pytest.fixture
def breaking_off(monkeypatch, tmp_path):
    """Return a context manager that fails a job at its first commit, before or after the commit is published."""
    original_rename = filesystem.rename

    @contextmanager
    def inject_commit_failure(published):
        def rename_with_failure(spark, source, target):
            is_test_path = target.startswith(str(tmp_path))
            if published or not is_test_path:
                original_rename(spark, source, target)
            if is_test_path:
                raise OSError("the run breaks off here")

        with monkeypatch.context() as patcher:
            patcher.setattr(filesystem, "rename", rename_with_failure)
            yield

    return inject_commit_failure


@pytest.fixture(scope="session")
def folders(samples, tmp_path_factory):
    """Return the directories of the sample, corrupted and empty landing tables."""
    corrupted_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_corrupted_tables(f"{samples}/sf0.001", corrupted_dir)
    write_empty_tables(f"{samples}/sf0.001", empty_dir)
    return {
        "sample": f"{samples}/sf0.01",
        "odd": str(corrupted_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="session", autouse=True)
def started_plans(request, spark):
    """Run the selected plans in separate sessions, concurrently with the other tests, to use otherwise idle cores."""

    def run_plan(name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = PLANS[name](session, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    def submit_plan(name, tables):
        data_dir = request.getfixturevalue("folders")[tables]
        return pool.submit(
            run_plan, name, data_dir, EDGE_CASE_SETTINGS if tables == "odd" else {}
        )

    pool = ThreadPoolExecutor(max_workers=4)
    plan_tests = (
        item for item in request.session.items if "plan_run" in item.fixturenames
    )
    yield {item.nodeid: submit_plan(**item.callspec.params) for item in plan_tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def plan_run(request, started_plans):
    """Return the result rows and physical plan for the test's ``name`` and ``tables`` parameters."""
    return started_plans[request.node.nodeid].result()


def pytest_collection_modifyitems(items):
    """Move tests that wait for a background plan to the end of the run."""
    items.sort(key=lambda item: "plan_run" in item.fixturenames)
