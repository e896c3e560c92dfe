"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from martwright.session import get_session, overridden
from martwright.storage import files
from tests.odd_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so shuffle partitions stay separate, as they would at scale."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects and expects a failure between a table's data write and its commit."""
    original_write_json = files.write_json

    @contextmanager
    def inject_commit_failure(table):
        def write_or_fail(spark, path, content):
            if f"/{table}/" in path:
                raise OSError("stopped on purpose")
            original_write_json(spark, path, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(files, "write_json", write_or_fail)
            yield

    return inject_commit_failure
