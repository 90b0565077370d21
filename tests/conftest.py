"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from airshed.session import build_session
from tests.awkward_network import generate_edge_case_tables
from tests.building import write_data_folder

# The tests run thousands of tiny jobs, for which the JVM's optimising compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving, to expose any time zone dependence."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir} {FAST_STARTUP_JVM_OPTIONS}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark, request):
    """Return a function that overrides a Spark config default for the duration of the test."""

    def set_conf(key, value):
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


@pytest.fixture
def without_broadcasts(setting):
    """Disable automatic broadcast joins to simulate the dimension tables of a very large network."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that patches a function to raise ``InterruptedError`` and expects that error."""

    def interrupt(*_):
        raise InterruptedError

    @contextmanager
    def interrupt_on_call(target, name):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, name, interrupt)
            yield

    return interrupt_on_call


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to the sample dataset, a realistic network of 120 stations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, awkward_rows) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
