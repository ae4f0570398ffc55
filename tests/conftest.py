"""Shared pytest fixtures for the Spark session and the input folders."""

import os
from contextlib import contextmanager
from itertools import count

import pytest

from covercast import build_session
from covercast.sources.filesystem import Location
from tests.sample_data import make_edge_case_tables, make_synthetic_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(set_conf, monkeypatch):
    """Force the large-data code paths by disabling auto-broadcast and single-task shortcuts."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    for module in ("ordering", "quantiles", "splits"):
        monkeypatch.setattr(f"covercast.operators.{module}.ONE_TASK_ROWS", 0)


@pytest.fixture
def twelve_tasks(spark, monkeypatch):
    """Lower ``ROWS_PER_TASK`` so a DataFrame needs 12 tasks, more than the default parallelism."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)

    def set_rows_per_task(df):
        row_count = df.count()
        monkeypatch.setattr(
            "covercast.operators.partitions.ROWS_PER_TASK", -(-row_count // 12)
        )

    return set_rows_per_task


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that fails the n-th version write just before its commit marker."""
    original_write_text = Location.write_text

    @contextmanager
    def inject_failure(failing_attempt):
        attempts = count(1)

        def write_or_fail(location, text):
            if location.name == "_complete.json" and next(attempts) == failing_attempt:
                raise OSError("stopped by the test")
            original_write_text(location, text)

        with monkeypatch.context() as patch:
            patch.setattr(Location, "write_text", write_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def supplied():
    """Return a folder of realistic sample tables covering about 200 restaurants."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return a folder of small tables with every data quality issue allowed in the inputs."""
    return write_tables(tmp_path_factory.mktemp("messy"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a folder in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def planted(tmp_path_factory):
    """Return a folder of clean synthetic tables with counts determined by store and weekday."""
    return write_tables(tmp_path_factory.mktemp("planted"), make_synthetic_tables())


@pytest.fixture
def folder_with(tmp_path_factory):
    """Return a factory for input folders containing the given tables, with all others empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("inputs"), tables)
