"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from launchlens.sources.warehouse import Warehouse
from tests.builders import Inputs
from tests.comparing import QUERIES, collect_sorted_rows
from tests.oddities import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session with a time zone far from UTC, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def inputs(tmp_path):
    """A directory of empty input tables for a test to populate."""
    return Inputs(tmp_path / "inputs")


@pytest.fixture
def answer(spark, inputs):
    """A function that appends rows to the named input tables and returns a query's sorted rows."""

    def load_and_run(query, **tables):
        for name, rows in tables.items():
            inputs.land(name, rows)
        return collect_sorted_rows(QUERIES[query](spark, inputs.dir))

    return load_and_run


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_inputs(Inputs(tmp_path_factory.mktemp("odd"))).dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return Inputs(tmp_path_factory.mktemp("empty")).dir


@pytest.fixture
def warehouse(spark, inputs, tmp_path):
    """A day-partitioned warehouse initialized from `inputs`."""
    return Warehouse(spark, str(tmp_path / "warehouse"), inputs.dir)


@pytest.fixture
def configure(spark):
    """A function that overrides `spark.sql.` settings for one test; keys omit that prefix."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(
                f"spark.sql.{name}", spark.conf.get(f"spark.sql.{name}")
            )
            spark.conf.set(f"spark.sql.{name}", value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
