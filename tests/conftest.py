"""Shared pytest fixtures."""

import os
import re

import pytest

from fleetrisk.session import build_session
from fleetrisk.sources import batches, tables
from tests import made_up
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a DST transition in March, which exposes any logic that depends on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    """Path to a dataset of about 120 drivers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Path to a dataset of about 1,200 drivers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Path to a small dataset of dirty but schema-valid edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write during the test, keyed by output path."""
    original_write, plans = tables.sink_parquet, {}

    def capture_plan_and_write(df, path):
        plans[path] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(df, path)

    for module in (tables, batches):
        monkeypatch.setattr(module, "sink_parquet", capture_plan_and_write)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield plans


@pytest.fixture
def stop_before_write(monkeypatch):
    """Simulate a job interruption by failing the next batch write whose path matches a given pattern."""
    original_write = batches.sink_parquet
    patterns = []

    def write_or_fail(df, path):
        if patterns and re.search(patterns[0], path):
            patterns.clear()
            raise InterruptedError("stopped for the test")
        return original_write(df, path)

    monkeypatch.setattr(batches, "sink_parquet", write_or_fail)
    return patterns.append
