"""Assertion helpers and NumPy reference implementations for the tests."""

import importlib
import importlib.util
import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np

from fleetrisk.cli import discover_jobs
from fleetrisk.plans import fleet_sql, quality_sql

SQL_JOB_OPTIONS = fleet_sql.OPTIONS | quality_sql.OPTIONS

SPARK_TYPE_BY_DUCKDB_TYPE = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sql_by_job():
    """Return the reference SQL queries by job name, omitting jobs that have none."""
    queries = {}
    for name, job in discover_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            queries[name] = getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            )
    return {name: query for name, query in queries.items() if query}


def run_job_with_sql_options(spark, job_name, data_dir):
    """Run a job with the options its reference SQL query assumes."""
    return discover_jobs()[job_name](
        spark, data_dir, **SQL_JOB_OPTIONS.get(job_name, {})
    )


def get_physical_plan(table):
    """Return the physical plan printed by ``explain``, without truncating paths or filters."""
    with session_settings(
        table.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        with redirect_stdout(io.StringIO()) as stdout:
            table.select("*").explain()
    return stdout.getvalue()


def run_sql(data_dir, query):
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(query)


def assert_matches_sql(result_df, data_dir, query):
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected = run_sql(data_dir, query)
    assert result_df.dtypes == list(
        zip(
            expected.columns,
            (SPARK_TYPE_BY_DUCKDB_TYPE[str(t)] for t in expected.types),
        )
    )
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists have the same rows in any order, comparing doubles to nine digits."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_survives_executor_loss(spark, job, data_dir, monkeypatch):
    """Assert that losing all executors after each checkpoint and before collection does not change the result."""
    expected = job(spark, data_dir).collect()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(table):
        checkpointed_df = original_checkpoint(table)
        _simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    result_df = job(spark, data_dir)
    _simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


def sorted_rows(table):
    """Return the rows as sorted tuples, ignoring floating-point noise when ordering."""

    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(
        map(tuple, table if isinstance(table, list) else table.collect()), key=sort_key
    )


def sorted_column_values(table, column):
    """Return the sorted values of one column."""
    return [row[0] for row in sorted_rows(table.select(column))]


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def pairwise_auc(scores, labels):
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def fit_balanced_logistic(features, labels):
    """Fit class-balanced L2 logistic regression with damped Newton steps; return the intercept and coefficients."""
    labels = np.asarray(labels)
    design = np.column_stack([np.ones(len(labels)), np.asarray(features, dtype=float)])
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))

    def loss(beta):
        margins = design @ beta
        return (
            weights @ (np.logaddexp(0, margins) - labels * margins)
            + beta @ penalty @ beta / 2
        )

    beta = np.zeros(design.shape[1])
    for _ in range(200):
        probabilities = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = design.T @ (weights * (probabilities - labels)) + penalty @ beta
        step = np.linalg.solve(
            (design.T * weights * probabilities * (1 - probabilities)) @ design
            + penalty,
            gradient,
        )
        while loss(beta - step) > loss(beta) + 1e-9:
            step /= 2
        beta -= step
    return beta


def _simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
