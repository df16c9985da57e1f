"""Test that every job with a reference SQL query returns the same columns, types and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, run_job_with_sql_options, get_sql_by_job

SQL_BY_JOB = get_sql_by_job()


@pytest.fixture(scope="module", params=["small_data", "odd_data", "empty_data"])
def comparisons(request, spark):
    """Yield a future per selected comparison. They run concurrently because each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def compare_with_sql(name):
        assert_matches_sql(
            run_job_with_sql_options(spark, name, data_dir), data_dir, SQL_BY_JOB[name]
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare_with_sql, name)
            for name in dict.fromkeys(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
