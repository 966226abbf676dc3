"""Test that each job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salesmart.catalog import get_all_jobs
from salesmart.statements import get_statement
from tests.compare import assert_matches_statement

SQL_JOBS = {name: job for name, job in get_all_jobs().items() if get_statement(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""

    def compare(job, data_dir):
        assert_matches_statement(job(spark, data_dir), job, data_dir)

    pool = ThreadPoolExecutor(6)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, SQL_JOBS[case["name"]], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("folder", ["messy_dir", "small_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()
