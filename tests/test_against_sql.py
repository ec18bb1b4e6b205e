"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from airside.catalog import discover_jobs
from airside.sqlspec import expected_sql
from tests.support import assert_matches_sql, run_checks_concurrently

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if expected_sql(job)
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def comparisons(spark, request):
    data_dir = request.getfixturevalue(request.param)

    def check_job(name):
        assert_matches_sql(
            JOBS_WITH_SQL[name](spark, data_dir),
            data_dir,
            expected_sql(JOBS_WITH_SQL[name]),
        )

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
