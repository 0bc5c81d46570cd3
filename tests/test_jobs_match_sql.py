"""Test that each job with a reference SQL query matches the result of running that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kilocast.cli import discover_jobs
from tests.support import assert_rows_equal, run_sql, get_job_sql

# Differences between demand values near 1e6 kWh inherit the absolute floating-point error of those values.
KWH_TOLERANCES = {"seasonal_decomposition": 1e-8, "baseline_comparison": 1e-8}
JOBS = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}


@pytest.fixture(scope="module")
def results(request, spark, source):
    """Run the selected jobs concurrently, since one job cannot saturate the cores on tables this small."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    job_names = dict.fromkeys(params["name"] for params in selected_params)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, source).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, source, name):
    expected = run_sql(source, get_job_sql(JOBS[name]))
    assert expected.num_rows > 0
    assert_rows_equal(results[name].result(), expected, KWH_TOLERANCES.get(name, 1e-9))
