"""Check that every job with a reference SQL statement matches DuckDB's result for that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stocklens.crosscheck import list_statement_names
from stocklens.jobs import discover_jobs
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_statement_names()
}

# Scenario name -> (input data fixture name, Spark config overrides).
SCENARIOS = {
    "sample": ("sample_data", {}),
    "messy": ("messy_data", {}),
    "as_if_large": ("other_messy_data", LARGE_DATA_SETTINGS),
    "empty": ("empty_data", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Return a comparison future per selected job. Jobs run concurrently because small jobs leave most cores idle."""
    fixture_name, spark_conf = SCENARIOS[request.param]
    folder = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare_with_sql(name: str) -> None:
        row_count = assert_matches_sql(JOBS[name](spark, folder), name, folder)
        assert (
            row_count > 0 or fixture_name == "empty_data"
        ), "the tables give this job nothing to do"

    with settings(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(comparisons, name):
    comparisons[name].result()
