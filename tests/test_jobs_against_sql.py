"""Tests that each job with a reference SQL query matches it on sample, edge-case and empty data."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from likeminded.cli import get_jobs
from tests.support import assert_same_table, run_sql


def get_reference_sql(job) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in get_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def setups(spark, cramped, sample_dir, odd_dir, empty_dir):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    return {
        "sample": (non_ansi_session, sample_dir),
        "odd": (cramped, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Yield futures for the selected jobs, run concurrently as they mostly wait on small inputs."""

    def run_job(name, data):
        return JOBS_WITH_SQL[name](*setups[data]).toArrow()

    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    pool = ThreadPoolExecutor(8)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL, reverse=True))
def test_job_matches_reference_sql(name, data, setups, results):
    expected = run_sql(get_reference_sql(JOBS_WITH_SQL[name]), setups[data][1])
    assert_same_table(results[name, data].result(), expected)
